"""Delivery audit of raw line tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_audit(name: str, lines: DataFrame, compared: Sequence[str] = ("line",)) -> DataFrame:
    """``table_name, n_rows, n_lines, n_copies, n_conflicts`` for one line table.

    A conflict is a ``(path, line_no)`` seen with more than one distinct
    value of the ``compared`` columns.  Only hashes of these are shuffled: equal
    smallest and largest values of two hashes mean equal lines.
    """
    values = [F.col(c) for c in compared]
    hashes = [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]
    per_key = lines.groupBy("path", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(F.struct(*hashes)).alias("_least"),
        F.max(F.struct(*hashes)).alias("_most"),
    )
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("n_copies"),
        F.count(F.when(F.col("_least") != F.col("_most"), True)).alias("n_conflicts"),
    )
