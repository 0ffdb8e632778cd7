"""Versioned records: the latest row per key, and the full history of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the whole row with the greatest ``order`` tuple.

    Planned as one hash aggregate with a map-side partial ``max_by``, so each
    key's rows are combined before the shuffle and a hot key costs no more
    than one row per map task.  Identical copies of a row collapse for free.
    """
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    )
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compare: Sequence[str] = (),
) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` and link each to the next.

    Adds ``version``, ``is_current`` (highest version), ``next_<order>``
    columns giving the next version's origin (null for the current one) and,
    when ``compare`` is given, ``changed``: whether any compared column
    differs null-safely from the previous version (false for version 1).
    Input rows must be unique in ``keys + order``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    w_all = Window.partitionBy(*keys)
    out = df.withColumn("version", F.row_number().over(w))
    for c in order:
        out = out.withColumn(f"next_{c}", F.lead(c).over(w))
    out = out.withColumn("is_current", F.col("version") == F.count(F.lit(1)).over(w_all))
    if compare:
        diff = F.lit(False)
        for c in compare:
            diff = diff | null_safe_differs(F.col(c), F.lag(c).over(w))
        out = out.withColumn("changed", F.when(F.col("version") > 1, diff).otherwise(F.lit(False)))
    return out
