"""Where two copies of a table differ, found through hashes of key ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_hashes(rows: DataFrame, levels: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``levels, hash``: one hash for each range of keys; it depends on the rows but not on their order."""
    row = F.xxhash64(*columns)
    # A second hash and the count make it very unlikely that different ranges look equal.
    digest = F.struct(
        F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("xor"), F.bit_xor(F.xxhash64(row, *columns)).alias("more")
    )
    return rows.groupBy(*levels).agg(digest.alias("hash"))


def changed_ranges(left: DataFrame, right: DataFrame, levels: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The ranges, named by ``levels``, whose rows differ between the two."""
    a, b = (range_hashes(rows, levels, columns) for rows in (left, right))
    return (
        a.union(b)
        .groupBy(*levels)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("hash").alias("least"), F.max("hash").alias("most"))
        .where("copies = 1 OR least <> most")
        .select(*levels)
    )


def differing_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str], values: Sequence[str], levels: dict[str, Column]
) -> DataFrame:
    """``keys, left, right`` of the rows that only one table has, or that have other ``values``.

    ``left`` and ``right`` are structs of the values, null where there is no such
    row; null keys are not compared.  ``levels`` are expressions over the keys that
    cut them into ranges; only rows of ranges with different hashes are joined.
    """
    left, right = (rows.select(*keys, *values).withColumns(levels) for rows in (left, right))
    ranges = changed_ranges(left, right, list(levels), [*keys, *values])
    a, b = (
        rows.join(ranges, list(levels), "left_semi").select(*keys, F.struct(*values).alias(side))
        for rows, side in ((left, "left"), (right, "right"))
    )
    return a.join(b, list(keys), "full").where(~F.col("left").eqNullSafe(F.col("right")))
