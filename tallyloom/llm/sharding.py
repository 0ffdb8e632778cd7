"""Cutting a corpus into shards of nearly equal size.

Records are ordered by a hash of their text, so equal texts are neighbours.
Splitters sampled in proportion to size cut that order into many ranges, and
ranges that turn out overfull are cut again.  Exact sums over the ranges tell
where each record lies in the whole order, and so its shard and its slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.common import text_bytes, write_table

RECORD_BYTES = 16
RANGES_PER_SHARD = 8
RECORDS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 60
# Equal texts share a shard as long as they fill no more than this part of it.
WHOLE_GROUP_SHARE = 0.5


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text (null: 0) plus 16.  Each shard
    comes near an equal share of all sizes.  Rows with equal texts share a
    shard, unless together they exceed half of such a share.  ``slot`` numbers
    the rows of a shard from 0.  Repeated rows and rows without ``doc_id`` are
    records like any other, further columns are left out, and reruns agree.
    """
    text = text_bytes()
    records = write_table(
        docs.select(
            "doc_id",
            (F.length(text) + RECORD_BYTES).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.xxhash64(F.lit("order"), "doc_id").alias("salt"),
        ),
        "shard_records",
    )
    rows, total = records.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(RANGES_PER_SHARD * shards, rows // RECORDS_PER_RANGE)
    splitters = sample_splitters(records, total / ranges)
    sizes = records.groupBy(range_of(splitters).alias("range")).agg(F.sum("size").alias("size"))
    overfull = [r["range"] for r in sizes.where(F.col("size") > 2 * total / ranges).collect()]
    if overfull:
        crowded = records.where(range_of(splitters).isin(overfull))
        splitters = sorted({*splitters, *sample_splitters(crowded, total / ranges / 4)})

    share = max(total / shards, 1)
    placed = write_table(with_positions(records.withColumn("range", range_of(splitters))), "shard_positions")
    placed = placed.withColumn("shard", shard_at(F.col("start") + F.col("size") / 2, share, shards))
    # At most one group lies across each border between two shards.
    across = (
        placed.groupBy("key")
        .agg(
            F.min("start").alias("group_start"),
            F.sum("size").alias("group_size"),
            F.min("shard").alias("first"),
            F.max("shard").alias("last"),
        )
        .where((F.col("first") < F.col("last")) & (F.col("group_size") <= WHOLE_GROUP_SHARE * share))
        .select("key", shard_at(F.col("group_start") + F.col("group_size") / 2, share, shards).alias("group_shard"))
    )
    placed = placed.join(F.broadcast(across), "key", "left").withColumn(
        "shard", F.coalesce("group_shard", "shard")
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def shard_at(position: Column, share: float, shards: int) -> Column:
    return F.least(F.floor(position / share), F.lit(shards - 1)).cast("int")


def sample_splitters(records: DataFrame, step: float) -> list[tuple[int, int]]:
    """``(key, salt)`` pairs about ``step`` bytes apart in the order of the records.

    A record is drawn with a probability in proportion to its size, so the
    sample has some sixty rows for each step of bytes.
    """
    chance = F.col("size") * (SAMPLES_PER_RANGE / max(step, 1))
    draw = F.xxhash64(F.lit("draw"), "salt", "key") / F.lit(2.0**64) + 0.5
    drawn = records.where(draw < chance).select("key", "salt", F.greatest(chance, F.lit(1.0))).collect()
    drawn = sorted(tuple(row) for row in drawn)
    passed = np.floor(np.cumsum([weight for *_, weight in drawn]) / SAMPLES_PER_RANGE)
    return sorted({drawn[i][:2] for i in np.flatnonzero(np.diff(passed, prepend=0))})


def range_of(splitters: list[tuple[int, int]]) -> Column:
    """The number of splitters up to a record's ``(key, salt)``."""
    keys = np.array([key for key, _ in splitters], np.int64)
    salts = np.array([salt for _, salt in splitters], np.int64)

    @F.pandas_udf("int")
    def find(key: pd.Series, salt: pd.Series) -> pd.Series:
        key, salt = key.to_numpy(), salt.to_numpy()
        first, found = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
        for at in np.unique(first[first < found]):  # keys with splitters among their own records
            own = (first == at) & (first < found)
            until = found[own][0]
            found[own] = at + np.searchsorted(salts[at:until], salt[own], "right")
        return pd.Series(found.astype(np.int32))

    return find("key", "salt")


def with_positions(records: DataFrame) -> DataFrame:
    """Add ``start``, the bytes, and ``row``, the records before each one in the whole order."""
    totals = records.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    order = Window.partitionBy("range").orderBy("key", "salt", "doc_id")
    return (
        records.withColumn("row", F.row_number().over(order) - 1)
        .withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .join(F.broadcast(offsets), "range")
        .select(
            "doc_id", "size", "text_crc32", "key",
            (F.col("bytes_before") + F.col("end") - F.col("size")).alias("start"),
            (F.col("rows_before") + F.col("row")).alias("row"),
        )
    )
