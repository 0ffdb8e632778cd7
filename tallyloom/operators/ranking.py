"""Ranks and positions without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import shared_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own best ``k`` and only those reach the final merge, so the
    ranking window below sees at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with a 1-based rank.

    The ``row_number() <= k`` filter lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so even a group holding a large
    share of all rows sends only ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` across partitions.

    A plain ``row_number()`` over an unpartitioned window would move every
    row into one task.  Instead the rows are range-partitioned and sorted,
    each row gets its offset within its partition, the sorted result is
    checkpointed so the partitioning is fixed, and a per-partition count
    (one row per partition) supplies each partition's starting position.
    ``order`` must be a total order for positions to be deterministic.
    """
    shared_dir(df.sparkSession)  # sets the checkpoint folder if the session has none yet
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id")
    )
    starts = counts.withColumn(
        "_start",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    # One row per partition of the sorted data: bounded by the partition count.
    positioned = tagged.join(F.broadcast(starts.select("_part", "_start", "_first_id")), "_part")
    position = (F.col("_start") + F.col("_row_id") - F.col("_first_id") + F.lit(1)).cast("bigint")
    return positioned.withColumn(position_col, position).drop("_part", "_row_id", "_start", "_first_id")
