"""Telling new rows from re-delivered ones without keeping them in stream state.

The keys of all rows taken so far lie in a table on disk, split into buckets.  A
micro-batch reads only the buckets that its own rows fall into.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.tables import LINE_KEY
from tallyloom.streaming.spans import read_spans, write_span

BUCKETS = 256


def key_schema(batch: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join([*(f"{k} {batch.schema[k].dataType.simpleString()}" for k in keys), "bucket int"])


def new_rows(batch: DataFrame, batch_id: int, keys_dir: str, keys: Sequence[str], near: Column) -> DataFrame:
    """Rows of a micro-batch that no earlier batch has taken, one for each value of ``keys``.

    Keys stored by an earlier attempt of the same batch don't count.  Rows with
    the same ``near`` share a bucket; it should have few values in a batch.
    """
    rows = batch.dropDuplicates(list(keys)).withColumn("bucket", F.pmod(F.hash(near), F.lit(BUCKETS)))
    if not batch_id:
        return rows
    buckets = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
    taken = read_spans(batch.sparkSession, keys_dir, key_schema(batch, keys), batch_id).where(F.col("bucket").isin(buckets))
    taken = taken.select([F.col(c).alias(f"_{c}") for c in taken.columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ["bucket", *keys]])
    return rows.join(taken, same, "left_anti")


def once_per_row(
    keys_dir: str, keys: Sequence[str], near: Column, write: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that hands only new rows to ``write`` and then stores their keys."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = new_rows(batch, batch_id, keys_dir, keys, near).persist()
        try:
            write(rows.drop("bucket"), batch_id)
            write_span(
                rows.select(*keys, "bucket"), keys_dir, batch_id, key_schema(batch, keys),
                partition_by="bucket", merge=lambda taken: taken,
            )
        finally:
            rows.unpersist()

    return write_batch


def once_per_line(keys_dir: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that hands only new lines to ``write``."""
    return once_per_row(keys_dir, LINE_KEY, F.col("path"), write)
