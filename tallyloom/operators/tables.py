"""Persistent keyed tables kept as committed version folders.

Each merge writes ``<table_dir>/version=<n+1>`` from the rows of version
``n`` and the new input; readers take the highest version whose write
committed (it has a ``_SUCCESS`` marker).  A job stopped mid-write leaves an
uncommitted folder that the next run rewrites, so nothing is lost or
doubled, and merging the same input again yields the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.versions import latest_by_key, version_history
from tallyloom.sources.sinks import read_latest_version, write_version


def upsert_latest(
    spark: SparkSession,
    table_dir: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge ``updates`` into a table holding one row per key, the greatest ``order`` winning."""
    columns = updates.columns
    version, current = read_latest_version(spark, table_dir)
    rows = updates if current is None else current.select(*columns).unionByName(updates)
    merged = latest_by_key(rows, keys, order).select(*columns)
    return spark.read.parquet(write_version(merged, table_dir, version + 1))


def merge_history(
    spark: SparkSession,
    table_dir: str,
    new_rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compare: Sequence[str] = (),
) -> DataFrame:
    """Merge source rows into a history table and renumber each key's versions.

    The stored table keeps the source columns next to the derived ones, so a
    later merge can recompute versions from all rows delivered so far.
    """
    columns = new_rows.columns
    version, current = read_latest_version(spark, table_dir)
    rows = new_rows if current is None else current.select(*columns).unionByName(new_rows)
    rows = rows.dropDuplicates([*keys, *order])
    history = version_history(rows, keys, order, compare)
    return spark.read.parquet(write_version(history, table_dir, version + 1))
