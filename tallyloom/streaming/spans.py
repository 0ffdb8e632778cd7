"""State tables of streams, kept as one folder for each span of micro-batches.

Every micro-batch writes a folder of its own.  Sixteen neighbouring folders are
merged into one, sixteen of those again, and so on.  So readers open few folders
however long a stream runs, and each row is rewritten a few times only.  Folders
that went into a merged one stay; nobody reads them any more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import list_dir

MERGED_AT_ONCE = 16
PREFIX = "batches="


def span_folder(table_dir: str, first: int, last: int) -> str:
    return f"{table_dir}/{PREFIX}{first}-{last}"


def covering_folders(spark: SparkSession, table_dir: str, first: int, last: int) -> list[str]:
    """The fewest complete folders that hold micro-batches ``first`` to ``last``."""
    spans = sorted(
        (start, -end)
        for start, end in (
            map(int, name.removeprefix(PREFIX).split("-")) for name in list_dir(spark, table_dir) if name.startswith(PREFIX)
        )
        if first <= start and end <= last
    )
    chosen, reached = [], first - 1
    for start, end in spans:
        folder = span_folder(table_dir, start, -end)
        # A job that stopped while it wrote left no such marker.
        if start > reached and "_SUCCESS" in list_dir(spark, folder):
            chosen.append(folder)
            reached = -end
    return chosen


def read_spans(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows of the micro-batches before number ``before``, or of all."""
    return read_folders(spark, table_dir, covering_folders(spark, table_dir, 0, 2**62 if before is None else before - 1), schema)


def read_folders(spark: SparkSession, table_dir: str, folders: list[str], schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    if not folders:
        return empty
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*folders).select(*empty.columns)


def write_span(
    rows: DataFrame, table_dir: str, batch_id: int, schema: str, *, partition_by: str, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Store the rows of a micro-batch, replacing those of an earlier attempt, and merge full spans.

    ``merge`` reduces the rows of several folders to those that a reader needs.
    """
    spark = rows.sparkSession

    def write(df: DataFrame, first: int) -> None:
        target = span_folder(table_dir, first, batch_id)
        df.repartition(partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(target)

    write(rows, batch_id)
    width = MERGED_AT_ONCE
    while (batch_id + 1) % width == 0:
        first = batch_id + 1 - width
        folders = covering_folders(spark, table_dir, first, batch_id)
        write(merge(read_folders(spark, table_dir, folders, schema)), first)
        width *= MERGED_AT_ONCE
