"""Stream sources, idempotent micro-batch sinks and changelog readers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.versions import latest_by_key
from tallyloom.session import is_dir, list_dir

BATCH_COLUMN = "batch"


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a table as a stream with a fixed schema.

    ``path`` is a folder whose Parquet files, in any sub-folder, arrive over
    time, or a single Parquet file, which is then watched through its folder
    with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/{BATCH_COLUMN}={batch_id}"


def run_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query whose micro-batches go to ``write_batch(df, batch_id)``.

    ``write_batch`` must replace what an earlier attempt of the same batch
    wrote; together with the checkpoint this gives exactly-once results.
    With ``available_now`` the query processes what is there and stops.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def changelog_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))

    return write


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows written by micro-batches, without the batch column."""
    if not any(name.startswith(f"{BATCH_COLUMN}=") for name in list_dir(spark, table_dir)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).drop(BATCH_COLUMN)


def read_changelog(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current value of each key: its row from the latest batch that updated it."""
    if not any(name.startswith(f"{BATCH_COLUMN}=") for name in list_dir(spark, table_dir)):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(table_dir)
    latest = latest_by_key(rows, keys, [BATCH_COLUMN])
    columns = [f.split()[0] for f in schema.split(",")]
    return latest.select(*[F.col(c) for c in columns])
