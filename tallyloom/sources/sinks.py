"""Writers: tab-separated reports, per-file byte slices and partitioned tables."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.session import arrow_uri, list_dir, shared_dir


def report_line(df: DataFrame) -> Column:
    """All columns as text joined by TAB; a null becomes empty text.

    Dates render as ``yyyy-MM-dd``.  A single column is written bare.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return F.concat_ws("\t", *parts)


def render_report(df: DataFrame) -> DataFrame:
    """``line``: the report lines of ``df`` without writing them."""
    return df.select(report_line(df).alias("line"))


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text part files into a new folder.

    Fails when ``path`` already exists, so a report is never overwritten.
    """
    render_report(df).write.mode("errorifexists").text(path)


def publish_report(df: DataFrame, path: str) -> DataFrame:
    """Compute ``df`` once, write it as a report and return the computed rows."""
    shared_dir(df.sparkSession)
    finished = df.checkpoint()
    write_report(finished, path)
    return finished


def publish_quarantine(good: DataFrame, bad: DataFrame, folder: str) -> DataFrame:
    """Write the tables ``parsed`` and ``quarantine`` under ``folder``; returns the second as read back."""
    good.write.parquet(f"{folder}/parsed")
    bad.write.parquet(f"{folder}/quarantine")
    return bad.sparkSession.read.schema(bad.schema).parquet(f"{folder}/quarantine")


def _safe_relative(path: str) -> str:
    parts = [p for p in posixpath.normpath("/" + path).split("/") if p not in ("", ".", "..")]
    return "/".join(parts)


def _slice_writer(out_dir: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(out_dir)
        for batch in batches:
            written = []
            for path, data in zip(batch["path"], batch["slice"]):
                target = f"{root.rstrip('/')}/{_safe_relative(path)}"
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write(bytes(data))
                written.append(len(data))
            yield pd.DataFrame({"path": batch["path"], "written": pd.Series(written, dtype="int64")})

    return write


def write_slices(slices: DataFrame, out_dir: str) -> DataFrame:
    """Write each ``slice`` as its own file ``<out_dir>/<path>``; returns ``path, written``.

    Files are written by the tasks that hold them; re-running a task rewrites
    the same files, so a retried task leaves no partial output behind.  The
    returned frame is lazy: writing happens when it is evaluated.
    """
    return slices.select("path", "slice").mapInPandas(
        _slice_writer(arrow_uri(slices.sparkSession, out_dir)), "path string, written bigint"
    )


def write_partitioned_by_year(df: DataFrame, path: str) -> None:
    """Write a Parquet table partitioned by ``year``, replacing only the years present."""
    (
        # Brings a year together, so that not every task writes a file for it; large years are split.
        df.hint("rebalance", "year").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def read_latest_version(spark: SparkSession, table_dir: str) -> tuple[int, DataFrame | None]:
    """Highest committed version of a versioned table, and its rows."""
    versions = sorted(
        int(name.split("=", 1)[1])
        for name in list_dir(spark, table_dir)
        if name.startswith("version=")
        and "_SUCCESS" in list_dir(spark, f"{table_dir}/{name}")
    )
    if not versions:
        return 0, None
    latest = versions[-1]
    return latest, spark.read.parquet(f"{table_dir}/version={latest}")


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write one version folder; a rerun after a failure rewrites it whole."""
    target = f"{table_dir}/version={version}"
    df.write.mode("overwrite").parquet(target)
    return target
