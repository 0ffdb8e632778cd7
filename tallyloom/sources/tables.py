"""Reading the raw tables of a data folder.

Raw text arrives as line tables ``(path, line_no, line)``: one row per line
of a delivered file.  A file may be delivered more than once, so the same
``(path, line_no)`` can appear in several identical rows; those copies must
count once wherever a count or sum depends on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_KEY = ("path", "line_no")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Collapse re-delivered copies: one row per ``(path, line_no)``.

    Copies of a ``(path, line_no)`` are identical rows, so a whole-row
    ``distinct`` gives the same result as keeping one row per key.  It plans
    as a hash aggregate with a map-side partial step, where keeping the first
    row per key would sort every line.
    """
    return lines.distinct()
