"""Department records: ``deptno,dname,loc``.

Lines whose first field is not an integer (headers, blank lines, junk) are
skipped.  A later line, by ``(path, line_no)`` with paths compared as binary
strings, replaces an earlier one for the same ``deptno``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import field, strict_integer
from tallyloom.operators.versions import latest_by_key


def parse_department_lines(lines: DataFrame) -> DataFrame:
    """Every department line with an integer ``deptno``; copies are kept."""
    parts = F.split(F.col("line"), ",", -1)
    return (
        lines.select(
            "path",
            "line_no",
            strict_integer(field(parts, 0), "int").alias("deptno"),
            field(parts, 1).alias("dname"),
            field(parts, 2).alias("loc"),
        )
        .where(F.col("deptno").isNotNull())
    )


def current_departments(lines: DataFrame) -> DataFrame:
    """One row per ``deptno``: ``deptno, dname, loc`` of its latest line."""
    versions = parse_department_lines(lines)
    latest = latest_by_key(versions, ["deptno"], ["path", "line_no"])
    return latest.select("deptno", "dname", "loc")
