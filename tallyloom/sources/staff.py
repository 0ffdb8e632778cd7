"""Employee records: ``empno,ename,job,mgr,hiredate,sal,comm,deptno``.

No header and no quoting.  Fields are trimmed of characters U+0000..U+0020,
empty fields are null, and fields after the eighth are ignored.  Numbers
that are not an optional minus sign and digits, and unreadable dates, become
null instead of failing the job; :func:`staff_quarantine` lists such lines
with the first reason so they can be fixed upstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import lenient_hire_date
from tallyloom.functions.fields import field, strict_integer, trim_padding
from tallyloom.sources.tables import distinct_lines

STAFF_FIELDS = ("empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno")
EMPLOYEE_COLUMNS = STAFF_FIELDS + ("path", "line_no")


def _parts(line: Column) -> Column:
    return F.split(line, ",", -1)


def non_blank(lines: DataFrame, column: str = "line") -> DataFrame:
    return lines.where(trim_padding(F.col(column)) != F.lit(""))


def _trimmed_fields(rows: DataFrame, *keep: str) -> DataFrame:
    """``path, line_no, line, _n``, the eight trimmed fields ``_f0`` .. ``_f7``, and columns to ``keep``.

    Splitting and trimming once in their own projection lets every later
    test of a field reuse it instead of re-splitting the line.
    """
    parts = _parts(F.col("line"))
    return rows.select(
        "path",
        "line_no",
        "line",
        *keep,
        F.size(parts).alias("_n"),
        *[field(parts, i).alias(f"_f{i}") for i in range(len(STAFF_FIELDS))],
    )


def parse_staff_lines(lines: DataFrame, *keep: str, dedupe: bool = True) -> DataFrame:
    """Typed employee rows, one per ``(path, line_no)`` of a non-blank line.

    With ``dedupe=False`` re-delivered copies are kept; callers that pick one
    row per key afterwards (such as :func:`latest_employees`) skip the extra
    shuffle that way.  Columns of ``lines`` to ``keep`` come first.
    """
    rows = non_blank(lines)
    if dedupe:
        rows = distinct_lines(rows)
    f = [F.col(f"_f{i}") for i in range(len(STAFF_FIELDS))]
    return _trimmed_fields(rows, *keep).select(
        *keep,
        "path",
        "line_no",
        strict_integer(f[0]).alias("empno"),
        f[1].alias("ename"),
        f[2].alias("job"),
        strict_integer(f[3]).alias("mgr"),
        lenient_hire_date(f[4]).alias("hiredate"),
        strict_integer(f[5]).alias("sal"),
        strict_integer(f[6]).alias("comm"),
        strict_integer(f[7], "int").alias("deptno"),
    )


def _staff_reasons(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, reason`` of non-blank lines; ``reason`` is null for valid ones."""
    f = [F.col(f"_f{i}") for i in range(len(STAFF_FIELDS))]

    def bad_int(i: int, type_name: str = "bigint") -> Column:
        return f[i].isNotNull() & strict_integer(f[i], type_name).isNull()

    reason = (
        F.when(F.col("_n") != 8, "field_count")
        .when(strict_integer(f[0]).isNull(), "bad_empno")
        .when(bad_int(3) | bad_int(5) | bad_int(6) | bad_int(7, "int"), "bad_number")
        .when(f[4].isNotNull() & lenient_hire_date(f[4]).isNull(), "bad_date")
    )
    return _trimmed_fields(non_blank(lines)).select("path", "line_no", "line", reason.alias("reason"))


def staff_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, with the first failing reason.

    Reasons, in order: ``field_count`` (not exactly 8 fields), ``bad_empno``,
    ``bad_number`` (mgr, sal, comm or deptno present but not an integer) and
    ``bad_date`` (hire date present but unreadable).
    """
    return distinct_lines(_staff_reasons(lines).where(F.col("reason").isNotNull()))


def valid_staff_lines(lines: DataFrame) -> DataFrame:
    return _staff_reasons(lines).where(F.col("reason").isNull()).drop("reason")


def hire_date_texts(lines: DataFrame) -> DataFrame:
    """Every distinct trimmed, non-empty fifth field with the date it denotes."""
    raw = field(_parts(F.col("line")), 4)
    return (
        lines.select(raw.alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
        .select("raw", lenient_hire_date(F.col("raw")).alias("hiredate"))
    )
