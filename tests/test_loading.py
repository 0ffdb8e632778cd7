from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.dates import lenient_hire_date
from tallyloom.sources.departments import current_departments
from tallyloom.sources.sinks import render_report, write_report
from tallyloom.sources.staff import parse_staff_lines, staff_quarantine
from tests.fixtures import line_frame


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05-3月-79", dt.date(1979, 3, 5)),
        ("01-1月-49", dt.date(2049, 1, 1)),
        ("01-1月-50", dt.date(1950, 1, 1)),
        ("09-10月-2016", dt.date(2016, 10, 9)),
        ("31-2月-81", dt.date(1981, 3, 3)),
        ("01-13月-81", dt.date(1982, 1, 1)),
        ("00-13月-88", dt.date(1988, 12, 31)),
        ("05-3月-79x", dt.date(1979, 3, 5)),
        ("soon", None),
        ("", None),
    ],
)
def test_lenient_hire_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_hire_date(F.col("t")).alias("d")).collect()[0]["d"]
    assert got == expected


def test_staff_fields(spark):
    rows = parse_staff_lines(line_frame(spark, ["9, EVE ,X,,,abc,, 2", "10,BO", "   ", "\t"])).orderBy("line_no").collect()
    assert len(rows) == 2
    eve, bo = rows
    assert (eve["empno"], eve["ename"], eve["job"], eve["deptno"]) == (9, "EVE", "X", 2)
    assert eve["mgr"] is None and eve["sal"] is None and eve["hiredate"] is None
    assert (bo["empno"], bo["ename"], bo["job"], bo["deptno"]) == (10, "BO", None, None)


def test_staff_quarantine_first_reason(spark):
    lines = [
        "1,A,J,,05-3月-79,100,,1",
        "2,B",
        "x,C,J,,05-3月-79,100,,1",
        "3,D,J,,05-3月-79,1 200,,1",
        "4,E,J,,soon,100,,1",
        "5,F,J,,05-3月-79,12.5,,1,extra",
    ]
    got = {r["line_no"]: r["reason"] for r in staff_quarantine(line_frame(spark, lines)).collect()}
    assert got == {2: "field_count", 3: "bad_empno", 4: "bad_number", 5: "bad_date", 6: "field_count"}


def test_department_later_line_wins(spark):
    lines = line_frame(spark, ["deptno,dname,loc", "1,OLD,OSLO", "1,LAB,OSLO", "", "x7,BAD,NOWHERE"])
    rows = current_departments(lines).collect()
    assert [(r["deptno"], r["dname"], r["loc"]) for r in rows] == [(1, "LAB", "OSLO")]


def test_report_rendering_and_no_overwrite(spark, scratch_dir):
    df = spark.createDataFrame([("a", None, 3)], "a string, b string, c int")
    assert render_report(df).collect()[0]["line"] == "a\t\t3"
    target = f"{scratch_dir}/report"
    write_report(df, target)
    assert spark.read.text(target).collect()[0]["value"] == "a\t\t3"
    with pytest.raises(Exception):
        write_report(df, target)
