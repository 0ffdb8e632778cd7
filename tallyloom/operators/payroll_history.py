"""Payroll at the end of each year, from dated versions of employee records.

A version holds from the day it takes effect until the employee's next one.  Only
the last version of each year matters for year-ends, and departments gain and
lose salaries only in years in which a record changes.  So versions are reduced
to one per employee and year, then to changes per department and year, which are
added up.  No table has a row for each employee and year-end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.workforce import attach_department


def last_effective_year(versions: DataFrame) -> int | None:
    return versions.agg(F.max(F.year("effective_on"))).first()[0]


def delivery_year(path: Column) -> Column:
    """The four digits before ``.csv`` at the end of a path, or null."""
    return F.nullif(F.regexp_extract(path, r"([0-9]{4})\.csv\z", 1), F.lit("")).cast("int")


def records_by_year(versions: DataFrame, known_from: Column, last_year: int | None) -> DataFrame:
    """``empno, since, until, sal, deptno``: the record of each employee at the ends of years.

    A version counts from the year ``known_from``.  Of those that count, the one
    with the greatest ``(effective_on, path, line_no)`` is the record; it stays
    so up to the end of ``until``.
    """
    latest = F.max(F.struct("effective_on", "path", "line_no", "sal", "deptno"))
    yearly = versions.groupBy("empno", known_from.alias("since")).agg(latest.alias("record")).where(F.col("since") <= last_year)
    in_order = Window.partitionBy("empno").orderBy("since")
    return yearly.select(
        "empno",
        "since",
        (F.coalesce(F.lead("since").over(in_order), F.lit(last_year).cast("int") + 1) - 1).alias("until"),
        F.max("record").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("record"),
    ).select("empno", "since", "until", "record.sal", "record.deptno")


def yearly_payroll(records: DataFrame, departments: DataFrame) -> DataFrame:
    """``year, dname, headcount, total_sal`` of employees with a salary and a known department.

    Departments that share a name count as one.
    """
    counted = attach_department(records.where(F.col("sal").isNotNull()), departments)
    joins = F.struct(F.col("since").alias("year"), F.lit(1).alias("heads"), F.col("sal").alias("sal"))
    leaves = F.struct((F.col("until") + 1).alias("year"), F.lit(-1).alias("heads"), (-F.col("sal")).alias("sal"))
    changes = (
        counted.select("dname", F.inline(F.array(joins, leaves)))
        .groupBy("dname", "year")
        .agg(F.sum("heads").alias("heads"), F.sum("sal").alias("sal"))
    )
    in_order = Window.partitionBy("dname").orderBy("year")
    # The last change of a department takes everyone out, after the last year-end.
    return (
        changes.select(
            "dname",
            "year",
            F.lead("year").over(in_order).alias("next"),
            F.sum("heads").over(in_order).alias("headcount"),
            F.sum("sal").over(in_order).alias("total_sal"),
        )
        .where("headcount > 0")
        .select(F.explode(F.expr("sequence(year, next - 1)")).alias("year"), "dname", "headcount", "total_sal")
    )


def salary_trend(payroll: DataFrame) -> DataFrame:
    """``payroll`` with ``change``: the total less that of the calendar year before, null without one."""
    before = Window.partitionBy("dname").orderBy("year").rangeBetween(-1, -1)
    return payroll.withColumn("change", F.col("total_sal") - F.max("total_sal").over(before))


def restatement(first: DataFrame, current: DataFrame) -> DataFrame:
    """Yearly payrolls as first known and as known now, side by side; 0 where one has no row."""

    def marked(payroll: DataFrame, is_first: bool) -> DataFrame:
        return payroll.withColumn("is_first", F.lit(is_first))

    def total(column: str, is_first: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("is_first") == is_first, F.col(column))), F.lit(0))

    return (
        marked(first, True)
        .union(marked(current, False))
        .groupBy("year", "dname")
        .agg(
            total("headcount", True).alias("first_headcount"),
            total("total_sal", True).alias("first_total_sal"),
            total("headcount", False).alias("current_headcount"),
            total("total_sal", False).alias("current_total_sal"),
        )
        .withColumn("restated", F.col("current_total_sal") - F.col("first_total_sal"))
    )
