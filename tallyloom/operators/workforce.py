"""Workforce reports over employees and departments.

Employees are the current rows of :func:`latest_employees`, one per
``empno``; departments are one row per ``deptno``.  Reports that group by
department *name* merge departments sharing a name.  Money sums are exact
64-bit integers and means truncate toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import truncating_div
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ranking import global_positions, top_k, top_k_per_group
from tallyloom.operators.versions import latest_by_key
from tallyloom.sources.staff import EMPLOYEE_COLUMNS


def latest_employees(parsed: DataFrame) -> DataFrame:
    """One row per ``empno``: the parsed line with the greatest ``(path, line_no)``.

    The winning line replaces every field, nulls included.  ``parsed`` may
    lack columns that a job doesn't need.
    """
    with_key = parsed.where(F.col("empno").isNotNull())
    columns = [c for c in EMPLOYEE_COLUMNS if c in parsed.columns]
    return latest_by_key(with_key, ["empno"], ["path", "line_no"]).select(*columns)


def attach_department(emp: DataFrame, dept: DataFrame, how: str = "inner") -> DataFrame:
    """Employees with ``dname`` and ``loc`` of their department, joined on ``deptno``.

    The department table is a small dimension; it is broadcast after a
    row-count check, so the employee side is never shuffled for this join.
    """
    return emp.join(broadcast_if_small(dept.select("deptno", "dname", "loc")), "deptno", how)


def _salaried(joined: DataFrame) -> DataFrame:
    return joined.where(F.col("sal").isNotNull())


def salary_by_department(joined: DataFrame) -> DataFrame:
    """``dname, total_sal`` over employees with a salary."""
    return _salaried(joined).groupBy("dname").agg(F.sum("sal").alias("total_sal"))


def department_headcount_average(joined: DataFrame) -> DataFrame:
    """``dname, headcount, avg_sal``: salaried employees and their truncated mean."""
    return (
        _salaried(joined)
        .groupBy("dname")
        .agg(F.count("sal").alias("headcount"), F.sum("sal").alias("_total"))
        .select("dname", "headcount", truncating_div(F.col("_total"), F.col("headcount")).alias("avg_sal"))
    )


def earliest_hire_by_department(joined: DataFrame) -> DataFrame:
    """``dname, empno, ename, hiredate``: the first hire; ties go to the lowest ``empno``."""
    first = F.min_by(F.struct("hiredate", "empno", "ename"), F.struct("hiredate", "empno"))
    return (
        joined.where(F.col("hiredate").isNotNull())
        .groupBy("dname")
        .agg(first.alias("_first"))
        .select("dname", "_first.empno", "_first.ename", "_first.hiredate")
    )


def salary_by_city(joined: DataFrame) -> DataFrame:
    """``loc, total_sal`` across all departments of each city."""
    return _salaried(joined).groupBy("loc").agg(F.sum("sal").alias("total_sal"))


def employees_with_prefix(emp: DataFrame, dept: DataFrame, prefix: str = "J") -> DataFrame:
    """``empno, ename, dname`` of employees whose name starts with ``prefix``.

    Comparison is code point by code point and case-sensitive.  Employees of
    an unknown or missing department stay, with a null ``dname``.
    """
    named = emp.where(F.col("ename").startswith(prefix))
    return attach_department(named, dept, "left").select("empno", "ename", "dname")


def _manager_salaries(emp: DataFrame) -> DataFrame:
    return emp.where(F.col("sal").isNotNull()).select(
        F.col("empno").alias("_mgr_empno"), F.col("sal").alias("_mgr_sal")
    )


def with_manager_salary(emp: DataFrame) -> DataFrame:
    """Employees with a manager and a salary, plus ``mgr_sal``.

    ``mgr_sal`` is the manager's salary, or 0 when the manager is not an
    employee or has no salary.  The join is on equality of ``mgr`` and
    ``empno``; a manager with many reports is a hot key that adaptive skew
    handling splits.
    """
    reports = emp.where(F.col("mgr").isNotNull() & F.col("sal").isNotNull())
    managers = _manager_salaries(emp)
    joined = reports.join(managers, reports["mgr"] == managers["_mgr_empno"], "left")
    return joined.withColumn("mgr_sal", F.coalesce(F.col("_mgr_sal"), F.lit(0).cast("bigint"))).drop(
        "_mgr_empno", "_mgr_sal"
    )


def earning_more_than_manager(emp: DataFrame) -> DataFrame:
    """``empno, ename, sal, mgr_sal`` where the salary is strictly above the manager's."""
    return (
        with_manager_salary(emp)
        .where(F.col("sal") > F.col("mgr_sal"))
        .select("empno", "ename", "sal", "mgr_sal")
    )


def managers_outearned(emp: DataFrame) -> DataFrame:
    """``mgr, reports, earning_more`` per manager value, self-management excluded."""
    rel = with_manager_salary(emp).where(F.col("mgr") != F.col("empno"))
    return rel.groupBy("mgr").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("sal") > F.col("mgr_sal"), True)).alias("earning_more"),
    )


def above_average_salary(emp: DataFrame) -> DataFrame:
    """``empno, ename, sal, avg_sal`` above the truncated company mean.

    The mean is a scalar subquery: Spark evaluates the one-row aggregate
    first and uses it as a constant in the filter.
    """
    stats = emp.agg(F.sum("sal").alias("_t"), F.count("sal").alias("_n"))
    mean = stats.select(truncating_div(F.col("_t"), F.col("_n")).alias("avg_sal")).scalar()
    return (
        emp.where(F.col("sal").isNotNull())
        .withColumn("avg_sal", mean)
        .where(F.col("sal") > F.col("avg_sal"))
        .select("empno", "ename", "sal", "avg_sal")
    )


def top_earners(emp: DataFrame, k: int = 3) -> DataFrame:
    """``rank, empno, ename, sal``: best paid first, equal salaries by ``empno``."""
    order = [F.col("sal").desc(), F.col("empno").asc()]
    best = top_k(emp.where(F.col("sal") > 0).select("empno", "ename", "sal"), order, k)
    return best.select("rank", "empno", "ename", "sal")


def department_top_earners(joined: DataFrame, k: int = 3) -> DataFrame:
    """``dname, rank, empno, ename, sal``: the top ``k`` of each department name."""
    order = [F.col("sal").desc(), F.col("empno").asc()]
    ranked = top_k_per_group(
        joined.where(F.col("sal") > 0).select("dname", "empno", "ename", "sal"), ["dname"], order, k
    )
    return ranked.select("dname", "rank", "empno", "ename", "sal")


def total_income_ranking(emp: DataFrame) -> DataFrame:
    """``position, empno, ename, total_income`` by salary plus commission.

    A missing commission counts as 0; a missing salary gives a null income,
    ranked last.  Positions come from a distributed global sort.
    """
    income = emp.select(
        "empno", "ename", (F.col("sal") + F.coalesce(F.col("comm"), F.lit(0))).alias("total_income")
    )
    ranked = global_positions(income, [F.col("total_income").desc_nulls_last(), F.col("empno").asc()])
    return ranked.select("position", "empno", "ename", "total_income")


def department_salary_above_average(joined: DataFrame) -> DataFrame:
    """``empno, ename, dname, sal, dept_avg``: above the truncated mean of the department name."""
    avgs = department_headcount_average(joined).select(
        F.col("dname").alias("_dname"), F.col("avg_sal").alias("dept_avg")
    )
    salaried = _salaried(joined)
    return (
        salaried.join(avgs, salaried["dname"].eqNullSafe(avgs["_dname"]))
        .where(F.col("sal") > F.col("dept_avg"))
        .select("empno", "ename", "dname", "sal", "dept_avg")
    )


def hire_cohorts(joined: DataFrame) -> DataFrame:
    """``hire_year, dname, hires, total_sal`` over employees with a hire date."""
    return (
        joined.where(F.col("hiredate").isNotNull())
        .groupBy(F.year("hiredate").alias("hire_year"), "dname")
        .agg(F.count(F.lit(1)).alias("hires"), F.sum("sal").alias("total_sal"))
    )


def department_payroll_summary(joined: DataFrame) -> DataFrame:
    """One overview row per department name with at least one employee."""
    agg = joined.groupBy("dname").agg(
        F.count(F.lit(1)).alias("staff"),
        F.count("sal").alias("headcount"),
        F.sum("sal").alias("total_sal"),
        F.min("sal").alias("min_sal"),
        F.max("sal").alias("max_sal"),
        F.min("hiredate").alias("earliest_hire"),
    )
    return agg.select(
        "dname",
        "staff",
        "headcount",
        "total_sal",
        truncating_div(F.col("total_sal"), F.col("headcount")).alias("avg_sal"),
        "min_sal",
        "max_sal",
        "earliest_hire",
    )


def city_department_rollup(joined: DataFrame) -> DataFrame:
    """Salary totals per (city, department name), per city and overall.

    ``grouping_id`` tells subtotal rows from groups whose key really is null.
    """
    rolled = _salaried(joined).rollup("loc", "dname").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("sal").alias("total_sal"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "department").when(F.col("_gid") == 1, "city").otherwise("all")
    return rolled.select(level.alias("level"), "loc", "dname", "employees", "total_sal")


def city_staffing(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """``loc, departments, employees`` for every city of the department table."""
    per_dept = emp.where(F.col("deptno").isNotNull()).groupBy("deptno").agg(
        F.count(F.lit(1)).alias("_staff")
    )
    return (
        dept.join(per_dept, "deptno", "left")
        .groupBy("loc")
        .agg(
            F.count(F.lit(1)).alias("departments"),
            F.coalesce(F.sum("_staff"), F.lit(0)).cast("bigint").alias("employees"),
        )
    )


def salary_quantiles(joined: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``dname, headcount, p25, p50, p75, p90`` from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per group that is merged
    map-side, so a large department never needs its salaries in one place.
    Rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("sal", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = _salaried(joined).groupBy("dname").agg(F.count("sal").alias("headcount"), q.alias("_q"))
    return agg.select(
        "dname",
        "headcount",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def missing_manager_staff(emp: DataFrame) -> DataFrame:
    """``empno, ename, mgr`` where ``mgr`` names no employee."""
    known = emp.select(F.col("empno").alias("_known"))
    with_mgr = emp.where(F.col("mgr").isNotNull())
    return with_mgr.join(known, with_mgr["mgr"] == known["_known"], "left_anti").select(
        "empno", "ename", "mgr"
    )


def unknown_department_staff(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """``empno, ename, deptno`` where the department is missing or unknown."""
    return emp.join(broadcast_if_small(dept.select("deptno")), "deptno", "left_anti").select(
        "empno", "ename", "deptno"
    )
