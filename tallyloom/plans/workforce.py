"""Workforce jobs over ``staff_lines`` and ``dept_lines``.

The employee set of every report is the current directory: one row per
``empno``, the latest delivered line winning.  Departments are one row per
``deptno`` in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import ancestors, distances, hierarchy, payroll_history, workforce
from tallyloom.operators.tables import merge_history, upsert_latest
from tallyloom.session import fresh_dir, shared_dir
from tallyloom.sources.departments import current_departments, parse_department_lines
from tallyloom.sources.sinks import publish_quarantine, publish_report, render_report
from tallyloom.sources.staff import hire_date_texts, parse_staff_lines, staff_quarantine, valid_staff_lines
from tallyloom.sources.stored_files import read_text_lines
from tallyloom.sources.tables import read_table


def staff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_lines").select("path", "line_no", "line")


def dept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dept_lines").select("path", "line_no", "line")


def employees(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current employee directory, computed in-plan (one shuffle on ``empno``).

    With ``columns``, only these are parsed and shuffled besides the keys.
    """
    parsed = parse_staff_lines(staff_lines(spark, data_dir), dedupe=False)
    if columns:
        parsed = parsed.select("empno", *columns, "path", "line_no")
    return workforce.latest_employees(parsed)


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_departments(dept_lines(spark, data_dir))


def joined_employees(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return workforce.attach_department(
        employees(spark, data_dir, "deptno", *columns), departments(spark, data_dir)
    )


def _report(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    return publish_report(df, out_dir or fresh_dir(spark, name))


# Loading and validation


def staff_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employee rows, one per distinct non-blank line."""
    return parse_staff_lines(staff_lines(spark, data_dir))


def staff_lines_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write failing employee lines, with the first reason, to one table and the others parsed to another.

    Returns the table of failing lines.
    """
    lines = staff_lines(spark, data_dir)
    bad = staff_quarantine(lines)
    good = parse_staff_lines(valid_staff_lines(lines))
    return publish_quarantine(good, bad, out_dir or fresh_dir(spark, "staff_lines"))


def dept_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department dimension, later lines replacing earlier ones."""
    return departments(spark, data_dir)


def hire_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw hire-date text with the date it denotes."""
    return hire_date_texts(staff_lines(spark, data_dir))


def employee_directory_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the staff lines into a persistent directory table, one row per ``empno``."""
    parsed = parse_staff_lines(staff_lines(spark, data_dir), dedupe=False).where(F.col("empno").isNotNull())
    updates = parsed.select(
        "empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno", "path", "line_no"
    )
    return upsert_latest(spark, table_dir or fresh_dir(spark, "employee_directory"), updates, ["empno"], ["path", "line_no"])


def employee_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version of every employee with the origin of the next version."""
    parsed = parse_staff_lines(staff_lines(spark, data_dir), dedupe=False).where(F.col("empno").isNotNull())
    rows = parsed.select("empno", "path", "line_no", "sal", "mgr", "deptno")
    history = merge_history(
        spark, table_dir or fresh_dir(spark, "employee_history"), rows, ["empno"], ["path", "line_no"]
    )
    return history.select(
        "empno",
        F.col("version").cast("int").alias("version"),
        "path",
        "line_no",
        "sal",
        "mgr",
        "deptno",
        "is_current",
        F.col("next_path").alias("superseded_by_path"),
        F.col("next_line_no").alias("superseded_by_line"),
    )


def department_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version of every department, marking the current one and changes."""
    rows = parse_department_lines(dept_lines(spark, data_dir))
    history = merge_history(
        spark,
        table_dir or fresh_dir(spark, "department_history"),
        rows,
        ["deptno"],
        ["path", "line_no"],
        compare=["dname", "loc"],
    )
    return history.select(
        "deptno",
        F.col("version").cast("int").alias("version"),
        "path",
        "line_no",
        "dname",
        "loc",
        "is_current",
        "changed",
    )


def employees_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees of known departments with department name and city."""
    return joined_employees(spark, data_dir, "ename", "sal").select("empno", "ename", "sal", "deptno", "dname", "loc")


def missing_manager_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.missing_manager_staff(employees(spark, data_dir, "ename", "mgr"))


def unknown_department_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.unknown_department_staff(employees(spark, data_dir, "ename", "deptno"), departments(spark, data_dir))


# Reports written as tab-separated text


def dept_salary_total_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total salary per department name."""
    df = workforce.salary_by_department(joined_employees(spark, data_dir, "sal"))
    return _report(spark, df, "dept_salary_total", out_dir)


def dept_headcount_avg_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Salaried headcount and truncated mean salary per department name."""
    df = workforce.department_headcount_average(joined_employees(spark, data_dir, "sal"))
    return _report(spark, df, "dept_headcount_avg", out_dir)


def dept_earliest_hire_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First hire per department name."""
    df = workforce.earliest_hire_by_department(joined_employees(spark, data_dir, "ename", "hiredate"))
    return _report(spark, df, "dept_earliest_hire", out_dir)


def city_salary_total_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total salary per city."""
    df = workforce.salary_by_city(joined_employees(spark, data_dir, "sal"))
    return _report(spark, df, "city_salary_total", out_dir)


def earns_more_than_manager_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employees paid strictly more than their direct manager."""
    df = workforce.earning_more_than_manager(employees(spark, data_dir, "ename", "mgr", "sal"))
    return _report(spark, df, "earns_more_than_manager", out_dir)


def above_average_salary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employees above the company-wide truncated mean salary."""
    df = workforce.above_average_salary(employees(spark, data_dir, "ename", "sal"))
    return _report(spark, df, "above_average_salary", out_dir)


def name_prefix_dept_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "J"
) -> DataFrame:
    """Employees whose name starts with ``prefix``, with their department name."""
    df = workforce.employees_with_prefix(employees(spark, data_dir, "ename", "deptno"), departments(spark, data_dir), prefix)
    return _report(spark, df, "name_prefix_dept", out_dir)


def top_salary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """The ``k`` best-paid employees in rank order."""
    df = workforce.top_earners(employees(spark, data_dir, "ename", "sal"), k)
    return _report(spark, df.orderBy("rank"), "top_salary", out_dir)


def total_income_ranking_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everyone by salary plus commission, highest first."""
    df = workforce.total_income_ranking(employees(spark, data_dir, "ename", "sal", "comm"))
    return _report(spark, df.orderBy("position"), "total_income_ranking", out_dir)


def reports_of_files(spark: SparkSession, staff_dir: str, dept_dir: str, out_dir: str) -> DataFrame:
    """Write the five reports on staff and departments from folders of text files.

    Each goes to its own new folder below ``out_dir``.  Returns ``report, line``.
    """
    shared_dir(spark)
    emp = workforce.latest_employees(parse_staff_lines(read_text_lines(spark, staff_dir), dedupe=False)).checkpoint()
    dept = current_departments(read_text_lines(spark, dept_dir))
    joined = workforce.attach_department(emp, dept)
    reports = {
        "dept_salary_total_report": workforce.salary_by_department(joined),
        "dept_headcount_avg_report": workforce.department_headcount_average(joined),
        "dept_earliest_hire_report": workforce.earliest_hire_by_department(joined),
        "city_salary_total_report": workforce.salary_by_city(joined),
        "name_prefix_dept_report": workforce.employees_with_prefix(emp, dept),
    }
    written = [
        render_report(publish_report(df, f"{out_dir}/{name}")).select(F.lit(name).alias("report"), "line")
        for name, df in reports.items()
    ]
    return reduce(DataFrame.union, written)


def report_lines_render(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The headcount report rendered as tab-separated lines, also written to a new folder."""
    lines = render_report(workforce.department_headcount_average(joined_employees(spark, data_dir, "sal")))
    return publish_report(lines, out_dir or fresh_dir(spark, "report_lines"))


# Analyses over departments


def department_payroll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.department_payroll_summary(joined_employees(spark, data_dir, "sal", "hiredate"))


def city_department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.city_department_rollup(joined_employees(spark, data_dir, "sal"))


def department_top_earners(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return workforce.department_top_earners(joined_employees(spark, data_dir, "ename", "sal"), k)


def department_salary_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.department_salary_above_average(joined_employees(spark, data_dir, "ename", "sal"))


def hire_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.hire_cohorts(joined_employees(spark, data_dir, "hiredate", "sal"))


def staff_department_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.city_staffing(employees(spark, data_dir, "deptno"), departments(spark, data_dir))


def approx_department_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.salary_quantiles(joined_employees(spark, data_dir, "sal"))


def managers_outearned_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.managers_outearned(employees(spark, data_dir, "mgr", "sal"))


# Payroll over time, from dated employee records


def staff_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of employee records; copies of a line are kept."""
    lines = read_table(spark, data_dir, "staff_revisions").select("path", "line_no", "effective_on", "line")
    return parse_staff_lines(lines, "effective_on", dedupe=False).where("empno IS NOT NULL AND effective_on IS NOT NULL")


def department_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and payroll of each department name at every year-end, with the change of the year."""
    versions = staff_versions(spark, data_dir)
    last_year = payroll_history.last_effective_year(versions)
    records = payroll_history.records_by_year(versions, F.year("effective_on"), last_year)
    return payroll_history.salary_trend(payroll_history.yearly_payroll(records, departments(spark, data_dir)))


def payroll_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's payroll per department name as first known at year-end and as known now.

    The difference comes from records that were delivered in later years.
    """
    versions = staff_versions(spark, data_dir)
    last_year = payroll_history.last_effective_year(versions)
    effective, delivered = F.year("effective_on"), payroll_history.delivery_year(F.col("path"))
    first_known = F.when(delivered.isNotNull(), F.greatest(effective, delivered))
    first, current = (
        payroll_history.yearly_payroll(
            payroll_history.records_by_year(versions, known_from, last_year), departments(spark, data_dir)
        )
        for known_from in (first_known, effective)
    )
    return payroll_history.restatement(first, current)


# Reporting hierarchy


def chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.management_chains(employees(spark, data_dir, "mgr"))


def management_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's chain of managers, self first, with depth and loop flag."""
    return chains(spark, data_dir)


def reporting_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.reporting_cycles(hierarchy.chain_walk(employees(spark, data_dir, "mgr")))


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.span_of_control(chains(spark, data_dir))


def subtree_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = employees(spark, data_dir, "mgr", "sal")
    return hierarchy.subtree_payroll(hierarchy.management_chains(emp), emp)


def org_level_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salaries at each depth of the hierarchy."""
    emp = employees(spark, data_dir, "mgr", "sal")
    ch = hierarchy.management_chains(emp).where(~F.col("cyclic")).select("empno", "depth")
    agg = ch.join(emp.select("empno", "sal"), "empno").groupBy("depth").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("sal").alias("salaried"),
        F.sum("sal").alias("total_sal"),
    )
    return agg.select(
        "depth", "employees", "salaried", "total_sal",
        F.when(F.col("salaried") > 0, F.call_function("div", F.col("total_sal"), F.col("salaried"))).alias("avg_sal"),
    )


def intermediary_counts_for_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intermediaries for every requested pair of ``contact_pairs``."""
    pairs = read_table(spark, data_dir, "contact_pairs").select("pair_id", "emp_a", "emp_b")
    return ancestors.intermediary_counts(ancestors.reporting_lines(employees(spark, data_dir, "mgr")), pairs)


def message_relay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pairs of colleagues need each employee to relay their messages, to find bottlenecks."""
    return ancestors.relay_load(ancestors.reporting_lines(employees(spark, data_dir, "mgr")))


def intermediary_count_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Intermediaries for every unordered pair of non-cyclic employees, written as a report."""
    df = hierarchy.all_pair_intermediaries(chains(spark, data_dir))
    return _report(spark, df, "intermediary_count", out_dir)


def intermediary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of employee pairs with each intermediary count, to see how far messages travel."""
    return distances.intermediary_histogram(chains(spark, data_dir))


def sampled_intermediary_histogram(spark: SparkSession, data_dir: str, samples: int = 400_000) -> DataFrame:
    """Share of each intermediary count over all pairs, from a uniform sample of pairs."""
    return hierarchy.sampled_intermediary_histogram(chains(spark, data_dir), samples)
