from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import workforce
from tallyloom.sources.departments import current_departments
from tallyloom.sources.staff import parse_staff_lines
from tests.fixtures import DEPT, STAFF, line_frame


@pytest.fixture(scope="module")
def emp(spark):
    return workforce.latest_employees(parse_staff_lines(line_frame(spark, STAFF)))


@pytest.fixture(scope="module")
def dept(spark):
    return current_departments(line_frame(spark, DEPT, "d.csv"))


@pytest.fixture(scope="module")
def joined(emp, dept):
    return workforce.attach_department(emp, dept)


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_salary_by_department_name_merges_namesakes(joined):
    assert as_set(workforce.salary_by_department(joined), "dname", "total_sal") == {("LAB", 1951), ("SHOP", 1304)}


def test_headcount_and_truncated_mean(joined):
    got = as_set(workforce.department_headcount_average(joined), "dname", "headcount", "avg_sal")
    assert got == {("LAB", 3, 650), ("SHOP", 3, 434)}


def test_earliest_hire_tie_goes_to_lowest_empno(joined):
    got = as_set(workforce.earliest_hire_by_department(joined), "dname", "ename", "hiredate")
    assert got == {("LAB", "MAX", dt.date(1978, 12, 31)), ("SHOP", "JO", dt.date(1981, 7, 1))}


def test_salary_by_city(joined):
    assert as_set(workforce.salary_by_city(joined), "loc", "total_sal") == {("LIMA", 1405), ("OSLO", 1850)}


def test_name_prefix_keeps_unknown_department(emp, dept):
    got = as_set(workforce.employees_with_prefix(emp, dept, "J"), "ename", "dname")
    assert got == {("JIN", "LAB"), ("JO", "SHOP"), ("JUNE", None)}


def test_earning_more_than_manager(emp):
    got = as_set(workforce.earning_more_than_manager(emp), "ename", "sal", "mgr_sal")
    assert got == {("JIN", 950, 900), ("KAI", 502, 401), ("JUNE", 900, 0)}


def test_above_company_mean(emp):
    got = as_set(workforce.above_average_salary(emp), "ename", "sal", "avg_sal")
    assert got == {("ADA", 900, 593), ("JIN", 950, 593), ("JUNE", 900, 593)}


def test_top_earners_ties_by_empno(emp):
    rows = workforce.top_earners(emp, 3).orderBy("rank").collect()
    assert [(r["rank"], r["ename"], r["sal"]) for r in rows] == [(1, "JIN", 950), (2, "ADA", 900), (3, "JUNE", 900)]


def test_total_income_order_and_null_last(emp):
    rows = workforce.total_income_ranking(emp.repartition(3)).orderBy("position").collect()
    assert [(r["ename"], r["total_income"]) for r in rows] == [
        ("JO", 1001), ("JIN", 950), ("ADA", 900), ("JUNE", 900), ("KAI", 502), ("jay", 401), ("MAX", 101), ("LEE", None)
    ]
    assert [r["position"] for r in rows] == list(range(1, 9))


def test_rollup_levels(joined):
    rows = workforce.city_department_rollup(joined).collect()
    levels = {(r["level"], r["loc"], r["dname"]): r["total_sal"] for r in rows}
    assert levels[("all", None, None)] == 3255
    assert levels[("city", "LIMA", None)] == 1405
    assert levels[("department", "LIMA", "LAB")] == 101


def test_department_top_earners_match_top_earners_per_group(joined, emp):
    per_group = workforce.department_top_earners(joined, 3).collect()
    for dname in {"LAB", "SHOP"}:
        alone = workforce.top_earners(joined.where(F.col("dname") == dname), 3).collect()
        mine = sorted((r["rank"], r["empno"]) for r in per_group if r["dname"] == dname)
        assert mine == sorted((r["rank"], r["empno"]) for r in alone)


def test_later_line_replaces_whole_row(spark):
    lines = line_frame(spark, ["1,ADA,CLERK,,05-3月-79,900,5,1"], "a.csv").unionByName(
        line_frame(spark, ["1,ADA,CLERK,,05-3月-79,,,2"], "b.csv")
    )
    row = workforce.latest_employees(parse_staff_lines(lines)).collect()[0]
    assert (row["sal"], row["comm"], row["deptno"], row["path"]) == (None, None, 2, "b.csv")


def test_dimension_join_is_broadcast(joined):
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_plans_as_take_ordered(emp):
    plan = workforce.top_earners(emp, 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_missing_managers_and_unknown_departments(emp, dept):
    assert as_set(workforce.missing_manager_staff(emp), "empno", "mgr") == {(7, 99)}
    assert as_set(workforce.unknown_department_staff(emp, dept), "empno", "deptno") == {(7, 9)}
