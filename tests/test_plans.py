"""Physical plans: pushdown, pruning, no row-at-a-time Python."""

from __future__ import annotations

from tallyloom.operators import weather as weather_ops
from tallyloom.plans import text, weather, workforce
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weather_scan_reads_only_needed_columns(spark):
    readings = weather.readings(spark, str(data_root() / "sf0.01"), dedupe=False)
    plan = plan_of(weather_ops.min_temperature_by_year(readings))
    assert "ReadSchema: struct<line:string>" in plan
    assert "Exchange" in plan and "partial_min" in plan


def test_no_python_udfs_in_report_plans(spark):
    folder = str(data_root() / "sf0.01")
    for df in (
        workforce.employees_with_department(spark, folder),
        workforce.department_top_earners(spark, folder),
        weather.yearly_temperature_summary(spark, folder),
        text.word_count_plain(spark, folder),
    ):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_group_limits_before_shuffle(spark):
    plan = plan_of(workforce.department_top_earners(spark, str(data_root() / "sf0.01")))
    assert "WindowGroupLimit" in plan
