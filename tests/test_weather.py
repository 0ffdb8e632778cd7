from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import weather
from tallyloom.sources.weather import parse_weather_lines, weather_quarantine
from tests.fixtures import weather_line

LINES = [
    weather_line("1971", "+0022", "1"),
    weather_line("1971", "-0011", "5"),
    weather_line("1971", "-0018", "0"),
    weather_line("1971", "+9999", "9"),
    weather_line("1971", "-0100", "2"),
    weather_line("1971", "-0051", "3"),
    weather_line("1972", "+0005", "4"),
    weather_line("1972", "+9999", "2"),
    weather_line("1972", "-0300"),
    weather_line("1973", "+0040", "7"),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [("w.txt", i + 1, None, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, received_at timestamp, line string")
    return parse_weather_lines(lines, missing_flag=True)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_yearly_minimum(readings):
    assert as_dict(weather.min_temperature_by_year(readings), "year", "min_temperature") == {1971: -18, 1972: 5}


def test_means_truncate_toward_zero(readings):
    accepted = weather.avg_temperature_by_year(readings, quality="accepted")
    flagged = weather.avg_temperature_by_year(readings, quality="flagged")
    assert as_dict(accepted, "year", "avg_temperature") == {1971: -2, 1972: 5}
    assert as_dict(flagged, "year", "avg_temperature") == {1971: -75, 1973: 40}


def test_cut_line_has_no_quality(readings):
    row = readings.where(F.col("line_no") == 9).collect()[0]
    assert row["temperature"] == -300 and row["quality"] is None


def test_summary_agrees_with_yearly_jobs(readings):
    rows = {r["year"]: r for r in weather.yearly_summary(readings).collect()}
    assert rows[1971]["missing"] == 1 and rows[1971]["accepted"] == 3 and rows[1971]["flagged"] == 2
    assert rows[1971]["min_accepted"] == -18 and rows[1971]["mean_accepted"] == -2
    assert rows[1971]["mean_flagged"] == -75 and rows[1973]["min_accepted"] is None


def test_quarantine_reasons(spark):
    good = weather_line("1980", "+0010", "1")
    rows = [
        ("q.txt", 1, None, good),
        ("q.txt", 2, None, good[:50]),
        ("q.txt", 3, None, good[:15] + "19x0" + good[19:]),
        ("q.txt", 4, None, good[:87] + "+00a1" + good[92:]),
        ("q.txt", 5, None, good[:87] + "+9999" + good[92:]),
        ("q.txt", 6, None, ""),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, received_at timestamp, line string")
    assert as_dict(weather_quarantine(lines), "line_no", "reason") == {2: "short", 3: "bad_year", 4: "bad_temperature"}


def test_observation_time_is_utc_and_validated(spark):
    base = "0000Q0000190001" + "195101030500" + "x" * 60 + "+0010" + "1"
    bad = "0000Q0000190001" + "195113030500" + "x" * 60 + "+0010" + "1"
    lines = spark.createDataFrame(
        [("a", 1, None, base), ("a", 2, None, bad)], "path string, line_no bigint, received_at timestamp, line string"
    )
    rows = {r["line_no"]: r for r in parse_weather_lines(lines).collect()}
    assert rows[1]["observed_at"].isoformat() == "1951-01-03T05:00:00"
    assert rows[1]["station"] == "Q0000190001" and rows[2]["observed_at"] is None


def test_late_rule_is_strict(spark):
    import datetime as dt

    obs = "0000Q0000190001" + "195101030500" + "x" * 60 + "+0010" + "1"
    at = dt.datetime(1951, 1, 3, 5, 0)
    lines = spark.createDataFrame(
        [("a", 1, at + dt.timedelta(hours=48), obs), ("a", 2, at + dt.timedelta(hours=48, seconds=1), obs), ("a", 3, None, obs)],
        "path string, line_no bigint, received_at timestamp, line string",
    )
    late = weather.late_readings(parse_weather_lines(lines)).collect()
    assert [r["line_no"] for r in late] == [2]
