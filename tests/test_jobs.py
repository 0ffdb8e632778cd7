"""Jobs over small tables of a data folder, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tallyloom.operators import words
from tallyloom.operators.weather import longest_gaps
from tallyloom.operators.weather_models import impute_temperatures, quality_features
from tallyloom.operators.workforce import salary_quantiles
from tallyloom.plans import text, weather, workforce
from tests.conftest import data_root
from tests.fixtures import DEPT, STAFF, line_frame

# Made-up lines; the second document repeats a word of the first.
DOCUMENTS = {"a.txt": ["Vo ba, vo", "", "ba x"], "b.txt": ["vo,"]}


@pytest.fixture()
def folder(spark, scratch_dir):
    first, second = (line_frame(spark, lines, path) for path, lines in DOCUMENTS.items())
    first.union(second).union(second).write.parquet(f"{scratch_dir}/text_lines.parquet")
    patterns = spark.createDataFrame([(1, ","), (2, ""), (3, "x")], "line_no bigint, pattern string")
    patterns.write.parquet(f"{scratch_dir}/skip_patterns.parquet")
    line_frame(spark, STAFF).union(line_frame(spark, ["1,ADA,CHIEF,,05-3月-79,999,,2"], "g.csv")).write.parquet(
        f"{scratch_dir}/staff_lines.parquet"
    )
    line_frame(spark, [*DEPT, "4,IDLE,ROME"]).write.parquet(f"{scratch_dir}/dept_lines.parquet")
    return scratch_dir


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_text_jobs(spark, folder):
    assert rows(text.text_lines_clean(spark, folder)) == [
        ("a.txt", 1, "vo ba vo"), ("a.txt", 2, ""), ("a.txt", 3, "ba "), ("b.txt", 1, "vo"),
    ]
    assert rows(text.text_tokens(spark, folder)) == [
        ("a.txt", 1, 1, "Vo"), ("a.txt", 1, 2, "ba"), ("a.txt", 1, 3, "vo"), ("a.txt", 3, 1, "ba"), ("b.txt", 1, 1, "vo"),
    ]
    assert rows(text.top_words(spark, folder, 2)) == [(1, "ba", 2), (2, "vo", 2)]
    assert rows(text.word_document_frequency(spark, folder)) == [("ba", 1, 2), ("vo", 2, 3)]
    assert rows(text.word_count_by_file(spark, folder)) == [
        ("a.txt", "Vo", 1), ("a.txt", "ba", 2), ("a.txt", "vo", 1), ("b.txt", "vo", 1),
    ]
    counts, total = text.run_word_count_job(spark, folder, f"{folder}/report")
    assert rows(counts) == [("Vo", 1), ("ba", 2), ("vo", 2)] and total == 5
    assert sorted(r["value"] for r in spark.read.text(f"{folder}/report").collect()) == ["Vo\t1", "ba\t2", "vo\t2"]


def test_histories_stay_the_same_when_merged_again(spark, folder):
    for _ in range(2):
        history = workforce.employee_history(spark, folder, f"{folder}/employees").where("empno = 1")
        assert rows(history.select("version", "path", "sal", "is_current", "superseded_by_path")) == [
            (1, "f.csv", 900, False, "g.csv"), (2, "g.csv", 999, True, None),
        ]
        history = workforce.department_history(spark, folder, f"{folder}/departments").where("deptno = 4")
        assert rows(history.select("version", "loc", "is_current", "changed")) == [
            (1, "PUNE", False, False), (2, "ROME", True, True),
        ]


def test_salary_total_reads_no_hire_dates(spark, folder):
    joined = workforce.joined_employees(spark, folder, "sal")
    assert joined.columns == ["deptno", "empno", "sal", "path", "line_no", "dname", "loc"]


@pytest.fixture(scope="module")
def readings(spark):
    folder = str(data_root() / "sf0.001")
    return folder, weather.readings(spark, folder).collect()


def accepted(readings):
    return [r for r in readings if None not in (r.year, r.temperature) and r.quality in set("01459")]


def test_monthly_anomalies(spark, readings):
    folder, parsed = readings
    months, normals = defaultdict(list), defaultdict(list)
    for r in accepted(parsed):
        if r.observed_at:
            at = r.observed_at.astimezone(dt.timezone.utc)
            months[r.station, at.year, at.month].append(r.temperature)
            normals[r.station, at.month].append(r.temperature)
    got = weather.station_monthly_anomalies(spark, folder).collect()
    assert len(got) == len(months)
    for r in got:
        values, usual = months[r.station, r.year, r.month], normals[r.station, r.month]
        assert r.readings == len(values)
        assert r.anomaly == pytest.approx(sum(values) / len(values) - sum(usual) / len(usual), abs=1e-6)


def test_corrections_replace_earlier_readings(spark, readings, scratch_dir):
    folder, parsed = readings
    latest = {}
    for r in parsed:
        if r.observed_at:
            received = r.received_at.timestamp() if r.received_at else float("-inf")
            order = (received, r.path.encode(), r.line_no)
            latest[r.station, r.observed_at] = max(latest.get((r.station, r.observed_at), order), order)
    for _ in range(2):
        merged = weather.weather_corrections_merge(spark, folder, f"{scratch_dir}/table").collect()
        assert len(merged) == len(latest)
        assert all(latest[r.station, r.observed_at][1:] == (r.path.encode(), r.line_no) for r in merged)


def test_approximate_weather_jobs(spark, readings):
    folder, parsed = readings
    by_year = defaultdict(list)
    for r in accepted(parsed):
        by_year[r.year].append(r.temperature)
    for r in weather.approx_yearly_median_temperature(spark, folder).collect():
        values = sorted(by_year[r.year])
        assert r.readings == len(values)
        below = sum(v < r.median_temperature for v in values), sum(v <= r.median_temperature for v in values)
        assert below[0] - 1 <= len(values) / 2 <= below[1] + 1
    stations = Counter(year for _, year in {(r.station, r.year) for r in parsed if r.year and r.station})
    for r in weather.approx_station_count_per_year(spark, folder).collect():
        assert r.stations == pytest.approx(stations[r.year], rel=0.05)


def test_keywords(spark):
    """Scores computed one document at a time."""
    folder = str(data_root() / "sf0.001")
    counts, documents = defaultdict(dict), defaultdict(int)
    for path, word, n in rows(words.word_count_by_path(text.text_lines_clean(spark, folder))):
        counts[path][word] = n
        documents[word] += 1
    total = text.text_lines(spark, folder).select("path").distinct().count()
    expected = []
    for path, found in counts.items():
        scores = [(-round(n * math.log(total / documents[w]), 6), w.encode(), w, n) for w, n in found.items()]
        best = sorted(s for s in scores if s[0])[:10]
        expected += [(path, i, w, n, documents[w], -score) for i, (score, _, w, n) in enumerate(best, 1)]
    got = rows(text.document_keywords(spark, folder))
    assert [r[:5] for r in got] == [r[:5] for r in sorted(expected)]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in sorted(expected)], abs=2e-6)


def test_years_do_not_follow_the_session_time_zone(spark):
    readings = weather.readings(spark, str(data_root() / "sf0.001"))

    def results():
        gaps = longest_gaps(readings).select("station", "year", "observations", "gap_minutes")
        features = quality_features(readings).select("path", "line_no", "month", "hour", "median")
        return rows(gaps.where("gap_minutes > 0")), rows(features), rows(impute_temperatures(readings).drop("observed_at").where("imputed"))

    expected = results()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert results() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_salary_quantiles_have_nearly_the_exact_ranks(spark):
    # One department holds most salaries, with many ties and a long tail.
    salaries = {"SALES": [(i * i) % 9973 // 7 for i in range(30_000)], "IT": [i**2 for i in range(501)], "ONE": [7]}
    joined = spark.createDataFrame([(d, s) for d, values in salaries.items() for s in values], "dname string, sal bigint")
    accuracy = 200
    got = salary_quantiles(joined, accuracy).collect()
    assert {r["dname"]: r["headcount"] for r in got} == {d: len(values) for d, values in salaries.items()}
    for row in got:
        values = salaries[row["dname"]]
        error = len(values) / accuracy + 1
        for share, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            below, up_to = (sum(test) for test in ((v < row[name] for v in values), (v <= row[name] for v in values)))
            assert row[name] in values and below - error <= share * len(values) <= up_to + error, (row["dname"], name)


def test_rendered_report_is_written_as_returned(spark, folder):
    lines = sorted(r[0] for r in workforce.report_lines_render(spark, folder, f"{folder}/rendered").collect())
    report = workforce.dept_headcount_avg_report(spark, folder, f"{folder}/headcount").collect()
    assert lines and lines == sorted("\t".join(map(str, row)) for row in report)
    assert sorted(r["value"] for r in spark.read.text(f"{folder}/rendered").collect()) == lines
