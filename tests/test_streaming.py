"""Streams resume after a stop and ignore re-delivered copies."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import weather, words
from tallyloom.operators.tables import upsert_latest
from tallyloom.plans import text as text_jobs
from tallyloom.plans import weather as weather_jobs
from tallyloom.plans import workforce as workforce_jobs
from tallyloom.sources.staff import parse_staff_lines
from tallyloom.streaming import jobs, spans
from tallyloom.streaming.deliveries import once_per_line
from tests.compare import as_multiset
from tests.conftest import data_root


def deliver(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}")


@pytest.fixture(scope="module")
def weather_parts(spark):
    lines = spark.read.parquet(str(data_root() / "sf0.01" / "weather_lines.parquet"))
    first = lines.where(F.col("path") < "ncdc/b000/1970")
    second = lines.where(F.col("path") >= "ncdc/b000/1970")
    return lines, first, second


def test_yearly_minimum_resumes(spark, scratch_dir, weather_parts):
    lines, first, second = weather_parts
    inbox, work = f"{scratch_dir}/inbox", f"{scratch_dir}/work"
    deliver(first, inbox, "part1")
    jobs.yearly_min_temperature_stream(spark, inbox, work)
    deliver(second, inbox, "part2")
    deliver(first.limit(500), inbox, "again")  # re-delivered copies
    got = jobs.yearly_min_temperature_stream(spark, inbox, work).collect()
    expected = weather_jobs.yearly_min_temperature_job(spark, str(data_root() / "sf0.01")).collect()
    assert as_multiset(got) == as_multiset(expected)


def test_daily_minimum_counts_copies_once(spark, scratch_dir, weather_parts):
    lines, first, second = weather_parts
    inbox, work = f"{scratch_dir}/inbox", f"{scratch_dir}/work"
    deliver(first, inbox, "part1")
    jobs.station_daily_min_stream(spark, inbox, work)
    deliver(second, inbox, "part2")
    deliver(second.limit(700), inbox, "again")
    got = jobs.station_daily_min_stream(spark, inbox, work).collect()
    readings = weather_jobs.readings(spark, str(data_root() / "sf0.01"))
    usable = weather.accepted_readings(readings).where(F.col("observed_at").isNotNull() & ~weather.is_late())
    expected = usable.groupBy("station", jobs.utc_day(F.col("observed_at")).alias("day")).agg(
        F.min("temperature").alias("min_temperature"), F.count(F.lit(1)).alias("readings")
    ).collect()
    assert as_multiset(got) == as_multiset(expected)


def test_daily_minimum_keeps_readings_instead_of_lines(spark, scratch_dir, monkeypatch):
    """A file's first version of a line counts, even an empty one; later steps get no line texts."""
    columns = []

    def watched(keys_dir, write):
        return once_per_line(keys_dir, lambda batch, batch_id: columns.append(batch.columns) or write(batch, batch_id))

    monkeypatch.setattr(jobs, "once_per_line", watched)

    def line(temperature):  # made up for the test
        return "0000Q0010083036197801011500".ljust(87, "9") + f"+{temperature:04}1"

    at = datetime(1978, 1, 1, 16, tzinfo=UTC)
    deliveries = (
        [("a", 1, at, line(20)), ("a", 2, at, ""), ("a", 3, at, None), ("b", 1, None, line(30)), ("a", 4, at, "0000")],
        [("a", 1, at, line(10)), ("a", 2, at, line(5)), ("a", 3, at, line(4)), ("a", 4, at, line(3)), ("b", 2, at, line(25))],
    )
    for number, rows in enumerate(deliveries):
        deliver(spark.createDataFrame(rows, jobs.WEATHER_LINE_SCHEMA), f"{scratch_dir}/inbox", f"part{number}")
        got = jobs.station_daily_min_stream(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/work").collect()
    assert [(r.min_temperature, r.readings) for r in got] == [(20, 3)]
    assert columns and not any("line" in names for names in columns)


def test_ingest_resumes_without_duplicates(spark, scratch_dir, weather_parts):
    lines, first, second = weather_parts
    inbox, work = f"{scratch_dir}/inbox", f"{scratch_dir}/work"
    deliver(first, inbox, "part1")
    jobs.weather_ingest_stream(spark, inbox, work)
    deliver(second, inbox, "part2")
    deliver(first.limit(300), inbox, "again")
    got = jobs.weather_ingest_stream(spark, inbox, work).collect()
    expected = weather_jobs.weather_lines_parse(spark, str(data_root() / "sf0.01")).collect()
    assert as_multiset(got) == as_multiset(expected)
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    assert quarantined == weather_jobs.weather_lines_quarantine(spark, str(data_root() / "sf0.01")).count()


def test_ingest_keeps_texts_of_bad_records_only(spark, scratch_dir, monkeypatch):
    """A file's first version of a line counts, even an empty one; later steps get no texts of good records."""
    texts = []

    def watched(keys_dir, write):
        def write_batch(batch, batch_id):
            texts.extend(r.line for r in batch.select("line").collect())
            write(batch, batch_id)

        return once_per_line(keys_dir, write_batch)

    monkeypatch.setattr(jobs, "once_per_line", watched)
    good = "0000Q0010083036197801011500".ljust(87, "9") + "+00201"  # made up for the test
    bad = good.replace("+0020", "*0020")
    deliveries = (
        [("a", 1, None, good), ("a", 2, None, ""), ("a", 3, None, None), ("a", 4, None, bad), ("a", 5, None, " ")],
        [("a", 1, None, bad), ("a", 2, None, good), ("a", 3, None, good), ("a", 4, None, good), ("b", 1, None, good)],
    )
    for number, rows in enumerate(deliveries):
        deliver(spark.createDataFrame(rows, jobs.WEATHER_LINE_SCHEMA), f"{scratch_dir}/inbox", f"part{number}")
        got = jobs.weather_ingest_stream(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/work").collect()
    assert sorted((r.path, r.line_no, r.temperature) for r in got if r.temperature) == [("a", 1, 20), ("b", 1, 20)]
    assert sorted((r.path, r.line_no) for r in got) == [("a", 1), ("a", 4), ("a", 5), ("b", 1)]
    quarantined = spark.read.parquet(f"{scratch_dir}/work/quarantine").collect()
    assert sorted((r.line_no, r.line, r.reason) for r in quarantined) == [(4, bad, "bad_temperature"), (5, " ", "short")]
    assert good not in texts


def test_word_count_stream_equals_batch(spark, scratch_dir):
    folder = str(data_root() / "sf0.01")
    lines = spark.read.parquet(f"{folder}/text_lines.parquet")
    inbox, work = f"{scratch_dir}/inbox", f"{scratch_dir}/work"
    deliver(lines.where(F.col("path") < "corpus/b000/doc-000009"), inbox, "part1")
    patterns = text_jobs.removal_patterns(spark, folder)
    jobs.word_count_stream(spark, inbox, patterns, work)
    deliver(lines.where(F.col("path") >= "corpus/b000/doc-000009"), inbox, "part2")
    deliver(lines.limit(200), inbox, "again")
    got = jobs.word_count_stream(spark, inbox, patterns, work).collect()
    expected = words.word_count(text_jobs.job_lines(spark, folder)).collect()
    assert as_multiset(got) == as_multiset(expected)


def test_late_readings_stream_equals_batch(spark, scratch_dir):
    folder = str(data_root() / "sf0.01")
    got = jobs.late_reading_stream(spark, f"{folder}/weather_lines.parquet", f"{scratch_dir}/work").collect()
    expected = weather.late_readings(weather_jobs.readings(spark, folder)).collect()
    assert len(got) > 0 and as_multiset(got) == as_multiset(expected)


def test_directory_upsert_is_idempotent_in_any_split(spark, scratch_dir):
    folder = str(data_root() / "sf0.01")
    parsed = parse_staff_lines(workforce_jobs.staff_lines(spark, folder), dedupe=False).where(F.col("empno").isNotNull())
    updates = parsed.select("empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno", "path", "line_no")
    late = updates.where(F.col("path").contains("changes"))
    early = updates.where(~F.col("path").contains("changes"))
    table = f"{scratch_dir}/directory"
    upsert_latest(spark, table, late, ["empno"], ["path", "line_no"])
    upsert_latest(spark, table, early, ["empno"], ["path", "line_no"])
    got = upsert_latest(spark, table, late, ["empno"], ["path", "line_no"]).collect()
    expected = workforce_jobs.employees(spark, folder).collect()
    assert as_multiset(got) == as_multiset(expected)
    assert len({r["empno"] for r in got}) == len(got)


def small_batches(monkeypatch):
    """One file per micro-batch."""
    read = jobs.read_stream
    monkeypatch.setattr(jobs, "read_stream", lambda spark, path, schema: read(spark, path, schema, 1))


def test_sessions_do_not_depend_on_arrival(spark, scratch_dir, monkeypatch):
    small_batches(monkeypatch)
    folder = str(data_root() / "sf0.001")
    events = spark.read.parquet(f"{folder}/events.parquet")
    whole = as_multiset(jobs.user_activity_sessions(spark, folder).collect())
    inbox, work = f"{scratch_dir}/inbox", f"{scratch_dir}/work"
    deliver(events.orderBy(F.hash("event_id")).repartitionByRange(3, F.hash("event_id")), inbox, "part1")
    assert as_multiset(jobs.user_session_stream(spark, inbox, work).collect()) == whole
    deliver(events.limit(300), inbox, "again")
    assert as_multiset(jobs.user_session_stream(spark, inbox, work).collect()) == whole


def test_alarms_resume(spark, scratch_dir, weather_parts):
    lines, first, second = weather_parts
    inbox, work = f"{scratch_dir}/inbox", f"{scratch_dir}/work"
    deliver(second, inbox, "part1")
    jobs.silent_station_stream(spark, inbox, work)
    deliver(first, inbox, "part2")
    got = jobs.silent_station_stream(spark, inbox, work).collect()
    assert as_multiset(got) == as_multiset(jobs.silent_station_alarm(spark, str(data_root() / "sf0.01")).collect())


def test_readers_open_few_folders(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(spans, "MERGED_AT_ONCE", 4)
    schema = "n bigint, bucket int"
    for batch_id in range(21):
        rows = spark.createDataFrame([(batch_id, 0), (batch_id, 1)], schema)
        for _ in range(1 + (batch_id == 7)):  # one batch is tried twice
            spans.write_span(rows, scratch_dir, batch_id, schema, partition_by="bucket", merge=lambda merged: merged)
    assert len(spans.covering_folders(spark, scratch_dir, 0, 20)) == 3
    for before in (21, 20, 6):
        got = spans.read_spans(spark, scratch_dir, schema, before).collect()
        assert sorted(map(tuple, got)) == [(n, bucket) for n in range(before) for bucket in (0, 1)]
