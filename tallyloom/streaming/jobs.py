"""Streaming jobs over ``weather_lines`` and ``text_lines``.

Every function runs its query until the input present at start is consumed
(``availableNow``), then returns the result table read back.  Running it
again with the same checkpoint folder resumes where it stopped.  Jobs that
count keep the keys of their lines on disk, so that re-delivered lines never
count twice; their micro-batches write additions, which are summed on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import utc_day
from tallyloom.operators import weather, words
from tallyloom.session import fresh_dir
from tallyloom.sources.tables import read_table, table_path
from tallyloom.sources.text import ordered_patterns
from tallyloom.sources.weather import READING_COLUMNS, parse_weather_lines, weather_quarantine
from tallyloom.streaming.activity import activity_writer, read_activity, silences
from tallyloom.streaming.common import (
    changelog_writer,
    read_batches,
    read_changelog,
    read_stream,
    run_batches,
)
from tallyloom.streaming.deliveries import once_per_line, once_per_row

WEATHER_LINE_SCHEMA = "path string, line_no bigint, received_at timestamp, line string"
TEXT_LINE_SCHEMA = "path string, line_no bigint, line string"
EVENT_SCHEMA = "event_id bigint, user_id bigint, ts timestamp"
HOUR_MICROS = 3_600_000_000


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or fresh_dir(spark, name)
    return f"{base}/result", f"{base}/checkpoint"


def yearly_min_temperature_stream(
    spark: SparkSession, source: str, work_dir: str | None = None
) -> DataFrame:
    """Keep the yearly accepted minimum current.

    A minimum ignores copies and late records alike, so no de-duplication
    state is needed: the only state is one row per year.
    """
    result, checkpoint = _dirs(spark, "stream_yearly_min", work_dir)
    lines = read_stream(spark, source, WEATHER_LINE_SCHEMA)
    mins = weather.min_temperature_by_year(parse_weather_lines(lines, dedupe=False))
    run_batches(mins, checkpoint, changelog_writer(result), "update").awaitTermination()
    return read_changelog(spark, result, ["year"], "year int, min_temperature int")


def word_count_stream(
    spark: SparkSession, source: str, patterns: list[str], work_dir: str | None = None
) -> DataFrame:
    """Keep word counts (word count job settings) current as text lines arrive."""
    result, checkpoint = _dirs(spark, "stream_word_count", work_dir)
    lines = read_stream(spark, source, TEXT_LINE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = batch.select(words.remove_patterns(F.col("line"), patterns).alias("cleaned"))
        changelog_writer(result)(words.word_count(cleaned), batch_id)

    run_batches(lines, checkpoint, once_per_line(f"{result}-keys", write_batch)).awaitTermination()
    return read_batches(spark, result, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def station_daily_min_stream(
    spark: SparkSession, source: str, work_dir: str | None = None, max_delay_hours: float = 48.0
) -> DataFrame:
    """Daily minimum and count of accepted, on-time readings per station.

    Lines are parsed before copies are dropped, so only readings are shuffled and
    kept for the steps after that.  An empty line takes its place in the file too.
    """
    result, checkpoint = _dirs(spark, "stream_station_daily_min", work_dir)
    lines = read_stream(spark, source, WEATHER_LINE_SCHEMA)
    readings = parse_weather_lines(
        lines, "station", "observed_at", "received_at", "year", "temperature", "quality", dedupe=False, keep_empty=True
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        usable = weather.accepted_readings(batch).where(
            F.col("observed_at").isNotNull() & ~weather.is_late(max_delay_hours)
        )
        daily = usable.groupBy("station", utc_day(F.col("observed_at")).alias("day")).agg(
            F.min("temperature").alias("min_temperature"), F.count(F.lit(1)).alias("readings")
        )
        changelog_writer(result)(daily, batch_id)

    run_batches(readings, checkpoint, once_per_line(f"{result}-keys", write_batch)).awaitTermination()
    parts = read_batches(spark, result, "station string, day date, min_temperature int, readings bigint")
    return parts.groupBy("station", "day").agg(
        F.min("min_temperature").alias("min_temperature"), F.sum("readings").alias("readings")
    )


def late_reading_stream(
    spark: SparkSession, source: str, work_dir: str | None = None, max_delay_hours: float = 48.0
) -> DataFrame:
    """Divert readings received more than ``max_delay_hours`` after observation to a side table."""
    result, checkpoint = _dirs(spark, "stream_late_readings", work_dir)
    lines = read_stream(spark, source, WEATHER_LINE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        late = weather.late_readings(parse_weather_lines(batch, dedupe=False), max_delay_hours)
        changelog_writer(result)(late, batch_id)

    run_batches(lines, checkpoint, once_per_line(f"{result}-keys", write_batch)).awaitTermination()
    return read_batches(
        spark,
        result,
        "path string, line_no bigint, station string, observed_at timestamp, "
        "received_at timestamp, delay_hours double",
    )


def silent_station_stream(
    spark: SparkSession, source: str, work_dir: str | None = None, silent_hours: int = 72, max_delay_hours: float = 48.0
) -> DataFrame:
    """Alarms for stations without an on-time observation for more than ``silent_hours``.

    The stream keeps each station's stretches of activity; an observation that
    comes again changes nothing.
    """
    result, checkpoint = _dirs(spark, "stream_station_activity", work_dir)
    limit = silent_hours * HOUR_MICROS
    # Exactly the limit is no silence yet.
    write = activity_writer(result, "station", "string", "observed_at", limit + 1)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = parse_weather_lines(batch, dedupe=False).where("station IS NOT NULL AND observed_at IS NOT NULL")
        write(seen.where(~weather.is_late(max_delay_hours)), batch_id)

    run_batches(read_stream(spark, source, WEATHER_LINE_SCHEMA), checkpoint, write_batch).awaitTermination()
    return silences(read_activity(spark, result, "station", "string"), "station", limit)


def user_session_stream(spark: SparkSession, source: str, work_dir: str | None = None, pause_hours: int = 4) -> DataFrame:
    """Each user's sessions: events less than ``pause_hours`` apart, counted once however often they arrive."""
    result, checkpoint = _dirs(spark, "stream_user_sessions", work_dir)
    write = activity_writer(result, "user_id", "bigint", "ts", pause_hours * HOUR_MICROS)
    events = read_stream(spark, source, EVENT_SCHEMA).where("user_id IS NOT NULL AND ts IS NOT NULL")
    new_events = once_per_row(f"{result}-keys", ["event_id", "user_id", "ts"], utc_day(F.col("ts")), write)
    run_batches(events, checkpoint, new_events).awaitTermination()
    return read_activity(spark, result, "user_id", "bigint")


def weather_ingest_stream(spark: SparkSession, source: str, work_dir: str | None = None) -> DataFrame:
    """Append typed readings to a table and bad records to a quarantine table.

    Lines are parsed before copies are dropped, so only readings and the texts of
    bad records are shuffled and kept while both tables are written.  An empty line
    takes its place in the file too.
    """
    base = work_dir or fresh_dir(spark, "stream_weather_ingest")
    readings_dir, quarantine_dir, checkpoint = f"{base}/readings", f"{base}/quarantine", f"{base}/checkpoint"
    lines = read_stream(spark, source, WEATHER_LINE_SCHEMA)
    readings = parse_weather_lines(lines, dedupe=False, keep_empty=True, bad_lines=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        found = batch.where("line IS NULL OR length(line) > 0").select(*READING_COLUMNS)
        changelog_writer(readings_dir)(found, batch_id)
        changelog_writer(quarantine_dir)(weather_quarantine(batch, dedupe=False), batch_id)

    run_batches(readings, checkpoint, once_per_line(f"{base}/keys", write_batch)).awaitTermination()
    schema = (
        "path string, line_no bigint, station string, observed_at timestamp, "
        "received_at timestamp, year int, temperature int, quality string"
    )
    return read_batches(spark, readings_dir, schema).select(*READING_COLUMNS)


# Jobs over a data folder


def streaming_yearly_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_min_temperature_stream(spark, table_path(data_dir, "weather_lines"))


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    patterns = ordered_patterns(read_table(spark, data_dir, "skip_patterns"))
    return word_count_stream(spark, table_path(data_dir, "text_lines"), patterns)


def streaming_station_daily_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_daily_min_stream(spark, table_path(data_dir, "weather_lines"))


def late_reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_reading_stream(spark, table_path(data_dir, "weather_lines"))


def weather_ingest_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_ingest_stream(spark, table_path(data_dir, "weather_lines"))


def silent_station_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    return silent_station_stream(spark, table_path(data_dir, "weather_lines"))


def user_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_session_stream(spark, table_path(data_dir, "events"))
