"""Weather jobs over ``weather_lines``.

Readings are parsed from fixed-width records.  Jobs whose results do not
change under re-delivered copies (minimum, maximum) read the raw lines
directly; every job that counts or sums first keeps one row per
``(path, line_no)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import period_summaries, station_network, weather
from tallyloom.operators.differences import differing_rows
from tallyloom.operators.tables import upsert_latest
from tallyloom.operators.temperature_levels import level_breaks
from tallyloom.functions.dates import utc_day
from tallyloom.session import fresh_dir, shared_dir
from tallyloom.sources.sinks import publish_quarantine, publish_report, write_partitioned_by_year
from tallyloom.sources.stored_files import read_text
from tallyloom.sources.tables import read_table
from tallyloom.sources.weather import parse_weather_lines, station_positions, weather_quarantine, weather_reason

# What statistics of temperatures need of a reading.
MEASURED = ("year", "temperature", "quality")


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines").select("path", "line_no", "received_at", "line")


def readings(spark: SparkSession, data_dir: str, *columns: str, dedupe: bool = True) -> DataFrame:
    """Typed readings; with ``columns``, only these are parsed and shuffled besides the keys."""
    return parse_weather_lines(weather_lines(spark, data_dir), *columns, dedupe=dedupe)


def reports_of_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the yearly minimum and mean reports from a folder of text files, compressed or not.

    Each goes to its own new folder below ``out_dir``.  Returns ``report, year, temperature``.
    """
    shared_dir(spark)
    lines = read_text(spark, folder).select(
        F.lit(None).cast("string").alias("path"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp").alias("received_at"), "line",
    )
    records = parse_weather_lines(lines, dedupe=False).select(*MEASURED).checkpoint()
    reports = {
        "yearly_min_temperature_job": weather.min_temperature_by_year(records),
        "yearly_mean_temperature_job": weather.avg_temperature_by_year(records, quality="flagged"),
    }
    written = [
        publish_report(df, f"{out_dir}/{name}").toDF("year", "temperature").select(F.lit(name).alias("report"), "*")
        for name, df in reports.items()
    ]
    return reduce(DataFrame.union, written)


def weather_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings, one per distinct non-empty record."""
    return readings(spark, data_dir)


def weather_lines_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write records that yield no reading, with the first reason, to one table and readings to another.

    Returns the table of failing records.
    """
    lines = weather_lines(spark, data_dir)
    bad = weather_quarantine(lines)
    good = parse_weather_lines(lines.where(weather_reason(F.col("line")).isNull()))
    return publish_quarantine(good, bad, out_dir or fresh_dir(spark, "weather_lines"))


def yearly_min_temperature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lowest accepted temperature per year, written as a tab-separated report."""
    df = weather.min_temperature_by_year(readings(spark, data_dir, dedupe=False))
    return publish_report(df, out_dir or fresh_dir(spark, "yearly_min_temperature"))


def yearly_mean_temperature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly truncated mean over flagged readings, as the original job computed it."""
    df = weather.avg_temperature_by_year(readings(spark, data_dir, *MEASURED), quality="flagged")
    return publish_report(df, out_dir or fresh_dir(spark, "yearly_mean_temperature"))


def yearly_mean_temperature_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly truncated mean over accepted readings."""
    return weather.avg_temperature_by_year(readings(spark, data_dir, *MEASURED), quality="accepted")


def yearly_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: lines by outcome and accepted and flagged statistics in one pass."""
    parsed = parse_weather_lines(weather_lines(spark, data_dir), *MEASURED, missing_flag=True)
    return weather.yearly_summary(parsed)


def station_yearly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_year_stats(readings(spark, data_dir, "station", *MEASURED))


def reading_quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.quality_breakdown(readings(spark, data_dir, *MEASURED))


def temperature_trend_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_trends(weather.station_year_stats(readings(spark, data_dir, "station", *MEASURED)))


def station_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest time without observations per station and year, to find outages."""
    return weather.longest_gaps(readings(spark, data_dir, dedupe=False))


def station_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder each month was than usual at its station."""
    return weather.monthly_anomalies(readings(spark, data_dir, "station", "observed_at", *MEASURED))


def station_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's monthly anomaly departs from that of its nearest stations, to find faulty instruments."""
    positions = station_positions(weather_lines(spark, data_dir))
    return station_network.neighbour_differences(station_monthly_anomalies(spark, data_dir), positions)


def outage_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other stations were silent during each outage, to tell local faults from network failures."""
    return station_network.outage_overlaps(readings(spark, data_dir, dedupe=False))


def temperature_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a station's temperature level jumped, for example because it was moved."""
    return level_breaks(station_monthly_anomalies(spark, data_dir))


def period_temperature_summaries(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store one summary for each month, and answer longer periods from the stored summaries."""
    target = table_dir or fresh_dir(spark, "monthly_summaries")
    months = period_summaries.monthly_summaries(readings(spark, data_dir, "station", "observed_at", *MEASURED))
    months.write.parquet(target)
    return period_summaries.period_summaries(spark.read.parquet(target))


def live_archive_reconciliation(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Readings that a live feed without late lines lacks, or holds with other values than the full archive.

    Both copies are written as tables and compared as written.
    """
    base = work_dir or fresh_dir(spark, "reconciliation")
    updates = reading_updates(spark, data_dir)
    live, archive = (
        upsert_latest(spark, f"{base}/{name}", rows, ["station", "observed_at"], ["received_at", "path", "line_no"])
        for name, rows in (("live", updates.where(~weather.is_late())), ("archive", updates))
    )
    ranges = {"range_station": F.col("station"), "range_month": F.trunc(utc_day(F.col("observed_at")), "month")}
    found = differing_rows(live, archive, ["station", "observed_at"], ["temperature", "quality"], ranges)
    return found.select(
        "station", "observed_at",
        F.when(F.col("left").isNull(), "missing").otherwise("changed").alias("difference"),
        F.col("left.temperature").alias("live_temperature"), F.col("left.quality").alias("live_quality"),
        F.col("right.temperature").alias("archive_temperature"), F.col("right.quality").alias("archive_quality"),
    )


def reading_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a time, as they arrived; copies are kept."""
    return readings(spark, data_dir, dedupe=False).where(F.col("observed_at").isNotNull()).select(
        "station", "observed_at", "received_at", "temperature", "quality", "path", "line_no"
    )


def weather_corrections_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge readings into a table with one row per station and observation time.

    The reading received last replaces earlier ones wholly.
    """
    return upsert_latest(
        spark,
        table_dir or fresh_dir(spark, "current_readings"),
        reading_updates(spark, data_dir),
        ["station", "observed_at"],
        ["received_at", "path", "line_no"],
    )


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_inventory(readings(spark, data_dir, "station", "observed_at", "year"))


def approx_yearly_median_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.yearly_median(readings(spark, data_dir, *MEASURED))


def approx_station_count_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.stations_per_year(readings(spark, data_dir, "station", "year"))


def weather_readings_table_write(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish readings with a year and a quality code as a year-partitioned table.

    Only the years present in the input are replaced, so re-running leaves
    the same rows.  Returns the table as read back.
    """
    target = table_dir or fresh_dir(spark, "weather_readings")
    published = readings(spark, data_dir).where(
        F.col("year").isNotNull() & F.col("quality").isNotNull()
    ).select("path", "line_no", "station", "observed_at", "year", "temperature", "quality")
    write_partitioned_by_year(published, target)
    back = spark.read.parquet(target)
    return back.select("path", "line_no", "station", "observed_at", "year", "temperature", "quality")


def reading_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each reading is to be flagged; ``held_out`` marks rows the model hasn't learned from."""
    from tallyloom.operators.weather_models import predict_flags, quality_features, train_quality_model

    shared_dir(spark)
    # Counted, learned from and scored, so computed once.
    features = quality_features(readings(spark, data_dir, "station", "observed_at", *MEASURED)).checkpoint()
    return predict_flags(train_quality_model(features), features)


def missing_temperature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with missing temperatures filled from the station's neighbours."""
    from tallyloom.operators.weather_models import impute_temperatures

    shared_dir(spark)
    # Read for neighbours, adjacent years and monthly means, so parsed once.
    return impute_temperatures(readings(spark, data_dir, "station", "observed_at", *MEASURED).checkpoint())
