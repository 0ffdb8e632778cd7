"""Yearly and per-station temperature statistics.

Temperatures are integers in tenths of °C and are never rescaled.  Means
truncate toward zero unless stated otherwise.  Minimum and maximum are
insensitive to re-delivered copies, so jobs built only from them read raw
lines without a de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import utc_day
from tallyloom.functions.fields import truncating_div
from tallyloom.sources.weather import is_accepted


def accepted_readings(readings: DataFrame) -> DataFrame:
    """Readings with a year, a temperature and an accepted quality code."""
    return readings.where(
        F.col("year").isNotNull() & F.col("temperature").isNotNull() & is_accepted(F.col("quality"))
    )


def flagged_readings(readings: DataFrame) -> DataFrame:
    """Readings with a year, a temperature and a present, non-accepted quality code."""
    return readings.where(
        F.col("year").isNotNull()
        & F.col("temperature").isNotNull()
        & F.col("quality").isNotNull()
        & ~is_accepted(F.col("quality"))
    )


def readings_by_quality(readings: DataFrame, quality: str) -> DataFrame:
    if quality == "accepted":
        return accepted_readings(readings)
    if quality == "flagged":
        return flagged_readings(readings)
    raise ValueError("quality must be 'accepted' or 'flagged'")


def min_temperature_by_year(readings: DataFrame) -> DataFrame:
    """``year, min_temperature`` over accepted readings."""
    return accepted_readings(readings).groupBy("year").agg(
        F.min("temperature").alias("min_temperature")
    )


def avg_temperature_by_year(readings: DataFrame, *, quality: str) -> DataFrame:
    """``year, avg_temperature``: exact sum over count, truncated toward zero.

    ``quality='flagged'`` averages the readings the minimum rejects, which is
    what the original yearly-mean job computed; ``'accepted'`` is the plain
    mean of trustworthy readings.  Partial sums and counts are combined
    map-side.
    """
    chosen = readings_by_quality(readings, quality)
    return (
        chosen.groupBy("year")
        .agg(F.sum("temperature").alias("_t"), F.count("temperature").alias("_n"))
        .select("year", truncating_div(F.col("_t"), F.col("_n")).cast("int").alias("avg_temperature"))
    )


def yearly_summary(readings: DataFrame, missing_flag: str = "missing_text") -> DataFrame:
    """Per year: line counts by outcome and the accepted and flagged statistics.

    ``readings`` must carry a boolean column named by ``missing_flag`` that
    marks a temperature field reading ``+9999``.
    """
    acc = is_accepted(F.col("quality"))
    has_t = F.col("temperature").isNotNull()
    accepted_t = F.when(has_t & acc, F.col("temperature"))
    flagged_t = F.when(has_t & F.col("quality").isNotNull() & ~acc, F.col("temperature"))
    agg = readings.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col(missing_flag), True)).alias("missing"),
        F.count(accepted_t).alias("accepted"),
        F.count(flagged_t).alias("flagged"),
        F.min(accepted_t).alias("min_accepted"),
        F.max(accepted_t).alias("max_accepted"),
        F.sum(accepted_t).alias("_sum_a"),
        F.sum(flagged_t).alias("_sum_f"),
    )
    return agg.select(
        "year",
        "lines",
        "missing",
        "accepted",
        "flagged",
        "min_accepted",
        "max_accepted",
        truncating_div(F.col("_sum_a"), F.col("accepted")).cast("int").alias("mean_accepted"),
        truncating_div(F.col("_sum_f"), F.col("flagged")).cast("int").alias("mean_flagged"),
    )


def station_year_stats(readings: DataFrame) -> DataFrame:
    """``station, year, readings, min, max, mean`` over accepted readings.

    Grouping by (station, year) splits the busiest station across its years,
    and partial aggregation runs before the shuffle.
    """
    return accepted_readings(readings).groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    )


def quality_breakdown(readings: DataFrame) -> DataFrame:
    """``year, quality, lines, no_temperature``; a null quality is its own group."""
    return readings.where(F.col("year").isNotNull()).groupBy("year", "quality").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("temperature").isNull(), True)).alias("no_temperature"),
    )


def station_trends(station_years: DataFrame, min_years: int = 10) -> DataFrame:
    """Least-squares slope of yearly mean temperature against year, per station.

    Each (station, year) row weighs the same.  The slope comes from
    ``covar_pop / var_pop``, both mergeable aggregates.
    """
    agg = station_years.groupBy("station").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.covar_pop(F.col("year").cast("double"), F.col("mean_temperature")).alias("_cov"),
        F.var_pop(F.col("year").cast("double")).alias("_var"),
    )
    return agg.where(F.col("years") >= min_years).select(
        "station", "years", "first_year", "last_year", (F.col("_cov") / F.col("_var")).alias("slope")
    )


def station_inventory(readings: DataFrame) -> DataFrame:
    """Per station: files, lines, distinct years and first and last observation.

    ``readings`` must be one row per ``(path, line_no)``.
    """
    return readings.where(F.col("station").isNotNull()).groupBy("station").agg(
        F.countDistinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("year").alias("years"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )


def yearly_median(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``year, readings, median_temperature`` from mergeable quantile sketches."""
    return accepted_readings(readings).groupBy("year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature", 0.5, accuracy).alias("median_temperature"),
    )


def stations_per_year(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``year, readings, stations``: exact line count, HyperLogLog++ station estimate."""
    return readings.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("station", rsd).cast("double").alias("stations"),
    )


def late_readings(readings: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Readings received more than ``max_delay_hours`` after they were observed."""
    return readings.where(is_late(max_delay_hours)).select(
        "path", "line_no", "station", "observed_at", "received_at",
        (delay_micros() / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


def delay_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("observed_at")


def is_late(max_delay_hours: float = 48.0) -> Column:
    """Received more than ``max_delay_hours`` after observation; false when either time is null."""
    limit = F.lit(int(max_delay_hours * 3_600_000_000))
    return F.coalesce(delay_micros() > limit, F.lit(False))


def monthly_anomalies(readings: DataFrame) -> DataFrame:
    """``station, year, month, readings, mean_temperature, normal_temperature, anomaly``.

    The normal is the mean of all accepted readings of a station in that
    calendar month over all years.  Months are those of the UTC observation
    time; normals are added up from the months, so readings are grouped once.
    """
    day = utc_day(F.col("observed_at"))
    months = (
        accepted_readings(readings)
        .where(F.col("observed_at").isNotNull())
        .groupBy("station", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("total"))
    )
    all_years = Window.partitionBy("station", "month")
    normal = F.sum("total").over(all_years) / F.sum("readings").over(all_years)
    return (
        months.withColumn("mean_temperature", F.col("total") / F.col("readings"))
        .withColumn("normal_temperature", normal)
        .withColumn("anomaly", F.col("mean_temperature") - F.col("normal_temperature"))
        .drop("total")
    )


def following_times(readings: DataFrame) -> DataFrame:
    """``station, year, observed_at, next_at``: distinct observation times, each with the station's next.

    Each UTC year of a station is ordered by itself, and only its first time is
    carried to the year before.
    """
    times = (
        readings.where(F.col("station").isNotNull() & F.col("observed_at").isNotNull())
        .select("station", "observed_at")
        .distinct()
        .withColumn("year", F.year(utc_day(F.col("observed_at"))))
    )
    years = times.groupBy("station", "year").agg(F.min("observed_at").alias("first"))
    following = F.lead("first").over(Window.partitionBy("station").orderBy("year"))
    years = years.select("station", "year", following.alias("next_year"))
    in_year = F.lead("observed_at").over(Window.partitionBy("station", "year").orderBy("observed_at"))
    return (
        times.withColumn("in_year", in_year)
        .join(years, ["station", "year"])
        .select("station", "year", "observed_at", F.coalesce("in_year", "next_year").alias("next_at"))
    )


def longest_gaps(readings: DataFrame) -> DataFrame:
    """``station, year, observations, gap_start, gap_end, gap_minutes``.

    A gap runs to the station's next observation time, even across years, and
    belongs to the UTC year it starts in; of equal gaps the earliest counts.
    """
    gaps = following_times(readings).withColumn("seconds", F.unix_seconds("next_at") - F.unix_seconds("observed_at"))
    # Largest number of seconds first, then the earliest start.
    rank = F.when(F.col("seconds").isNotNull(), F.struct("seconds", -F.unix_seconds("observed_at")))
    longest = F.max_by(F.struct("observed_at", "next_at", "seconds"), rank)
    return gaps.groupBy("station", "year").agg(F.count(F.lit(1)).alias("observations"), longest.alias("gap")).select(
        "station", "year", "observations",
        F.col("gap.observed_at").alias("gap_start"), F.col("gap.next_at").alias("gap_end"),
        F.expr("gap.seconds div 60").alias("gap_minutes"),
    )
