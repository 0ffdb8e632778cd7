"""Monthly summaries of temperatures that can be added up for longer periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import utc_day
from tallyloom.operators.weather import accepted_readings

# 2 ** 14 registers estimate distinct counts within about one per cent.
SKETCH_SIZE = 14
QUANTILES = {"p10": 10, "p50": 50, "p90": 90}
EVERYTHING = "all"


def monthly_summaries(readings: DataFrame) -> DataFrame:
    """``first_day, readings, stations, temperatures``: one row per UTC month with accepted readings.

    ``stations`` is a sketch of the distinct stations.  ``temperatures`` counts
    each temperature; there are a few thousand at most, so quantiles are exact.
    """
    first_day = F.trunc(utc_day(F.col("observed_at")), "month")
    return (
        accepted_readings(readings)
        .where("observed_at IS NOT NULL AND station IS NOT NULL")
        .groupBy(first_day.alias("first_day"), "temperature")
        .agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("station", SKETCH_SIZE).alias("stations"))
        .groupBy("first_day")
        .agg(
            F.sum("n").alias("readings"),
            F.hll_union_agg("stations").alias("stations"),
            F.collect_list(F.struct("temperature", "n")).alias("temperatures"),
        )
    )


def period_summaries(months: DataFrame) -> DataFrame:
    """``period, first_day, readings, stations, p10, p50, p90`` for months, years, decades and everything.

    Reads the monthly summaries alone.
    """
    year = F.year("first_day")

    def period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("start"))

    periods = F.array(
        period("month", F.col("first_day")),
        period("year", F.make_date(year, F.lit(1), F.lit(1))),
        # The first decade of the calendar has no year 0.
        period("decade", F.make_date(F.greatest(year - year % 10, F.lit(1)), F.lit(1), F.lit(1))),
        period(EVERYTHING, F.make_date(F.lit(1), F.lit(1), F.lit(1))),
    )
    key = ["period", "start"]
    rows = months.select("*", F.inline(periods))
    totals = rows.groupBy(*key).agg(
        F.min("first_day").alias("earliest"),
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).cast("double").alias("stations"),
    )
    counts = rows.select(*key, F.inline("temperatures")).groupBy(*key, "temperature").agg(F.sum("n").alias("n"))
    upward = Window.partitionBy(*key).orderBy("temperature")
    ranked = counts.withColumn("rank", F.sum("n").over(upward)).withColumn("all", F.sum("n").over(Window.partitionBy(*key)))
    quantiles = ranked.groupBy(*key).agg(
        *[F.min(F.when(100 * F.col("rank") >= q * F.col("all"), F.col("temperature"))).alias(name) for name, q in QUANTILES.items()]
    )
    first_day = F.when(F.col("period") == EVERYTHING, F.col("earliest")).otherwise(F.col("start"))
    return totals.join(quantiles, key).select("period", first_day.alias("first_day"), "readings", "stations", *QUANTILES)
