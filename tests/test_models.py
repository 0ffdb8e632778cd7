"""Held-out checks of the learned weather jobs on the sf0.01 tables."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyloom.operators.weather_models import impute_temperatures
from tallyloom.plans import weather
from tests.conftest import data_root


def test_classifier_ranks_flagged_readings_above_chance(spark):
    folder = str(data_root() / "sf0.01")
    # A session that has observed metrics can't be sent to tasks, which once broke the scoring.
    spark.range(1).observe(Observation("rows"), F.count(F.lit(1)).alias("n")).collect()
    everything = weather.reading_quality_classifier(spark, folder)
    usable = "temperature IS NOT NULL AND observed_at IS NOT NULL AND station IS NOT NULL"
    assert everything.count() == weather.readings(spark, folder).where(usable).count()
    predictions = everything.where("held_out AND flagged IS NOT NULL")
    scored = predictions.withColumn("label", F.col("flagged").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert predictions.count() > 1000
    assert auc > 0.75
    assert predictions.where('flagged AND predicted').count() >= 0.5 * predictions.where('flagged').count()


def test_imputation_beats_station_mean_on_hidden_values(spark):
    readings = weather.readings(spark, str(data_root() / "sf0.01"))
    hidden = F.pmod(F.xxhash64("path", "line_no"), F.lit(10)) == 0
    masked = readings.withColumn("temperature", F.when(hidden, None).otherwise(F.col("temperature")))
    truth = readings.where(hidden & F.col("temperature").isNotNull()).select(
        "path", "line_no", F.col("temperature").alias("truth")
    )
    filled = impute_temperatures(masked).join(truth, ["path", "line_no"])
    station_mean = readings.groupBy("station").agg(F.avg("temperature").alias("station_mean"))
    errors = filled.join(station_mean, "station").agg(
        F.avg(F.abs(F.col("temperature") - F.col("truth"))).alias("mae"),
        F.avg(F.abs(F.col("station_mean") - F.col("truth"))).alias("baseline"),
        F.count(F.when(~F.col("imputed"), True)).alias("unfilled"),
    ).collect()[0]
    assert errors["unfilled"] == 0
    assert errors["mae"] < 0.8 * errors["baseline"]


def test_imputation_keeps_observed_values(spark):
    readings = weather.readings(spark, str(data_root() / "sf0.01"))
    out = impute_temperatures(readings)
    changed = out.join(readings.select("path", "line_no", F.col("temperature").alias("orig")), ["path", "line_no"]).where(
        F.col("orig").isNotNull() & (F.col("orig") != F.col("temperature"))
    )
    assert changed.count() == 0


def test_neighbours_across_new_year(spark):
    """Also a station that was silent for a year, whose far readings don't count."""
    rows = [
        ("a", "1970-12-31 12:00:00", 100), ("a", "1971-01-01 00:00:00", None), ("a", "1971-01-01 12:00:00", 200),
        ("a", "1971-12-31 00:00:00", None), ("a", "1972-01-02 00:00:00", 50),
        ("b", "1970-06-01 00:00:00", 10), ("b", "1971-06-01 00:00:00", None), ("b", "1972-06-02 00:00:00", 30),
    ]
    readings = spark.createDataFrame(rows, "station string, at string, temperature int").select(
        F.lit("f").alias("path"), F.monotonically_increasing_id().alias("line_no"), "station",
        F.to_timestamp("at").alias("observed_at"), "temperature", F.lit("1").alias("quality"),
    )
    filled = impute_temperatures(readings).where("imputed").orderBy("station", "observed_at").collect()
    assert [(r.station, r.temperature, r.method) for r in filled] == [
        ("a", 150, "interpolated"), ("a", 51, "interpolated"), ("b", 20, "station_month_mean"),
    ]
