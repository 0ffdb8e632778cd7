"""Learned weather jobs: predicting flagged readings and filling missing temperatures."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import utc_day
from tallyloom.session import fresh_dir
from tallyloom.sources.weather import is_accepted


HELD_OUT_PERCENT = 20
LEARNING_ROWS = 500_000
# A reading of the year before or after is a neighbour if it is at most so far away.
ACROSS_YEARS_SECONDS = 31 * 86_400


def split_bucket(*cols: str) -> Column:
    """A stable number in [0, 100) from the row key, for reproducible splits."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(100))


def quality_features(readings: DataFrame) -> DataFrame:
    """All readings with a station, time and temperature, and what the flag model sees of them.

    ``distance`` is how far a temperature lies from the station's median for
    that calendar month; ``label`` is null without a quality code.
    """
    usable = readings.where("temperature IS NOT NULL AND observed_at IS NOT NULL AND station IS NOT NULL").select(
        "path", "line_no", "station", "observed_at", "temperature", "quality",
        F.month(utc_day(F.col("observed_at"))).alias("month"),
        F.pmod(F.floor(F.unix_seconds("observed_at") / 3600), F.lit(24)).alias("hour"),
        F.when(F.col("quality").isNotNull(), F.when(is_accepted(F.col("quality")), 0.0).otherwise(1.0)).alias("label"),
        (split_bucket("path", "line_no") < HELD_OUT_PERCENT).alias("held_out"),
    )
    medians = usable.groupBy("station", "month").agg(F.percentile_approx("temperature", 0.5).alias("median"))
    return usable.join(medians, ["station", "month"]).withColumns(
        {
            "distance": F.abs(F.col("temperature") - F.col("median")) / 100.0,
            "temperature_scaled": F.col("temperature") / 100.0,
        }
    )


def quality_pipeline(num_features: int = 1 << 14) -> Pipeline:
    """Station hashed into a fixed-width vector, month and hour one-hot, temperature and its distance."""
    hasher = FeatureHasher(inputCols=["station"], outputCol="station_vec", numFeatures=num_features,
                           categoricalCols=["station"])
    onehot = OneHotEncoder(inputCols=["month", "hour"], outputCols=["month_vec", "hour_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["station_vec", "month_vec", "hour_vec", "temperature_scaled", "distance"], outputCol="features"
    )
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=25, regParam=0.001
    )
    return Pipeline(stages=[hasher, onehot, assembler, model])


def train_quality_model(features: DataFrame, learning_rows: int = LEARNING_ROWS) -> PipelineModel:
    """Fit on about ``learning_rows`` labelled rows at most, none of them held out.

    Flagged and accepted readings weigh the same in total.
    """
    usable = features.where("label IS NOT NULL AND NOT held_out")
    rows, flagged = usable.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = learning_rows / max(rows, 1)
    draw = F.xxhash64(F.lit("draw"), "path", "line_no") / F.lit(2.0**64) + 0.5
    weight = F.when(F.col("label") == 1, rows / (2 * max(flagged, 1))).otherwise(rows / (2 * max(rows - flagged, 1)))
    model = quality_pipeline().fit(usable.where(draw < share).withColumn("weight", weight))
    # A fitted model refers to its session, which can't be sent to tasks once it has
    # observed metrics.  A stored model has no such reference.
    path = fresh_dir(features.sparkSession, "quality_model")
    model.save(path)
    return PipelineModel.load(path)


def predict_flags(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``path, line_no, station, observed_at, temperature, quality, flagged, held_out, probability, predicted``."""
    return model.transform(features).select(
        "path", "line_no", "station", "observed_at", "temperature", "quality",
        (F.col("label") == 1.0).alias("flagged"),
        "held_out",
        vector_to_array(F.col("probability"))[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
    )


def adjacent_years(reliable: DataFrame) -> DataFrame:
    """``station, _y, _earlier, _later``: the last reading of the year before and the first of the year after.

    ``reliable`` has ``station, _y, _t, path, line_no, temperature``.
    """
    reading = F.struct("_t", "path", "line_no", "temperature")
    years = reliable.groupBy("station", "_y").agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
    nothing = F.lit(None)
    neighbours = F.array(
        F.struct((F.col("_y") + 1).alias("_y"), F.col("last").alias("_earlier"), nothing.alias("_later")),
        F.struct((F.col("_y") - 1).alias("_y"), nothing.alias("_earlier"), F.col("first").alias("_later")),
    )
    return (
        years.select("station", F.inline(neighbours))
        .groupBy("station", "_y")
        .agg(F.max("_earlier").alias("_earlier"), F.max("_later").alias("_later"))
    )


def impute_temperatures(readings: DataFrame) -> DataFrame:
    """Fill missing temperatures from the same station's neighbouring observations.

    Within each (station, year) the previous and next accepted readings with
    a temperature are found by window functions, and the gap is filled by
    linear interpolation in time (or with the one neighbour there is).
    At either end of a year, readings of the adjacent year count as neighbours
    if they are at most 31 days away.
    Without neighbours the station's mean for that calendar month is used.
    Partitioning by (station, year) keeps the busiest station spread over
    many tasks.  Returns ``path, line_no, station, observed_at, temperature,
    imputed, method``; readings without a station or time are not filled.
    """
    placed = F.col("station").isNotNull() & F.col("observed_at").isNotNull()
    base = readings.where(placed)
    base = base.withColumn("_t", F.unix_seconds("observed_at")).withColumn("_y", F.year(utc_day(F.col("observed_at"))))
    order = ["_t", "path", "line_no"]
    year = Window.partitionBy("station", "_y")
    before = year.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Backwards in time, so that this frame grows by a row at a time as well.
    after = year.orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)
    reliable = F.col("temperature").isNotNull() & F.coalesce(is_accepted(F.col("quality")), F.lit(False))
    known_v, known_t = F.when(reliable, F.col("temperature")), F.when(reliable, F.col("_t"))
    with_neighbours = (
        base.withColumn("_prev_v", F.last(known_v, ignorenulls=True).over(before))
        .withColumn("_prev_t", F.last(known_t, ignorenulls=True).over(before))
        .withColumn("_next_v", F.last(known_v, ignorenulls=True).over(after))
        .withColumn("_next_t", F.last(known_t, ignorenulls=True).over(after))
        .join(adjacent_years(base.where(reliable)), ["station", "_y"], "left")
    )
    for side, edge in (("_prev", "_earlier"), ("_next", "_later")):
        near = F.abs(F.col("_t") - F.col(f"{edge}._t")) <= ACROSS_YEARS_SECONDS
        with_neighbours = with_neighbours.withColumns(
            {
                f"{side}_v": F.coalesce(f"{side}_v", F.when(near, F.col(f"{edge}.temperature"))),
                f"{side}_t": F.coalesce(f"{side}_t", F.when(near, F.col(f"{edge}._t"))),
            }
        )
    monthly = (
        base.where(reliable)
        .groupBy("station", F.month(utc_day(F.col("observed_at"))).alias("_m"))
        .agg(F.avg("temperature").alias("_month_mean"))
    )
    joined = with_neighbours.withColumn("_m", F.month(utc_day(F.col("observed_at")))).join(monthly, ["station", "_m"], "left")
    span = (F.col("_next_t") - F.col("_prev_t")).cast("double")
    frac = F.when(span > 0, (F.col("_t") - F.col("_prev_t")) / span).otherwise(F.lit(0.5))
    interpolated = F.col("_prev_v") + (F.col("_next_v") - F.col("_prev_v")) * frac
    missing = F.col("temperature").isNull()
    method = (
        F.when(~missing, "observed")
        .when(F.col("_prev_v").isNotNull() & F.col("_next_v").isNotNull(), "interpolated")
        .when(F.col("_prev_v").isNotNull(), "previous")
        .when(F.col("_next_v").isNotNull(), "next")
        .when(F.col("_month_mean").isNotNull(), "station_month_mean")
    )
    value = (
        F.when(~missing, F.col("temperature").cast("double"))
        .when(method == "interpolated", interpolated)
        .when(method == "previous", F.col("_prev_v").cast("double"))
        .when(method == "next", F.col("_next_v").cast("double"))
        .when(method == "station_month_mean", F.col("_month_mean"))
    )
    observed = F.when(~missing, "observed").alias("method")
    unplaced = readings.where(~placed).select(
        "path", "line_no", "station", "observed_at", "temperature", F.lit(False).alias("imputed"), observed
    )
    return joined.select(
        "path",
        "line_no",
        "station",
        "observed_at",
        F.round(value).cast("int").alias("temperature"),
        (missing & value.isNotNull()).alias("imputed"),
        method.alias("method"),
    ).unionByName(unplaced)
