"""Stations compared with each other: overlapping outages, and disagreeing neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import utc_day
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ranking import top_k_per_group
from tallyloom.operators.weather import following_times
from tallyloom.session import shared_dir

OUTAGE_HOURS = 72
MINUTE_MICROS = 60_000_000
EARTH_RADIUS_KM = 6371.0
NEIGHBOURS = 3
# Neighbours are looked for nearby first; only months that lack some look further.
SEARCH_RADII_KM = (300.0, 900.0, 2500.0)


def outages(readings: DataFrame, hours: int = OUTAGE_HOURS) -> DataFrame:
    """``station, outage_start, outage_end``: more than ``hours`` between observations."""
    length = F.unix_micros("next_at") - F.unix_micros("observed_at")
    return following_times(readings).where(length > hours * 3_600_000_000).select(
        "station", F.col("observed_at").alias("outage_start"), F.col("next_at").alias("outage_end")
    )


def overlapping(found: DataFrame, spans: DataFrame, *weights: str) -> DataFrame:
    """``station, outage_start`` and, for each column of ``weights``, its sum over the spans that overlap the outage.

    ``spans`` has ``first`` and ``last`` besides.  Those that overlap an outage
    are the ones that began before its end, less those that ended by its start.
    Both are counted along the time axis, day by day.
    """

    def event(axis: str, time: str, order: int, sign: int) -> Column:
        return F.struct(
            F.lit(axis).alias("axis"), F.col(time).alias("time"), F.lit(order).alias("order"), F.lit(sign).alias("sign")
        )

    # At equal times, a first observation comes after the question and a last one before it.
    nobody = F.lit(None)
    points = spans.where("first < last").select(
        nobody.cast("string").alias("station"), nobody.cast("timestamp").alias("outage_start"), *weights,
        F.inline(F.array(event("first", "first", 1, 0), event("last", "last", 1, 0))),
    )
    questions = found.select(
        "station", "outage_start", *[F.lit(0).alias(w) for w in weights],
        F.inline(F.array(event("first", "outage_end", 0, 1), event("last", "outage_start", 2, -1))),
    )
    events = points.union(questions).withColumn("day", utc_day(F.col("time")))
    days = events.groupBy("axis", "day").agg(*[F.sum(w).alias(w) for w in weights])
    earlier = Window.partitionBy("axis").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(w).over(earlier), F.lit(0)).alias(f"{w}_before") for w in weights]
    in_day = Window.partitionBy("axis", "day").orderBy("time", "order").rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumns({w: F.sum(w).over(in_day) for w in weights})
        .where("sign <> 0")
        .join(broadcast_if_small(days.select("axis", "day", *before)), ["axis", "day"])
        .groupBy("station", "outage_start")
        .agg(*[F.sum(F.col("sign") * (F.col(f"{w}_before") + F.col(w))).alias(w) for w in weights])
    )


def runs_within(periods: DataFrame, runs: DataFrame, longest: int, bits: int) -> DataFrame:
    """``start, end, runs``: how many runs begin after the start of a period and end before its end.

    Both tables have ``start`` and ``end``, whole numbers of at most ``bits``
    bits; no period is longer than ``longest``.  The numbers after a start fall
    into ranges with a power of two as length, at most one of each length.  Runs
    are counted by their end in every such range that holds their start, so the
    work grows with the rows and not with their pairs.
    """
    start, end, level, part = (F.col(c) for c in ("start", "end", "level", "part"))
    range_start = F.call_function("shiftleft", part, level)

    def ranges(rows: DataFrame, bit: int) -> DataFrame:
        levels = F.filter(F.sequence(F.lit(0), F.lit(bits - 1)), lambda n: F.bit_get(start, n) == bit)
        number = F.call_function("shiftright", start, level) + (1 - bit)
        return rows.withColumn("level", F.explode(levels)).withColumn("part", number)

    counted = (
        ranges(runs, 1)
        .where(end - range_start < longest)
        .groupBy("level", "part", "end")
        .agg(F.count(F.lit(1)).alias("runs"))
        .select("level", "part", F.lit(None).cast("bigint").alias("start"), "end", "runs")
    )
    asked = ranges(periods.select("start", "end").distinct(), 0).where(range_start < end)
    # At equal ends, periods come before runs.
    so_far = Window.partitionBy("level", "part").orderBy("end", F.col("start").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        counted.union(asked.select("level", "part", "start", "end", F.lit(0).cast("bigint")))
        .withColumn("runs", F.sum("runs").over(so_far))
        .where("start IS NOT NULL")
        .groupBy("start", "end")
        .agg(F.sum("runs").alias("runs"))
    )


def reports_within(found: DataFrame) -> DataFrame:
    """``outage_start, outage_end, runs``: how often a station reported between two outages that both overlap this one."""
    micros = [F.unix_micros(c) for c in ("outage_start", "outage_end")]
    whole = [m % MINUTE_MICROS == 0 for m in micros]
    times = found.agg(
        F.min(micros[0]).alias("first"), F.max(micros[1]).alias("last"), F.max(micros[1] - micros[0]).alias("longest"),
        F.bool_and(whole[0] & whole[1]).alias("whole_minutes"),
    ).first()
    first, unit = times["first"] or 0, MINUTE_MICROS if times["whole_minutes"] else 1

    def number(time: str) -> Column:
        return F.expr(f"(unix_micros({time}) - {first}) div {unit}")

    following = F.lead("outage_start").over(Window.partitionBy("station").orderBy("outage_start"))
    runs = found.withColumn("next_start", following).where("next_start IS NOT NULL")
    counted = runs_within(
        found.select(number("outage_start").alias("start"), number("outage_end").alias("end")),
        runs.select(number("outage_end").alias("start"), number("next_start").alias("end")),
        (times["longest"] or 0) // unit,
        max(1, (((times["last"] or 0) - first) // unit).bit_length()),
    )

    def time(value: str) -> Column:
        return F.timestamp_micros(F.col(value) * unit + first)

    return counted.select(time("start").alias("outage_start"), time("end").alias("outage_end"), "runs")


def outage_overlaps(readings: DataFrame) -> DataFrame:
    """``station, outage_start, outage_end, silent_stations, active_stations`` for every outage.

    Times that touch in one instant only don't overlap.  A station with several
    outages during this one counts once: all of them are counted, less the times
    that it reported in between.
    """
    shared_dir(readings.sparkSession)
    found = outages(readings).checkpoint()
    active = (
        readings.where("station IS NOT NULL AND observed_at IS NOT NULL")
        .groupBy("station")
        .agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
        .select("first", "last", F.lit(1).alias("active"), F.lit(0).alias("silent"))
    )
    silent = found.select(F.col("outage_start").alias("first"), F.col("outage_end").alias("last"), F.lit(0), F.lit(1))
    # The station itself is among both.
    return (
        found.join(overlapping(found, active.union(silent), "active", "silent"), ["station", "outage_start"])
        .join(reports_within(found), ["outage_start", "outage_end"], "left")
        .select(
            "station", "outage_start", "outage_end",
            (F.col("silent") - 1 - F.coalesce("runs", F.lit(0))).alias("silent_stations"),
            (F.col("active") - 1).alias("active_stations"),
        )
    )


def place_in_space(positions: DataFrame) -> DataFrame:
    """``positions`` with ``x, y, z`` in km from the centre of the earth."""
    latitude, longitude = (F.radians(F.col(c) / 1000) for c in ("latitude", "longitude"))
    return positions.withColumns({
        "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    })


def distance_km() -> Column:
    """Great circle between ``latitude, longitude`` and ``other_latitude, other_longitude``, in thousandths of a degree."""

    def half_sine_squared(column: str) -> Column:
        return F.pow(F.sin(F.radians((F.col(column) - F.col(f"other_{column}")) / 2000)), 2)

    cosines = F.cos(F.radians(F.col("latitude") / 1000)) * F.cos(F.radians(F.col("other_latitude") / 1000))
    square = half_sine_squared("latitude") + cosines * half_sine_squared("longitude")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def stations_within(positions: DataFrame, radius_km: float) -> DataFrame:
    """``station, other, distance`` for all pairs of stations at most ``radius_km`` apart, both ways.

    Space is cut into cubes as wide as the radius, so a station's partners
    lie in its own cube or one of the 26 around it.
    """
    placed = place_in_space(positions)
    cube = [F.floor(F.col(c) / radius_km).alias(f"cube_{c}") for c in "xyz"]
    others = placed.select(*cube, *[F.col(c).alias(f"other_{c}") for c in ("station", "latitude", "longitude")])
    mine = placed.select("station", "latitude", "longitude", *cube)
    for c in "xyz":
        around = F.explode(F.array(*[F.col(f"cube_{c}") + step for step in (-1, 0, 1)]))
        mine = mine.withColumn(f"cube_{c}", around)
    return (
        mine.join(others, [f"cube_{c}" for c in "xyz"])
        .where(F.col("station") != F.col("other_station"))
        .select("station", F.col("other_station").alias("other"), distance_km().alias("distance"))
        .where(F.col("distance") <= radius_km)
    )


def neighbour_differences(anomalies: DataFrame, positions: DataFrame) -> DataFrame:
    """``station, year, month, neighbours, anomaly, neighbour_anomaly, difference``.

    ``anomalies`` has one ``anomaly`` per station and month, ``positions`` a
    ``latitude`` and ``longitude`` per station, in thousandths of a degree.  A
    station-month is compared with the mean of the three nearest stations that
    have the same month, up to 2,500 km away.  Those without any are left out.
    """
    shared_dir(anomalies.sparkSession)
    key = ["station", "year", "month"]
    months = anomalies.select(*key, "anomaly").join(positions.select("station"), "station", "left_semi").checkpoint()
    positions = positions.checkpoint()
    theirs = months.select(F.col("station").alias("other"), "year", "month", F.col("anomaly").alias("theirs"))
    left, results = months, []
    for radius in SEARCH_RADII_KM:
        candidates = left.join(stations_within(positions, radius), "station").join(theirs, ["other", "year", "month"])
        nearest = top_k_per_group(candidates, key, [F.col("distance"), F.col("other")], NEIGHBOURS)
        found = nearest.groupBy(*key).agg(
            F.count(F.lit(1)).cast("int").alias("neighbours"),
            F.first("anomaly").alias("anomaly"),
            F.avg("theirs").alias("neighbour_anomaly"),
        )
        if radius != SEARCH_RADII_KM[-1]:
            found = found.where(F.col("neighbours") == NEIGHBOURS).checkpoint()
            left = left.join(found, key, "left_anti")
        results.append(found)
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    difference = F.col("anomaly") - F.col("neighbour_anomaly")
    return found.select(
        *key, "neighbours", F.round("anomaly", 6).alias("anomaly"),
        F.round("neighbour_anomaly", 6).alias("neighbour_anomaly"), F.round(difference, 6).alias("difference"),
    )
