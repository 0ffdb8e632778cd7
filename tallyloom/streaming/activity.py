"""Stretches of activity, kept current as events arrive in any order.

A stretch ends where the next event of the same key comes too late.  A late
event may join two stretches, so a micro-batch reads the stretches of its own
keys, adds its events and writes them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.versions import latest_by_key
from tallyloom.streaming.spans import read_spans, write_span

BUCKETS = 64
STRETCHES = "array<struct<started_at:timestamp,ended_at:timestamp,events:bigint>>"


def event_stretches(events: DataFrame, key: str, at: str, pause_micros: int) -> DataFrame:
    """``key, started_at, ended_at, events`` for events in the same time slot.

    Slots are as long as the pause, so their events are never apart.  This
    leaves few rows of a key that has many events.
    """
    slot = F.floor(F.unix_micros(at) / pause_micros)
    return (
        events.groupBy(key, slot.alias("_slot"))
        .agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("events"))
        .drop("_slot")
    )


def joined_stretches(stretches: DataFrame, key: str, pause_micros: int) -> DataFrame:
    """Stretches of a key become one if less than the pause lies between them."""
    in_order = Window.partitionBy(key).orderBy("started_at", "ended_at")
    until_now = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros("_before") >= pause_micros
    return (
        stretches.withColumn("_before", until_now)
        .withColumn("_number", F.sum(F.when(apart, 1).otherwise(0)).over(in_order))
        .groupBy(key, "_number")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"))
        .drop("_number")
    )


def state_schema(key: str, key_type: str) -> str:
    return f"{key} {key_type}, batch bigint, stretches {STRETCHES}, bucket int"


def latest_stretches(state: DataFrame, key: str) -> DataFrame:
    return latest_by_key(state, [key], ["batch"]).select(*state.columns)


def activity_writer(table_dir: str, key: str, key_type: str, at: str, pause_micros: int) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that adds events, each given once, to the stretches of their keys."""
    schema = state_schema(key, key_type)
    bucket: Column = F.pmod(F.hash(key), F.lit(BUCKETS)).alias("bucket")

    def write(events: DataFrame, batch_id: int) -> None:
        new = event_stretches(events, key, at, pause_micros)
        earlier = latest_stretches(read_spans(events.sparkSession, table_dir, schema, batch_id), key)
        known = earlier.join(new.select(key).distinct(), key, "left_semi").select(key, F.inline("stretches"))
        stretch = F.struct("started_at", "ended_at", "events")
        state = joined_stretches(new.unionByName(known), key, pause_micros).groupBy(key).agg(
            F.array_sort(F.collect_list(stretch)).alias("stretches")
        )
        write_span(
            state.select(key, F.lit(batch_id).cast("bigint").alias("batch"), "stretches", bucket), table_dir, batch_id, schema,
            partition_by="bucket", merge=lambda rows: latest_stretches(rows, key),
        )

    return write


def read_activity(spark: SparkSession, table_dir: str, key: str, key_type: str) -> DataFrame:
    """``key, started_at, ended_at, events``: all stretches so far."""
    state = read_spans(spark, table_dir, state_schema(key, key_type))
    return latest_stretches(state, key).select(key, F.inline("stretches"))


def silences(activity: DataFrame, key: str, limit_micros: int) -> DataFrame:
    """``key, last_seen, alarm_at, resumed_at``: the times between stretches.

    After its last stretch, a key is silent up to the latest event of any key.
    """
    resumed = F.lead("started_at").over(Window.partitionBy(key).orderBy("started_at"))
    latest = activity.agg(F.max("ended_at").alias("latest"))
    # The latest time is a single row.
    followed = activity.withColumn("resumed_at", resumed).join(F.broadcast(latest))
    silent_until = F.coalesce("resumed_at", "latest")
    return followed.where(F.unix_micros(silent_until) - F.unix_micros("ended_at") > limit_micros).select(
        key,
        F.col("ended_at").alias("last_seen"),
        F.timestamp_micros(F.unix_micros("ended_at") + limit_micros).alias("alarm_at"),
        "resumed_at",
    )
