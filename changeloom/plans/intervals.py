"""Sessionization and trailing windows that avoid sorting all events of a key in one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lag,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from changeloom.functions.times import (
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
)
from changeloom.plans.joins import skew_join
from changeloom.plans.ordered import with_running_aggregate


def with_session_start(
    df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    start_col: str = "event_time",
    end_col: str = "event_time",
) -> DataFrame:
    """Add ``session_start``. A key's session ends after inactivity longer than ``gap``.

    Events in the same time bucket of width ``gap`` always share a session, so sessions are derived
    from one aggregated row per key and bucket, however many events the key has. An input row may
    represent several events in one bucket, spanning ``start_col`` to ``end_col``.
    """
    bucketed = df.withColumn("_slot", time_bucket_index(start_col, gap))
    window = Window.partitionBy(*keys).orderBy("_slot")
    idle_micros = micros_between(lag("_last").over(window), "_first")
    new_start = when(
        idle_micros.isNull() | (idle_micros > to_micros(gap)), col("_first")
    )
    session_starts = (
        bucketed.groupBy(*keys, "_slot")
        .agg(F.min(start_col).alias("_first"), F.max(end_col).alias("_last"))
        .withColumn("_opening", new_start)
        .select(*keys, "_slot", F.max("_opening").over(window).alias("session_start"))
    )
    return skew_join(bucketed, session_starts, [*keys, "_slot"]).drop("_slot")


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def count_trailing_distinct(
    df: DataFrame, keys: Sequence[str], distinct_cols: Sequence[str], span: timedelta
) -> DataFrame:
    """Count distinct values of ``distinct_cols`` per key in ``(event_time - span, event_time]``.

    Time is split into buckets of width ``span``. Within a bucket, a value is in the window until
    its last event from the previous bucket expires, and again from its first event in this bucket,
    so it exits and enters at most once. These deltas are summed per timestamp, then accumulated
    within each bucket in one-second blocks, starting from the count of values carried over.

    Returns ``keys``, ``event_time``, ``present`` (the distinct count) and ``entering`` (the number
    of values first seen in the bucket at that timestamp), for every timestamp at which a value
    enters. The count cannot increase at any other time.
    """
    span_micros = to_micros(span)
    bucket = time_bucket_index("event_time", span)
    ts = unix_micros("event_time")
    null = lit(None)
    bucket_entries = array(
        _named_struct(slot=bucket, enters=ts, expires=null),
        _named_struct(slot=bucket + 1, enters=null, expires=ts + span_micros),
    )
    value_bounds = (
        df.select(*keys, *distinct_cols, inline(bucket_entries))
        .groupBy(*keys, *distinct_cols, "slot")
        .agg(F.min("enters").alias("enters"), F.max("expires").alias("expires"))
    )
    exit_ts = when(col("expires").isNotNull(), least("expires", "enters"))
    carryover_ts = when(col("expires").isNotNull(), col("slot") * span_micros - 1)
    deltas = array(
        _named_struct(at=carryover_ts, change=lit(1), entering=lit(0)),
        _named_struct(at=exit_ts, change=lit(-1), entering=lit(0)),
        _named_struct(at=col("enters"), change=lit(1), entering=lit(1)),
    )
    net_deltas = (
        value_bounds.select(*keys, "slot", inline(deltas))
        .filter(col("at").isNotNull())
        .groupBy(*keys, "slot", "at")
        .agg(F.sum("change").alias("change"), F.sum("entering").alias("entering"))
    )
    second = floor(col("at") / to_micros(SECOND))
    delta = col("change")
    running_counts = with_running_aggregate(
        net_deltas,
        "present",
        "sum",
        delta,
        keys=[*keys, "slot"],
        block=second,
        order=["at"],
    )
    return running_counts.filter(col("entering") > 0).select(
        *keys, timestamp_micros("at").alias("event_time"), "present", "entering"
    )


def earliest_peak() -> Column:
    """Aggregate ``count_trailing_distinct`` output to the earliest time with the maximum count."""
    return F.min(struct(-col("present"), "event_time"))["event_time"]
