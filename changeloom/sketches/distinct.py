"""Approximate distinct editor and page counts for any period, from daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    stack,
    when,
    xxhash64,
)

from changeloom.functions.events import has_domain, is_edit
from changeloom.functions.times import week_start
from changeloom.operators.timeline import with_valid_event_time

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def _hll_sketch(col_name: str) -> Column:
    # Hash values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), REGISTER_BITS
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build one bounded-size row per wiki and day with an edit count and user and title sketches."""
    return (
        with_valid_event_time(events.filter(is_edit() & has_domain()))
        .groupBy("domain", "event_day")
        .agg(
            count("*").alias("edit_count"),
            _hll_sketch("user").alias("editors"),
            _hll_sketch("title").alias("pages"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up the output of ``daily_sketches`` into daily, weekly and all-time metrics per wiki."""
    periods = stack(
        lit(3),
        *(lit("day"), col("event_day")),
        *(lit("week"), week_start("event_day")),
        *(lit("all"), lit(None).cast("date")),
    )
    return (
        sketches.select("*", periods.alias("period", "period_start"))
        .groupBy("domain", "period", "period_start")
        .agg(
            F.sum("edit_count").alias("edit_count"),
            hll_sketch_estimate(hll_union_agg("editors")).alias("editors"),
            hll_sketch_estimate(hll_union_agg("pages")).alias("pages"),
        )
    )
