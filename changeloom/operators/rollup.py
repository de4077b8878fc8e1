"""Aggregations for the hourly summary of edits per UTC hour and domain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from changeloom.functions.events import (
    domain,
    event_time,
    has_domain,
    is_edit,
    wiki_timestamp,
)
from changeloom.functions.times import floor_to_hour
from changeloom.operators.timeline import with_valid_event_time, with_event_time
from changeloom.plans.ordered import with_running_aggregate
from changeloom.schema import SUMMARY_KEY


def filter_edit_events(events: DataFrame) -> DataFrame:
    """Keep events whose type is exactly ``edit``."""
    return events.filter(is_edit())


def select_summary_keys(events: DataFrame) -> DataFrame:
    """Select the ``event_hour`` and ``domain`` of each event; either may be null."""
    return events.select(floor_to_hour(event_time()).alias("event_hour"), domain())


def count_per_hour(events: DataFrame, count_col: str) -> DataFrame:
    """Count events per hour and domain. Partial aggregation limits skew from hot domains."""
    return (
        select_summary_keys(events)
        .groupBy(*SUMMARY_KEY)
        .count()
        .withColumnRenamed("count", count_col)
    )


def hourly_edit_counts(events: DataFrame) -> DataFrame:
    """Compute ``edit_count`` per ``event_hour`` and ``domain`` for a batch or stream.

    Requires only ``type``, ``meta.dt`` and ``meta.domain``. Duplicates and bot edits are included.
    Edits missing a timestamp or domain are grouped under a null key, so the counts always sum to
    the total number of edits.
    """
    return count_per_hour(filter_edit_events(events), "edit_count")


def located_hourly_counts(events: DataFrame) -> DataFrame:
    """Compute ``hourly_edit_counts`` for edits that have both a valid timestamp and a domain."""
    edits = with_valid_event_time(events.filter(is_edit() & has_domain()))
    return edits.groupBy(*SUMMARY_KEY).agg(count("*").alias("edit_count"))


def repaired_hourly_counts(events: DataFrame) -> DataFrame:
    """Compute ``hourly_edit_counts``, filling null keys from fallback fields where possible.

    If ``meta`` has no timestamp or domain, the wiki's own timestamp or ``server_name`` is used.
    ``repaired_edits`` counts the edits whose key was filled this way.
    """
    hour = coalesce("event_hour", floor_to_hour(wiki_timestamp()))
    host = coalesce("domain", "server_name")
    is_repaired = ~(hour.eqNullSafe(col("event_hour")) & host.eqNullSafe(col("domain")))
    return (
        with_event_time(filter_edit_events(events))
        .groupBy(hour.alias("event_hour"), host.alias("domain"))
        .agg(
            count("*").alias("edit_count"),
            count_if(is_repaired).alias("repaired_edits"),
        )
    )


def in_summary_order(summary: DataFrame) -> DataFrame:
    """Sort by hour, then domain, nulls first, and add a 1-based row number as ``place``.

    Each hour is numbered independently, offset by a running total of the per-hour row counts.
    ``summary`` is scanned twice, so it should be materialized.
    """
    numbered = with_running_aggregate(
        summary,
        "place",
        "sum",
        lit(1),
        keys=[],
        block=col("event_hour"),
        order=["domain"],
    )
    return numbered.select("place", *summary.columns).orderBy("place")
