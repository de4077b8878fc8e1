"""Live tables of streaming counts, backed by Spark's state store.

No query sets a watermark, because an event must count toward its event-time hour however late it
arrives. Each batch is partially aggregated before the shuffle, and only updated rows are written.
Those rows contain running totals, so rewriting them after a crash is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    window,
    zeroifnull,
)

from changeloom.functions.events import (
    domain,
    has_domain,
    has_page,
    is_edit,
    is_human_edit,
)
from changeloom.functions.times import utc_date, utc_hour_of_day
from changeloom.lifecycle import job
from changeloom.operators.rollup import hourly_edit_counts, located_hourly_counts
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.joins import broadcast_if_small
from changeloom.plans.ordered import top_n_per_group
from changeloom.schema import PAGE_KEY, SUMMARY_KEY
from changeloom.sources.database import Database
from changeloom.sources.topics import Topic
from changeloom.streaming.live import VERSION_RETENTION, LiveTable
from changeloom.streaming.runner import EVERY_MINUTE, TriggerPolicy


@job
def run_hourly_summary(
    topic: Topic,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
) -> None:
    """Maintain edit counts per hour and domain, reading directly from the topic."""
    live = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    live.upsert_changes(hourly_edit_counts(live.events("meta", "type")), SUMMARY_KEY)


@job
def run_hot_pages(
    topic: Topic,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
    min_edits: int = 5,
) -> None:
    """Track pages with at least ``min_edits`` in a one-hour window that slides every 15 minutes."""
    live = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    edits = with_valid_event_time(
        live.events("meta", "type", "title", "bot").filter(is_edit() & has_page())
    )
    counts = (
        edits.groupBy(window("event_time", "60 minutes", "15 minutes"), *PAGE_KEY)
        .agg(
            count("*").alias("edit_count"),
            count_if("bot").alias("bot_edits"),
            F.max("event_time").alias("last_time"),
        )
        .filter(col("edit_count") >= min_edits)
    )
    hot_pages = counts.select(
        col("window.start").alias("window_start"), *counts.columns[1:]
    )
    live.upsert_changes(hot_pages, ["window_start", *PAGE_KEY])


@job
def run_editor_leaderboard(
    topic: Topic,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
    size: int = 10,
) -> None:
    """Maintain the top ``size`` human editors by edit count for each wiki.

    Totals only increase, so each leaderboard is computed from the previous one and the totals
    updated by the batch. All other totals remain in the state store and are not ranked.
    """
    live = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    edits = live.events("meta", "type", "user", "bot").filter(
        is_human_edit() & has_domain()
    )
    totals = edits.groupBy(domain(), col("user").alias("user_name")).agg(
        count("*").alias("edit_count")
    )
    leaderboard = database.file_table(target_table)

    def rank_editors(candidates: DataFrame) -> DataFrame:
        latest_totals = candidates.groupBy("domain", "user_name").agg(
            F.max("edit_count").alias("edit_count")
        )
        top_editors = top_n_per_group(
            latest_totals, ["domain"], [desc("edit_count"), "user_name"], size
        )
        return top_editors.select("domain", "place", "user_name", "edit_count")

    def refresh_leaderboard(updates: DataFrame, _: str) -> None:
        leaderboard.replace(
            rank_editors(updates.unionByName(leaderboard.read().drop("place")))
        )
        leaderboard.expire(VERSION_RETENTION)

    leaderboard.create(rank_editors(totals).schema)
    live.for_each_batch(totals, refresh_leaderboard, "update")


def compute_hourly_baselines(history: DataFrame) -> DataFrame:
    """Compute historical edit baselines per domain and UTC hour of day.

    ``usual_edits`` is the total edit count, and ``days`` is the number of days to average it over.
    """
    counts = located_hourly_counts(history)
    days = counts.agg(count_distinct(utc_date("event_hour"))).scalar()
    return (
        counts.groupBy("domain", utc_hour_of_day("event_hour").alias("hour_of_day"))
        .agg(F.sum("edit_count").alias("usual_edits"))
        .withColumn("days", days)
    )


@job
def run_surge_alerts(
    topic: Topic,
    history: DataFrame,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
    min_edits: int = 5,
    factor: int = 3,
) -> None:
    """Upsert an alert for each hour in which a wiki's edits exceed ``factor`` times its baseline.

    Baselines are computed from ``history`` on the first run and stored in ``<target>_baseline``,
    so that a restart uses the same thresholds.
    """
    live = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    baselines = broadcast_if_small(
        live.frozen("baseline", compute_hourly_baselines(history))
    )
    baseline_edits = zeroifnull("usual_edits")
    days = coalesce("days", lit(1))
    alerts = (
        located_hourly_counts(live.events("meta", "type"))
        .filter(col("edit_count") >= min_edits)
        .withColumn("hour_of_day", utc_hour_of_day("event_hour"))
        .join(baselines, ["domain", "hour_of_day"], "left")
        .filter(col("edit_count") * days > factor * baseline_edits)
        .select(
            "domain",
            "event_hour",
            "edit_count",
            (baseline_edits / days).alias("usual_count"),
        )
    )
    live.upsert_changes(alerts, SUMMARY_KEY)
