"""Streaming page tables: latest state, edit sessions and edits in the first hour after creation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from changeloom.functions.events import has_page, is_edit
from changeloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_index,
)
from changeloom.lifecycle import job
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.intervals import with_session_start
from changeloom.plans.joins import skew_join, broadcast_if_small
from changeloom.plans.lineage import ScratchSpace, cached
from changeloom.schema import PAGE_KEY, POSITION_KEY
from changeloom.sources.database import Database
from changeloom.sources.tables import quoted
from changeloom.sources.topics import Topic
from changeloom.streaming.live import LiveTable, partition_for_write
from changeloom.streaming.runner import EVERY_MINUTE, TriggerPolicy

_SPAN_COLUMNS = ("first_time", "last_time")
_LATEST_CHANGE_EXPR = "max(struct(last_time, last_id, last_user, last_comment))"
_PAGE_STATE_MERGE = {
    "first_time": "min(first_time)",
    "last_time": "max(last_time)",
    "change_count": "sum(change_count)",
    "last_id": f"{_LATEST_CHANGE_EXPR}.last_id",
    "last_user": f"{_LATEST_CHANGE_EXPR}.last_user",
    "last_comment": f"{_LATEST_CHANGE_EXPR}.last_comment",
}


def _to_page_states(events: DataFrame) -> DataFrame:
    """Convert each edit or page creation to a partial page state covering only that event."""
    return with_valid_event_time(
        events.filter(col("type").isin("edit", "new") & has_page())
    ).select(
        *PAGE_KEY,
        col("event_time").alias("first_time"),
        col("event_time").alias("last_time"),
        lit(1).cast("long").alias("change_count"),
        col("id").alias("last_id"),
        col("user").alias("last_user"),
        col("comment").alias("last_comment"),
    )


@job
def run_page_state(
    topic: Topic,
    history: DataFrame,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
) -> None:
    """Upsert each page's latest change and change count, bootstrapping from ``history``.

    The merge is order-independent, so a late event never overwrites a newer one, and a batch is
    applied without reading the table. Compacting with ``fold_log`` reduces the merge-on-read cost.
    """
    live_table = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    states = _to_page_states(
        live_table.events("meta", "id", "type", "title", "comment", "user")
    )
    state_table = database.keyed_table(
        target_table, states.schema, PAGE_KEY, merge=_PAGE_STATE_MERGE
    )

    def process_batch(batch: DataFrame, load_key: str) -> None:
        state_table.upsert(state_table.reduce(batch), load_key)

    process_batch(_to_page_states(history), "history")
    live_table.for_each_batch(states, process_batch)


def _activity(edits: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate edits by page, user and ``gap``-sized time bucket; a group never spans sessions."""
    return edits.groupBy(
        *PAGE_KEY, time_bucket_index("event_time", gap).alias("slot"), "user"
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("edit_count"),
        time_bucket_index(F.min("event_time"), DAY).alias("day"),
    )


def _sessionize_activity(activity: DataFrame, gap: timedelta) -> DataFrame:
    return (
        with_session_start(activity, PAGE_KEY, gap, "first_time", "last_time")
        .groupBy(*PAGE_KEY, col("session_start").alias("first_time"))
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("edit_count").alias("edit_count"),
            count_distinct("user").alias("editors"),
        )
    )


def _days(start: Column | str, end: Column | str) -> Column:
    """Explode into one row per UTC ``day`` index from ``start`` to ``end``, inclusive."""
    return explode(
        sequence(time_bucket_index(start, DAY), time_bucket_index(end, DAY))
    ).alias("day")


def _filter_near_spans(df: DataFrame, spans: DataFrame, margin: timedelta) -> DataFrame:
    """Filter ``df`` to the pages and days covered by ``spans``, padding each span by ``margin``.

    The days are collected and passed as literals to enable partition pruning.
    """
    start, end = (unix_micros(name) for name in _SPAN_COLUMNS)
    day_col = _days(
        *map(timestamp_micros, (start - to_micros(margin), end + to_micros(margin)))
    )
    days = [row.day for row in spans.select(day_col).distinct().collect()]
    pages = broadcast_if_small(spans.select(*PAGE_KEY).distinct())
    return df.filter(col("day").isin(days)).join(pages, [*PAGE_KEY], "left_semi")


def _explode_time_slots(spans: DataFrame, gap: timedelta, margin: int) -> DataFrame:
    start = time_bucket_index("first_time", gap)
    end = time_bucket_index("last_time", gap)
    return spans.withColumn("slot", explode(sequence(start - margin, end + margin)))


@job
def run_page_episodes(
    topic: Topic,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
    gap: timedelta = 30 * MINUTE,
) -> None:
    """Maintain each page's edit sessions (episodes), split on inactivity longer than ``gap``.

    Spark's session windows need a watermark, which would drop late edits. Instead, edit counts are
    stored by time bucket in ``<target>_activity``, and each session is stored once per day it
    covers in ``<target>_days``. A session has edits in every bucket it covers, so only sessions in
    or adjacent to the batch's buckets can change. These are recomputed from their day partitions,
    and a session that a late edit merges into another is deleted.
    """
    live_table = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    edits = with_valid_event_time(
        live_table.events("meta", "type", "title", "user").filter(
            is_edit() & has_page()
        )
    )
    activity_table = database.file_table(f"{target_table}_activity")
    activity_table.create(_activity(edits, gap).schema, partition_by=["day"])
    primary_key = [*PAGE_KEY, "first_time", "day"]
    join_key = [*PAGE_KEY, "slot"]
    day_col = _days(*_SPAN_COLUMNS)
    template_df = _sessionize_activity(activity_table.read(), gap)
    schema = template_df.select("*", day_col).schema
    sessions_table = database.keyed_table(
        f"{target_table}_days", schema, primary_key, partition_by=["day"]
    )
    database.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(f'{database.name}.{target_table}')} AS "
        f"SELECT {', '.join(template_df.columns)} FROM {quoted(sessions_table.name)} "
        f"WHERE day = floor(unix_seconds(first_time) / {int(DAY.total_seconds())})"
    )

    def process_batch(batch: DataFrame, load_key: str) -> None:
        with cached(_activity(batch, gap)) as new_activity, ScratchSpace(
            database.spark
        ) as scratch:
            candidates = _explode_time_slots(
                _filter_near_spans(sessions_table.read(), new_activity, 2 * gap), gap, 1
            )
            affected = skew_join(
                candidates,
                new_activity.select(*join_key).distinct(),
                join_key,
                "left_semi",
            )
            affected = scratch.keep(
                affected.select(*PAGE_KEY, *_SPAN_COLUMNS).distinct()
            )
            stored_activity = _filter_near_spans(
                activity_table.read(), affected, timedelta(0)
            )
            prior_activity = skew_join(
                stored_activity,
                _explode_time_slots(affected, gap, 0),
                join_key,
                "left_semi",
            )
            recomputed = _sessionize_activity(
                new_activity.unionByName(prior_activity), gap
            ).select("*", day_col)
            changes = recomputed.join(
                affected.select(*PAGE_KEY, "first_time", day_col), primary_key, "full"
            )
            sessions_table.upsert(
                changes.hint("rebalance", "day"), load_key, isnull("edit_count")
            )
            activity_table.append(partition_for_write(new_activity, join_key), load_key)

    live_table.for_each_batch(edits, process_batch)


def join_early_edits(
    creations: DataFrame, edits: DataFrame, within: timedelta
) -> DataFrame:
    """Join each page creation to that page's edits made up to ``within`` after it.

    Both inputs must include the topic partition and offset; other event types are ignored. The
    join key includes a time bucket, so each creation is compared with only two buckets of edits.
    """
    bucket = time_bucket_index("event_time", within)
    bucketed_creations = creations.filter(col("type") == "new").select(
        *PAGE_KEY,
        explode(array(bucket, bucket + 1)),
        *POSITION_KEY,
        "event_time",
        "user",
    )
    bucketed_edits = edits.filter(is_edit()).select(
        *PAGE_KEY, bucket, *POSITION_KEY, "event_time", "user"
    )
    pairs = skew_join(
        bucketed_edits.toDF(
            *PAGE_KEY, "slot", "edit_partition", "edit_offset", "edited_at", "editor"
        ),
        bucketed_creations.toDF(
            *PAGE_KEY, "slot", "new_partition", "new_offset", "created_at", "creator"
        ),
        [*PAGE_KEY, "slot"],
    )
    return pairs.filter(
        micros_between("created_at", "edited_at").between(0, to_micros(within))
    ).select(
        *("new_partition", "new_offset", "edit_partition", "edit_offset"),
        *(*PAGE_KEY, "created_at", "edited_at"),
        (col("creator") == col("editor")).alias("same_user"),
    )


@job
def run_new_page_edits(
    topic: Topic,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
    within: timedelta = HOUR,
) -> None:
    """Append each pair of a page creation and an edit up to ``within`` later, once both arrive.

    The records may arrive in either order and with any delay. Both types are stored in
    ``<target>_records``, partitioned by event day, and a batch is joined only with the partitions
    that could hold a match.
    """
    live_table = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    events = live_table.events("meta", "type", "title", "user", keep=POSITION_KEY)
    records = with_valid_event_time(
        events.filter(col("type").isin("new", "edit") & has_page())
    ).select(
        *PAGE_KEY,
        *POSITION_KEY,
        "type",
        "user",
        "event_time",
        time_bucket_index("event_time", DAY).alias("day"),
    )
    pairs_table = database.file_table(target_table)
    records_table = database.file_table(f"{target_table}_records")
    records_table.create(records.schema, partition_by=["day"])
    pairs_table.create(
        join_early_edits(records_table.read(), records_table.read(), within).schema
    )

    def process_batch(batch: DataFrame, load_key: str) -> None:
        with cached(batch):
            spans = batch.withColumns(dict.fromkeys(_SPAN_COLUMNS, col("event_time")))
            prior_records = _filter_near_spans(records_table.read(), spans, within)
            new_page_pairs = join_early_edits(
                batch, batch.unionByName(prior_records), within
            )
            pairs_table.append(
                new_page_pairs.union(join_early_edits(prior_records, batch, within)),
                load_key,
            )
            records_table.append(batch, load_key)

    live_table.for_each_batch(records, process_batch)
