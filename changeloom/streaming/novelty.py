"""Live tables of deduplicated events and first-time editors.

These queries track seen keys in Spark's state store, without a watermark. The first batch seeds
the state with the history as of the first run. Later batches do not read any stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, isnull, struct, when

from changeloom.functions.events import (
    domain,
    event_id,
    has_domain,
    has_id,
    is_human_edit,
    user_name,
)
from changeloom.lifecycle import job
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.lineage import cached
from changeloom.schema import EVENT_SCHEMA, POSITION_KEY
from changeloom.sources.database import Database
from changeloom.sources.topics import Topic
from changeloom.streaming.live import LiveTable, partition_for_write
from changeloom.streaming.runner import EVERY_MINUTE, TriggerPolicy, is_first_batch

_EDITOR_KEY = ("domain", "user_name")


@job
def run_dedup_ingest(
    topic: Topic,
    history: DataFrame,
    database: Database,
    target_table: str,
    side_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
) -> None:
    """Append events not in ``history``, deduplicating by id however late a duplicate arrives.

    ``history`` is read on the first run only. Records without an event id go to the side table.
    """
    live = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    columns = [*EVENT_SCHEMA.names, *POSITION_KEY]
    records = live.events(*EVENT_SCHEMA.names, keep=POSITION_KEY).select(*columns)
    target = database.file_table(target_table)
    side_output = database.file_table(side_table)
    known_ids, seed_stream = live.seeds(
        history.filter(has_id()).select(event_id()).distinct()
    )
    # Key records without an id by partition and offset, so they are not dropped as duplicates.
    position = when(~has_id(), concat_ws("/", *POSITION_KEY)).alias("position")
    deduplicated = (
        records.select("*", event_id(), position)
        .unionByName(seed_stream, allowMissingColumns=True)
        .dropDuplicates(["meta_id", "position"])
    )

    def write_batch(batch: DataFrame, load_key: str) -> None:
        with cached(batch.dropna(subset="partition_id")) as topic_records:
            topic_records = partition_for_write(topic_records, POSITION_KEY)
            new_events = topic_records.filter(has_id())
            if is_first_batch(load_key):
                # Only in the first batch can a record reach the state store before its seed row.
                new_events = new_events.join(known_ids, "meta_id", "left_anti")
            target.append(new_events.select(*columns), load_key)
            side_output.append(
                topic_records.filter(~has_id()).select(*columns), load_key
            )

    target.create(records.schema)
    side_output.create(records.schema)
    live.for_each_batch(deduplicated, write_batch)


@job
def run_new_editors(
    topic: Topic,
    history: DataFrame,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
) -> None:
    """Track each human editor's first edit on a wiki where they have no events in ``history``.

    A late-arriving earlier edit updates the row. Known editors are snapshotted on the first run,
    so new editors stay listed after their edits are added to the history.
    """
    live = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    _, seed_stream = live.seeds(
        history.select(domain(), user_name()).dropna().distinct()
    )
    events = live.events("meta", "type", "title", "user", "bot")
    edit = struct("event_time", isnull("title"), "title").alias("edit")
    new_editors = (
        with_valid_event_time(events.filter(is_human_edit() & has_domain()))
        .select("domain", user_name(), edit)
        .unionByName(seed_stream, allowMissingColumns=True)
        .groupBy(*_EDITOR_KEY)
        .agg(F.min("edit").alias("first"), bool_or(isnull("edit")).alias("known"))
        .filter(~col("known"))
        .withColumns(
            {"first_time": col("first.event_time"), "first_title": col("first.title")}
        )
    )
    live.upsert_changes(new_editors.drop("first", "known"), _EDITOR_KEY)
