"""Ingest events from a topic into the raw table."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changeloom.functions.events import event_id, event_time, all_fields_null
from changeloom.functions.payloads import payload_size
from changeloom.functions.times import utc_date
from changeloom.lifecycle import job
from changeloom.operators.parse import parse_events
from changeloom.plans.lineage import cached
from changeloom.schema import EVENT_SCHEMA, POSITION_KEY, project_event_schema
from changeloom.sources.database import Database
from changeloom.sources.tables import CatalogTable
from changeloom.sources.topics import StartingOffsets, Topic
from changeloom.streaming.runner import (
    EVERY_MINUTE,
    TriggerPolicy,
    await_termination,
    get_checkpoint_path,
    start_foreach_batch,
)

_log = logging.getLogger(__name__)

ACCEPTED = "accepted"


def parse_events_for_table(
    records: DataFrame, table: CatalogTable, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``records`` using the schema of ``table``, passing through the ``keep`` columns.

    Creates the table if it does not exist. Using the table's schema lets loads pick up added
    columns and day partitioning.
    """
    table.create(EVENT_SCHEMA)
    table_schema = table.read().schema
    payload_schema = StructType(
        [field for field in table_schema if field.name != "event_day"]
    )
    events = parse_events(records, keep, payload_schema)
    if "event_day" in table_schema.names:
        events = events.withColumn("event_day", utc_date(event_time()))
    return events


def _start_ingest_stream(
    topic: Topic,
    table: CatalogTable,
    checkpoint_base: str,
    cadence: TriggerPolicy,
    start: StartingOffsets,
) -> StreamingQuery:
    checkpoint = get_checkpoint_path(checkpoint_base, table.name)
    events = parse_events_for_table(topic.subscribe(checkpoint, start), table)
    return table.start_append(events, checkpoint, cadence)


@job
def run_ingest(
    topic: Topic,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
    start: StartingOffsets = "earliest",
) -> None:
    """Append one typed event per topic record to the raw table, exactly once.

    Late, duplicate and malformed records are all retained. No shuffle is required.
    """
    await_termination(
        _start_ingest_stream(
            topic, database.table(target_table), checkpoint_base, cadence, start
        ),
        cadence,
    )


@contextmanager
def running_ingest(
    topic: Topic,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    interval_seconds: float = EVERY_MINUTE.interval_seconds,
) -> Iterator[StreamingQuery]:
    """Run a background ingest stream during a ``with`` block, even while the topic is idle.

    The query is stopped on exit. If it has already failed, its exception is logged and raised.
    """
    table = database.reopened().table(target_table)
    query = _start_ingest_stream(
        topic, table, checkpoint_base, TriggerPolicy(interval_seconds), "earliest"
    )
    try:
        yield query
    finally:
        error = query.exception()
        query.stop()
        if error:
            _log.error("the ingest into %s failed: %s", table.name, error)
            raise error


@job
def record_census(
    database: Database, source_table: str, target_table: str, run_no: int
) -> None:
    """Record the raw table's row count and distinct event id count per type after a run.

    A row count that grows while the id count does not indicates duplicate writes.
    """
    counts_by_type = (
        database.read(source_table)
        .groupBy(lit(run_no).alias("run_no"), "type")
        .agg(
            count("*").alias("row_count"), count_distinct("meta.id").alias("event_ids")
        )
    )
    database.file_table(target_table).append(counts_by_type, f"run-{run_no}")


def verdict() -> Column:
    """Return a parsed record's first validation failure, or ``accepted`` if it is valid."""
    return (
        when(coalesce(octet_length("value"), lit(0)) == 0, "no_payload")
        .when(all_fields_null(), "no_fields")
        .when(col("type").isNull(), "no_type")
        .when(event_time().isNull(), "no_event_time")
        .when(coalesce("meta.domain", lit("")) == "", "no_domain")
        .otherwise(ACCEPTED)
    )


@job
def run_ingest_with_quarantine(
    topic: Topic,
    database: Database,
    target_table: str,
    quarantine_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
) -> None:
    """Ingest valid events and quarantine invalid records with their raw bytes and a reason.

    Both tables store the topic position and track their committed batches. After a crash between
    the two writes, a restart completes the batch, so each record lands in one table exactly once.
    """
    target = database.file_table(target_table)
    quarantine = database.file_table(quarantine_table)
    checkpoint = get_checkpoint_path(checkpoint_base, target.name)
    is_valid = col("verdict") == ACCEPTED
    validated_records = (
        parse_events(topic.subscribe(checkpoint), keep=[*POSITION_KEY, "value"])
        .withColumn("verdict", verdict())
        .withColumn("value", when(~is_valid, col("value")))
    )
    routes = [
        (target, is_valid, [*POSITION_KEY, *EVENT_SCHEMA.names]),
        (quarantine, ~is_valid, [*POSITION_KEY, "value", "verdict", event_id()]),
    ]

    def route_batch(batch: DataFrame, load_key: str) -> None:
        with cached(batch):
            for table, condition, columns in routes:
                table.append(batch.filter(condition).select(*columns), load_key)

    for table, _, columns in routes:
        table.create(validated_records.select(*columns).schema)
    await_termination(
        start_foreach_batch(validated_records, route_batch, checkpoint, cadence),
        cadence,
    )


@job
def run_tail(
    topic: Topic,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
) -> None:
    """Write the topic position, payload size and event id of each new record to a table.

    The first run starts at the latest offsets, skipping the backlog. Restarts resume without gaps.
    """
    table = database.stream_table(target_table)
    checkpoint = get_checkpoint_path(checkpoint_base, table.name)
    value_bytes = payload_size(col("value")).alias("value_bytes")
    records = topic.subscribe(checkpoint, "latest")
    events = parse_events(
        records, keep=[*POSITION_KEY, value_bytes], schema=project_event_schema("meta")
    )
    table.append_stream(
        events.select(*POSITION_KEY, "value_bytes", event_id()), checkpoint, cadence
    )
