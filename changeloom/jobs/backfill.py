"""Backfill jobs that load raw JSON files into a batch table or republish them to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from changeloom.functions.events import event_id, has_id, all_fields_null, is_edit
from changeloom.functions.payloads import encode_payload
from changeloom.jobs.ingest import parse_events_for_table
from changeloom.lifecycle import job
from changeloom.operators.lines import split_payloads
from changeloom.operators.parse import parse_events
from changeloom.plans.lineage import cached, materialize, materialize_with_metric
from changeloom.schema import EVENT_SCHEMA, project_event_schema
from changeloom.sources.database import Database
from changeloom.sources.files import (
    Layout,
    packing_small_files,
    read_payloads,
    stream_payloads,
)
from changeloom.sources.topics import Settings, Topic
from changeloom.streaming.runner import EVERY_MINUTE, TriggerPolicy, get_checkpoint_path

LEDGER_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("path", "string")
    .add("run_no", "integer")
    .add("rows_loaded", "long")
    .add("null_rows", "long")
    .add("edit_rows", "long")
)


@job
def run_backfill(
    location: str, database: Database, target_table: str, layout: Layout = "text"
) -> None:
    """Parse all raw JSON files at ``location`` with the ingest parser and append the events.

    Nothing is deduplicated, so a second run appends the same events again.
    """
    table = database.table(target_table)
    table.append(
        parse_events_for_table(read_payloads(database.spark, location, layout), table)
    )


@job
def follow_files(
    location: str,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
    batch_bytes: int = 256 << 30,
) -> None:
    """Stream raw JSON files from the ``location`` directory, appending each file's events once.

    Files are tracked by path and must be complete when they land. A backlog is processed in
    micro-batches of about ``batch_bytes``, so a failure replays one batch, not the whole load.
    """
    table = database.table(target_table)
    payloads = stream_payloads(
        database.spark, location, {"maxBytesPerTrigger": batch_bytes}
    )
    checkpoint = get_checkpoint_path(checkpoint_base, table.name)
    with packing_small_files(database.spark):
        table.append_stream(
            parse_events_for_table(payloads, table), checkpoint, cadence
        )


@job
def load_new_files(
    files: DataFrame,
    database: Database,
    target_table: str,
    ledger_table: str,
    run_no: int,
) -> None:
    """Incrementally load events from unprocessed ``files``, including late-arriving files.

    Files are tracked by ``file_id``. A run records its files in the ledger before appending their
    events under the run's load key. Each run first completes the last recorded run if needed, so
    a crash at any point neither loses nor duplicates a file. Run numbers must strictly increase.
    """
    table = database.file_table(target_table)
    ledger = database.file_table(ledger_table)
    table.create(EVENT_SCHEMA)
    ledger.create(LEDGER_SCHEMA)

    def read_events(manifest: DataFrame) -> DataFrame:
        payloads = split_payloads(select_files(files, manifest), keep=["file_id"])
        return parse_events_for_table(payloads, table, keep=["file_id"])

    last_run = ledger.read().agg(F.max("run_no")).first()[0]
    if last_run is not None:
        if not table.has_load(last_load_key := f"{ledger_table}-run-{last_run}"):
            pending_files = materialize(ledger.read().filter(col("run_no") == last_run))
            table.append(read_events(pending_files).drop("file_id"), last_load_key)
        if last_run >= run_no:
            return
    unprocessed_files = files.drop("content").join(
        ledger.read(), "file_id", "left_anti"
    )
    new_files, new_file_count = materialize_with_metric(unprocessed_files, count("*"))
    if new_file_count:
        with cached(read_events(new_files)) as events:
            ledger.append(_build_ledger_entries(new_files, events, run_no))
            table.append(events.drop("file_id"), f"{ledger_table}-run-{run_no}")


def select_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the ``files`` whose ``file_id`` appears in ``manifest``.

    The min/max of the IDs, and of the landing times if known, are pushed down to the scan as
    literal predicates to avoid reading the content of files outside those ranges.
    """
    converters = {"file_id": (col, lit), "landed_at": (unix_micros, timestamp_micros)}
    for name, (to_number, from_number) in converters.items():
        if name in manifest.columns:
            agg_exprs = (
                F.min(to_number(name)),
                F.max(to_number(name)),
                bool_or(isnull(name)),
            )
            *bounds, has_nulls = manifest.agg(*agg_exprs).first()
            if has_nulls is False:
                files = files.filter(
                    col(name).between(*(from_number(lit(n)) for n in bounds))
                )
    return files.join(manifest, "file_id", "left_semi")


def _build_ledger_entries(
    files: DataFrame, events: DataFrame, run_no: int
) -> DataFrame:
    counts = events.groupBy("file_id").agg(
        count("*").alias("rows_loaded"),
        count_if(all_fields_null()).alias("null_rows"),
        count_if(is_edit()).alias("edit_rows"),
    )
    entries = files.select("file_id", "path").join(counts, "file_id", "left").fillna(0)
    return entries.withColumn("run_no", lit(run_no))


def find_missing_payloads(files: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return ``meta_id`` and ``payload`` for events in ``files`` but not in ``stored_events``.

    Events are deduplicated by ID, keeping the unmodified payload of the first occurrence in the
    file with the lowest ``file_id``.
    """
    occurrence = struct("file_id", "line_index", "value").alias("copy")
    deduplicated = (
        parse_events(
            split_payloads(files, keep=["file_id"]),
            [occurrence],
            project_event_schema("meta"),
        )
        .filter(has_id())
        .groupBy(event_id())
        .agg(F.min("copy")["value"].alias("payload"))
    )
    stored_ids = stored_events.filter(has_id()).select(event_id()).distinct()
    return deduplicated.join(stored_ids, "meta_id", "left_anti")


@job
def republish_missing(
    files: DataFrame,
    database: Database,
    raw_table: str,
    topic: Topic,
    producer_settings: Settings | None = None,
) -> None:
    """Republish one copy of each archived event that is missing from the raw table.

    The regular ingest job then repairs the raw table, and all other consumers get the events too.
    """
    missing = find_missing_payloads(files, database.read(raw_table))
    values = missing.select(encode_payload(col("payload")).alias("value"))
    topic.publish(values, producer_settings)
