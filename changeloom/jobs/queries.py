"""Queries that run each job on a dataset folder in an isolated workspace and return its output."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from changeloom.functions.events import event_id
from changeloom.functions.payloads import decode_payload, payload_size
from changeloom.functions.times import timestamp_literal
from changeloom.jobs.backfill import load_new_files, republish_missing, run_backfill
from changeloom.jobs.chain import run_feed_to_summary
from changeloom.jobs.ingest import ACCEPTED, run_ingest, run_ingest_with_quarantine
from changeloom.jobs.maintenance import (
    archive_old_events,
    compact_by_day,
    redact_hidden_fields,
    widen_table,
)
from changeloom.jobs.relay import run_relay
from changeloom.jobs.rollup import (
    compare_summaries,
    merge_into_summary,
    roll_up_changed_days,
    run_rollup,
)
from changeloom.jobs.unify import merge_into_unified
from changeloom.jobs.upkeep import run_upkeep
from changeloom.operators.parse import flatten_meta, parse_events, decode_payloads
from changeloom.operators.timeline import with_event_time
from changeloom.reports.domains import text_growth_daily
from changeloom.schema import POSITION_KEY, SUMMARY_KEY, project_event_schema
from changeloom.sources.dataset import Dataset
from changeloom.sources.files import read_payloads
from changeloom.sources.workspace import Workspace
from changeloom.streaming.runner import UNTIL_DRAINED


def relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the captured feed to a new topic and return its records."""
    workspace = Workspace(spark)
    topic = workspace.topic("changes")
    captures = Dataset(spark, data_dir).capture_stream()
    run_relay(captures, topic, workspace.checkpoints, cadence=UNTIL_DRAINED)
    return decode_payloads(topic.read())


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new raw table and return its rows."""
    workspace = Workspace(spark)
    run_ingest(
        Dataset(spark, data_dir).topic(),
        workspace,
        "raw",
        workspace.checkpoints,
        UNTIL_DRAINED,
    )
    return flatten_meta(workspace.read("raw"))


def rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly summary table from the raw table and return it."""
    workspace = Workspace(spark)
    workspace.link("raw", Dataset(spark, data_dir).path("stream_changes"))
    run_rollup(workspace, "raw", "summary")
    return workspace.read("summary")


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived files into a copy of the batch table and return all its rows."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    workspace.table("batch").append(dataset.batch_changes())
    run_backfill(dataset.path("archive_files"), workspace, "batch", layout="bundle")
    return flatten_meta(workspace.read("batch"))


def feed_to_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the captured feed through a new topic and raw table, and return the summary."""
    workspace = Workspace(spark)
    captures = Dataset(spark, data_dir).capture_stream()
    run_feed_to_summary(
        captures,
        workspace.topic("changes"),
        workspace,
        "raw",
        "summary",
        workspace.checkpoints,
    )
    return workspace.read("summary")


def late_event_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly counts of a copy of the raw table before and after ingesting the topic."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    workspace.table("raw").append(dataset.stream_changes())
    run_rollup(workspace, "raw", "summary")
    summary_before = workspace.read("summary")
    run_ingest(dataset.topic(), workspace, "raw", workspace.checkpoints, UNTIL_DRAINED)
    run_rollup(workspace, "raw", "summary")
    return compare_summaries(summary_before, workspace.read("summary"))


def rollup_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up a raw table copy, ingest the topic, recompute changed days and return the summary."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    workspace.table("raw").append(dataset.stream_changes())
    compact_by_day(workspace, "raw")
    roll_up_changed_days(workspace, "raw", "summary")
    run_ingest(dataset.topic(), workspace, "raw", workspace.checkpoints, UNTIL_DRAINED)
    roll_up_changed_days(workspace, "raw", "summary")
    return workspace.read("summary")


def backfill_new_files(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 3, 23, tzinfo=UTC),
) -> DataFrame:
    """Load files that landed before ``first_run_at``, then all files twice; return the ledger."""
    files = Dataset(spark, data_dir).archive_files()
    workspace = Workspace(spark)
    files_per_run = [
        files.filter(col("landed_at") < timestamp_literal(first_run_at)),
        files,
        files,
    ]
    for run_no, landed_files in enumerate(files_per_run, start=1):
        load_new_files(landed_files, workspace, "batch", "ledger", run_no)
    return workspace.read("ledger")


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the validation result of each accepted or quarantined record."""
    topic = Dataset(spark, data_dir).topic()
    workspace = Workspace(spark)
    run_ingest_with_quarantine(
        topic, workspace, "valid", "rejected", workspace.checkpoints, UNTIL_DRAINED
    )
    accepted = workspace.read("valid").select(
        *POSITION_KEY, lit(ACCEPTED).alias("verdict"), event_id()
    )
    payload_bytes = payload_size(col("value")).alias("kept_bytes")
    rejected = workspace.read("rejected").select(
        *POSITION_KEY, "verdict", "meta_id", payload_bytes
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def summary_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2025, 3, 27, tzinfo=UTC),
) -> DataFrame:
    """Summarise the raw table, then merge in the topic as two batches split at ``split_at``.

    The last batch is delivered twice to simulate a retry. Returns the summary.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    merge_into_summary(dataset.stream_changes(), workspace, "summary", batch_no=0)
    is_before_split = col("record_time") < timestamp_literal(split_at)
    for batch_no, batch_filter in [
        (1, is_before_split),
        (2, ~is_before_split),
        (2, ~is_before_split),
    ]:
        records = dataset.topic_records().filter(batch_filter)
        events = parse_events(records, schema=project_event_schema("meta", "type"))
        merge_into_summary(events, workspace, "summary", batch_no)
    return workspace.read("summary")


def unified_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream table, then the batch table, into a unified table and return it."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    merge_into_unified(
        dataset.stream_changes(), workspace, "unified", "unidentified", "stream", "all"
    )
    merge_into_unified(
        dataset.batch_changes(), workspace, "unified", "unidentified", "batch", "all"
    )
    return flatten_meta(workspace.read("unified"))


def raw_table_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Archive old events from a copy of the raw table; return the retained and archived rows."""
    workspace = Workspace(spark)
    export_folder = f"{workspace.folder}/archive"
    workspace.table("raw").append(Dataset(spark, data_dir).stream_changes())
    archive_old_events(workspace, "raw", export_folder, cutoff)
    retained = workspace.read("raw").withColumn("stored_in", lit("table"))
    archived = parse_events(read_payloads(spark, export_folder)).withColumn(
        "stored_in", lit("archive")
    )
    return flatten_meta(retained.unionByName(archived))


def raw_table_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact retroactively hidden fields in a copy of the raw table and return all its rows."""
    workspace = Workspace(spark)
    workspace.table("raw").append(Dataset(spark, data_dir).stream_changes())
    redact_hidden_fields(workspace, "raw")
    return flatten_meta(workspace.read("raw"))


def widen_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the size fields to a copy of the raw table, ingest the topic and return text growth."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    workspace.table("raw").append(dataset.stream_changes())
    widen_table(workspace, "raw")
    run_ingest(dataset.topic(), workspace, "raw", workspace.checkpoints, UNTIL_DRAINED)
    return text_growth_daily(workspace.read("raw"))


def republish_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived events missing from the raw table to a new topic and return its records."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    topic = workspace.topic("repairs")
    workspace.link("raw", dataset.path("stream_changes"))
    republish_missing(dataset.archive_files(), workspace, "raw", topic)
    payload = decode_payload(col("value")).alias("payload")
    return parse_events(topic.read(), [payload], project_event_schema("meta")).select(
        event_id(), "payload"
    )


def catalog_upkeep_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Expire and backfill a copy of the raw table; return hourly raw and summary counts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    workspace.table("raw").append(dataset.stream_changes())
    workspace.link("batch", dataset.path("batch_changes"))
    run_rollup(workspace, "raw", "summary")
    run_upkeep(workspace, "raw", "batch", "summary", cutoff)
    raw_rows = with_event_time(workspace.read("raw")).select(
        *SUMMARY_KEY, lit(1).alias("raw_rows")
    )
    return (
        workspace.read("summary")
        .unionByName(raw_rows, allowMissingColumns=True)
        .groupBy(*SUMMARY_KEY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("edit_count", "raw_rows")
            )
        )
    )
