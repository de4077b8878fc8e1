"""Queries that run each audit against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.audits import delivery, fields, revisions, topic
from changeloom.sources.dataset import Dataset


def stream_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed and batch-loaded events by day."""
    dataset = Dataset(spark, data_dir)
    return delivery.reconcile_routes(dataset.stream_changes(), dataset.batch_changes())


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were redelivered with different content."""
    dataset = Dataset(spark, data_dir)
    return delivery.conflicting_copies(
        dataset.stream_changes(), dataset.batch_changes()
    )


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates inflate each hourly edit count."""
    return delivery.duplicate_inflation(Dataset(spark, data_dir).stream_changes())


def relay_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per feed connection that never reached the topic."""
    dataset = Dataset(spark, data_dir)
    return delivery.relay_losses(dataset.feed_captures(), dataset.topic_records())


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's ingestion backlog and the offset to resume from."""
    dataset = Dataset(spark, data_dir)
    return delivery.ingest_backlog(dataset.topic_records(), dataset.stream_changes())


def volume_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in the raw table with volume low enough to need a backfill."""
    return delivery.volume_dips(Dataset(spark, data_dir).stream_changes())


def change_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing change ids to refetch for each wiki."""
    return delivery.change_id_gaps(Dataset(spark, data_dir).stream_changes())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between topic records that exceed the feed timeout."""
    return topic.feed_outages(Dataset(spark, data_dir).topic_records())


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, offset gaps, null values and out-of-order timestamps per partition."""
    return topic.partition_health(Dataset(spark, data_dir).topic_records())


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late data each watermark delay would drop."""
    return topic.lateness_costs(Dataset(spark, data_dir).topic_records())


def rollup_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of hourly edit counts at several delays after the hour ends."""
    return topic.rollup_completeness(Dataset(spark, data_dir).topic_records())


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that deduplication would miss for each state retention period."""
    return topic.redelivery_delays(Dataset(spark, data_dir).topic_records())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types observed in the feed's payloads."""
    return fields.payload_schema_drift(Dataset(spark, data_dir).topic_records())


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and skew of each field in the raw table."""
    return fields.field_profile(Dataset(spark, data_dir).stream_changes())


def field_agreement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per domain with inconsistent time or host fields."""
    return fields.field_agreement(Dataset(spark, data_dir).stream_changes())


def revision_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that a later edit references but no source delivered."""
    dataset = Dataset(spark, data_dir)
    sources = dataset.topic_records(), dataset.feed_captures(), dataset.archive_files()
    return revisions.revision_chain_breaks(*sources)
