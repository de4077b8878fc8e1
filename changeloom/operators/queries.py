"""Queries that apply each transformation to its source table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from changeloom.functions.events import domain, event_id, event_time
from changeloom.functions.payloads import encode_payload
from changeloom.functions.times import floor_to_hour
from changeloom.operators import frames, parse, rollup
from changeloom.plans.lineage import materialize
from changeloom.schema import EVENT_SCHEMA, POSITION_KEY
from changeloom.sources.dataset import Dataset


def feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frames with data in the captured feed, numbered per capture."""
    return frames.split_frames(
        Dataset(spark, data_dir).feed_captures(), keep=["capture_id"]
    )


def filter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message frames that the relay forwards."""
    return frames.filter_message_frames(feed_frames(spark, data_dir))


def payload_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes that the relay sends for each message as a hex string."""
    value_hex = F.hex(encode_payload(col("data"))).alias("value_hex")
    return filter_messages(spark, data_dir).select("capture_id", "frame_no", value_hex)


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record's value to text."""
    return parse.decode_payloads(
        Dataset(spark, data_dir).topic_records(), keep=POSITION_KEY
    )


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic record's value into a typed ``event`` struct."""
    events = parse.parse_events(
        Dataset(spark, data_dir).topic_records(), keep=POSITION_KEY
    )
    return events.select(*POSITION_KEY, struct(*EVENT_SCHEMA.names).alias("event"))


def struct_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each topic record into the raw table's eleven columns, leaving ``meta`` nested."""
    return parse.expand_struct(json_parse(spark, data_dir), col("event"))


def parse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic record into a flat event, keeping its position for replay and tracing."""
    events = parse.parse_events(
        Dataset(spark, data_dir).topic_records(), keep=POSITION_KEY
    )
    return parse.flatten_meta(events)


def filter_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit events in the raw table."""
    return parse.flatten_meta(
        rollup.filter_edit_events(Dataset(spark, data_dir).stream_changes())
    )


def nested_field_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw table's two nested fields that the summary key is derived from."""
    changes = Dataset(spark, data_dir).stream_changes()
    return changes.select(col("meta.dt").alias("meta_dt"), domain())


def timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's timestamp string and its parsed ``event_time``."""
    changes = Dataset(spark, data_dir).stream_changes()
    return changes.select(
        event_id(), col("meta.dt").alias("meta_dt"), event_time().alias("event_time")
    )


def hour_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's event time and its UTC hour bucket."""
    hour = floor_to_hour("event_time").alias("event_hour")
    return timestamp_parse(spark, data_dir).select("meta_id", "event_time", hour)


def derive_event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table with an added ``event_hour`` column."""
    changes = Dataset(spark, data_dir).stream_changes()
    return parse.flatten_meta(
        changes.withColumn("event_hour", floor_to_hour(event_time()))
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events of all types per hour and domain."""
    return rollup.count_per_hour(
        Dataset(spark, data_dir).stream_changes(), "event_count"
    )


def hourly_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per hour and domain."""
    return rollup.hourly_edit_counts(Dataset(spark, data_dir).stream_changes())


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edit counts per hour and domain, sorted and with row numbers."""
    return rollup.in_summary_order(materialize(hourly_edit_counts(spark, data_dir)))


def repaired_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per hour and domain, filling null keys from other event fields."""
    return rollup.repaired_hourly_counts(Dataset(spark, data_dir).stream_changes())
