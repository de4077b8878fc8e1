"""Queries that run each source and sink against a dataset directory and read back the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.functions.payloads import encode_payload
from changeloom.operators.parse import flatten_meta, decode_payloads
from changeloom.operators.rollup import hourly_edit_counts
from changeloom.schema import EVENT_SCHEMA, POSITION_KEY
from changeloom.sources.dataset import Dataset
from changeloom.sources.files import read_payloads
from changeloom.sources.parquet import stream_parquet
from changeloom.sources.workspace import Workspace
from changeloom.streaming.runner import UNTIL_DRAINED


def topic_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return all received records."""
    workspace = Workspace(spark)
    records = Dataset(spark, data_dir).topic().subscribe(workspace.checkpoints)
    workspace.stream_table("received").append_stream(
        records, workspace.checkpoints, UNTIL_DRAINED
    )
    return decode_payloads(
        workspace.read("received"), keep=["topic", *POSITION_KEY, "record_time"]
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every archived payload to a new topic and return its records."""
    topic = Workspace(spark).topic("changes")
    payloads = read_payloads(
        spark, Dataset(spark, data_dir).path("archive_files"), "bundle"
    )
    topic.publish(payloads.select(encode_payload(col("value")).alias("value")))
    return decode_payloads(topic.read())


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table by its catalog name."""
    workspace = Workspace(spark)
    workspace.link("raw", Dataset(spark, data_dir).path("stream_changes"))
    return flatten_meta(workspace.read("raw"))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream table and then the batch table to a new table and return its rows."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).table("changes")
    table.append(dataset.stream_changes())
    table.append(dataset.batch_changes())
    return flatten_meta(table.read())


def stream_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch table's files into a new table and return its rows."""
    workspace = Workspace(spark)
    events = stream_parquet(
        spark, Dataset(spark, data_dir).path("batch_changes"), EVENT_SCHEMA
    )
    workspace.stream_table("changes").append_stream(
        events, workspace.checkpoints, UNTIL_DRAINED
    )
    return flatten_meta(workspace.read("changes"))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch table's summary, overwrite it with the stream table's, and read it back."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).table("summary")
    table.replace(hourly_edit_counts(dataset.batch_changes()))
    table.replace(hourly_edit_counts(dataset.stream_changes()))
    return table.read()
