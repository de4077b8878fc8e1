"""Test folder-backed topics and the options passed to Spark's Kafka connector."""

from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from changeloom.schema import RECORD_SCHEMA
from changeloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    open_topic,
    build_producer_options,
)
from changeloom.streaming.runner import EVERY_MINUTE, UNTIL_DRAINED
from tests.support import publish

SECURITY_OPTIONS = {"kafka.security.protocol": "SASL_SSL"}
CONNECTION_OPTIONS = SECURITY_OPTIONS | {
    "kafka.bootstrap.servers": "one.example:9092,two.example:9092"
}


@pytest.fixture
def kafka(spark):
    return open_topic(
        spark, "kafka://one.example:9092,two.example:9092", "changes", SECURITY_OPTIONS
    )


def test_producer_defaults():
    assert build_producer_options() == {
        "kafka.acks": "all",
        "kafka.linger.ms": "5",
        "kafka.batch.size": "65536",
    }


def test_producer_overrides_accept_dotted_and_snake_case_keys():
    options = build_producer_options(
        {"linger_ms": 9, "batch.size": 1, "enable_idempotence": True}
    )
    assert options == {
        "kafka.acks": "all",
        "kafka.linger.ms": "9",
        "kafka.batch.size": "1",
        "kafka.enable.idempotence": "true",
    }


def test_trigger_options():
    assert EVERY_MINUTE.trigger() == {"processingTime": "60 seconds"}
    assert UNTIL_DRAINED.trigger() == {"availableNow": True}


def test_open_topic_selects_type_by_source_and_validates_arguments(
    spark, kafka, tmp_path
):
    assert isinstance(kafka, KafkaTopic)
    assert isinstance(open_topic(spark, str(tmp_path), "changes"), FolderTopic)
    for source, name in [
        ("", "changes"),
        (None, "changes"),
        ("kafka://", "x"),
        ("folder", ""),
    ]:
        with pytest.raises(ValueError):
            open_topic(spark, source, name)


def test_kafka_batch_and_stream_reads_return_record_schema(spark, kafka, monkeypatch):
    connector_schema = (
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int"
    )
    mock_load = MagicMock(return_value=spark.createDataFrame([], connector_schema))
    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    monkeypatch.setattr(type(spark.readStream), "load", mock_load)
    readers = {"earliest": kafka.read, "latest": lambda: kafka.subscribe("", "latest")}
    for starting_offsets, read_records in readers.items():
        assert read_records().schema == RECORD_SCHEMA
        mock_load.assert_called_with(
            format="kafka",
            subscribe="changes",
            startingOffsets=starting_offsets,
            **CONNECTION_OPTIONS
        )


def test_kafka_publish_passes_producer_and_connection_options(
    spark, kafka, monkeypatch
):
    mock_options = MagicMock()
    monkeypatch.setattr(DataFrameWriter, "options", mock_options)
    kafka.publish(spark.sql("SELECT 1 AS key, X'00' AS value"), {"linger_ms": 9})
    expected = build_producer_options({"linger.ms": 9}) | CONNECTION_OPTIONS
    mock_options.assert_called_once_with(topic="changes", **expected)
    mock_options.return_value.save.assert_called_once_with()


def test_folder_topic_records_are_ordered_and_have_null_keys(topic):
    publish(topic, "a", "b")
    publish(topic, "a", "", None)
    records = topic.read().orderBy("partition_id", "record_offset").collect()
    assert [record.value for record in records] == [b"a", b"b", b"a", b"", None]
    assert len({record.record_offset for record in records}) == 5
    assert {(record.topic, record.record_key) for record in records} == {
        ("changes", None)
    }
