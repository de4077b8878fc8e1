"""Tests that task retries, such as after executor loss, neither duplicate nor drop rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changeloom.plans.lineage import materialize_with_metric

ROW_COUNT = 60_000


@pytest.fixture
def unsteady(spark):
    """Return a range DataFrame whose tasks emit all their rows, then fail on the first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    return spark.range(ROW_COUNT, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )


def assert_each_row_once(df):
    assert df.count() == df.distinct().count() == ROW_COUNT


@pytest.mark.parametrize("load_key", [None, "load"])
def test_append_writes_each_row_once(database, unsteady, load_key):
    database.table("t").append(unsteady, load_key)
    assert_each_row_once(database.read("t"))


def test_publish_writes_each_record_once(topic, unsteady):
    topic.publish(
        unsteady.select(col("id").cast("string").cast("binary").alias("value"))
    )
    assert_each_row_once(topic.read().select("value"))
    assert_each_row_once(topic.read().select("partition_id", "record_offset"))


def test_materialize_with_metric_writes_and_counts_each_row_once(unsteady):
    materialized, count = materialize_with_metric(unsteady, F.count("*"))
    assert count == ROW_COUNT
    assert_each_row_once(materialized)
