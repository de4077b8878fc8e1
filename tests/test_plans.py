"""Tests that the skew-resistant helpers match plain window functions and split hot keys."""

import random
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from changeloom.plans import joins
from changeloom.plans.intervals import count_trailing_distinct
from changeloom.plans.lineage import ScratchSpace, materialize, get_checkpoint_dir
from changeloom.plans.ordered import (
    filter_by_predecessors,
    top_n_per_group,
    with_running_aggregate,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def reference_window():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture
def rows(spark):
    """Return a DataFrame with three keys, non-contiguous ids and runs of null values."""
    noise = pmod(F.hash("id"), lit(100))
    value = when(col("id") % 40 > 15, noise - 50).cast("long")
    ids = spark.range(300).filter(noise % 7 > 1)
    return ids.select("id", noise % 3, value).toDF("id", "key", "v")


@pytest.mark.parametrize("kind", ["sum", "min", "max"])
@pytest.mark.parametrize("width", [1, 12])
def test_running_aggregates_match_window(rows, kind, width):
    block = floor(col("id") / width)
    assert_same_rows(
        with_running_aggregate(
            rows, "so_far", kind, col("v"), keys=["key"], block=block, order=["id"]
        ),
        rows.select("key", "id", "v", getattr(F, kind)("v").over(reference_window())),
    )


@pytest.mark.parametrize("depth", [1, 2, 3])
@pytest.mark.parametrize("widths", [None, [1], [9], [50], [1, 9], [25, 100]], ids=str)
def test_filter_by_predecessors_matches_window_lag(rows, depth, widths):
    condition = coalesce((col("id") + col(f"previous_{depth}.id")) % 3 == 0, lit(True))
    blocks = widths and [floor(col("id") / width) for width in widths]
    offsets = range(1, depth + 1)
    lags = {
        f"previous_{offset}": lag(struct("id"), offset).over(reference_window())
        for offset in offsets
    }
    actual = filter_by_predecessors(
        rows, condition, keys=["key"], blocks=blocks, order=["id"], depth=depth
    )
    assert_same_rows(
        actual.collect(), rows.withColumns(lags).filter(condition).collect()
    )


def test_trailing_distinct_counts_include_every_increase(spark):
    rng = random.Random(3)
    events = [(rng.randrange(8), rng.randrange(-60, 60)) for _ in range(90)]
    df = spark.createDataFrame(events, "member int, second int").withColumn(
        "event_time", timestamp_seconds("second")
    )
    counts = count_trailing_distinct(df, [], ["member"], timedelta(seconds=10))
    actual = dict(collect_rows(counts.select(unix_seconds("event_time"), "present")))

    def count_distinct_at(now):
        return len({member for member, second in events if now - 10 < second <= now})

    assert actual == {second: count_distinct_at(second) for second in actual}
    assert {
        now
        for now in range(-60, 60)
        if count_distinct_at(now) > count_distinct_at(now - 1)
    } <= set(actual)


def test_tiled_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "_TILE_ROWS", 4)
    left = spark.range(40).select(
        "id", (col("id") % 2).alias("key"), lit(20).alias("size")
    )
    right = left.withColumnRenamed("id", "other")
    assert_same_rows(
        joins.tiled_join(left, right, ["key"], "size", ("id", "other")),
        left.join(right, ["key", "size"]),
    )


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark):
    skewed = spark.range(60_000, numPartitions=6).select(
        when(col("id") % 20 > 0, -1).otherwise(col("id")).alias("key"), xxhash64("id")
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        joined = joins.skew_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined)


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    with settings(spark, NO_BROADCAST_CONF):
        for limit_bytes, expected in [(100_000, True), (1000, False)]:
            right = joins.broadcast_if_small(spark.range(100), limit_bytes)
            assert (
                "BroadcastHashJoin"
                in get_executed_plan(spark.range(9).join(right, "id"))
            ) == expected


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_executed_plan(top_n_per_group(rows, ["key"], ["id"], 2))
    assert plan.index("Exchange") < plan.index("row_number(), 2, Partial")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert get_checkpoint_dir(session) == "hdfs://shared/checkpoints"


def test_checkpoint_dir_without_scheme_uses_default_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    assert get_checkpoint_dir(spark) == f"file:{tmp_path}"


def test_scratch_copies_are_deleted_on_release_or_exit(spark):
    with ScratchSpace(spark) as scratch:
        copies = [scratch.keep(spark.range(1, numPartitions=1)) for _ in range(2)]
        first, second = (
            Path(copy.inputFiles()[0].removeprefix("file:")) for copy in copies
        )
        scratch.release(copies[0], spark.range(1))
        assert not first.exists() and second.exists()
    assert not second.exists()
