"""Test the incremental rollup of changed days on a table compacted by multiple tasks."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    day,
    input_file_name,
    regexp_extract,
    repeat,
)

from changeloom.jobs.ingest import run_ingest
from changeloom.jobs.maintenance import compact_by_day
from changeloom.jobs.rollup import roll_up_changed_days
from changeloom.streaming.runner import UNTIL_DRAINED
from tests.support import assert_same_rows, event, make_events_df, publish


def test_changed_days_are_recomputed_after_compaction_with_small_tasks(
    spark, database, topic, checkpoints
):
    days = range(1, 21)
    database.table("raw").append(
        make_events_df(spark, [event(f"2025-03-{n:02}") for n in days] * 10)
    )
    compact_by_day(database, "raw")
    task_ids = database.read("raw").select(
        regexp_extract(input_file_name(), r"part-\d+", 0)
    )
    assert (
        task_ids.toDF("task").groupBy("task").count().agg(F.max("count")).first()[0]
        == 10
    )

    roll_up_changed_days(database, "raw", "summary")
    publish(topic, event("2025-03-07"))
    run_ingest(topic, database, "raw", checkpoints, UNTIL_DRAINED)
    roll_up_changed_days(database, "raw", "summary")
    expected = [(datetime(2025, 3, n), 10 + (n == 7)) for n in days]
    assert_same_rows(
        database.read("summary").select("event_hour", "edit_count"), expected
    )


def test_large_but_highly_compressed_day_is_split_across_tasks(spark, database):
    # Synthetic data: 300 MB of edit summaries that compress to almost nothing.
    events = spark.range(3000).crossJoin(
        broadcast(make_events_df(spark, [event("2025-03-07")]))
    )
    events = events.toDF("copy", *events.columns[1:]).drop("copy")
    database.table("raw").append(events.withColumn("comment", repeat("type", 25_000)))
    compact_by_day(database, "raw")
    task_ids = database.read("raw").select(
        regexp_extract(input_file_name(), r"part-\d+", 0)
    )
    rows_per_task = [
        row["count"] for row in task_ids.toDF("task").groupBy("task").count().collect()
    ]
    assert len(rows_per_task) == 2 and max(rows_per_task) < 2000

    roll_up_changed_days(database, "raw", "summary")
    summary = database.read("summary").select("event_hour", "edit_count")
    assert_same_rows(summary, [(datetime(2025, 3, 7), 3000)])


def test_compaction_splits_only_the_day_with_wide_rows(spark, database):
    wide_events = [event("2025-03-07", comment="x" * 10_000)] * 100
    events = make_events_df(
        spark, wide_events + [event("2025-03-08"), event(None)] * 100
    )
    database.table("raw").append(events)
    compact_by_day(database, "raw", task_bytes=300_000)
    files = database.read("raw").select(
        day("event_day").alias("day"), input_file_name()
    )
    assert_same_rows(
        files.distinct().groupBy("day").count(), [(7, 4), (8, 1), (None, 1)]
    )
    assert_same_rows(database.read("raw").drop("event_day"), events)
