"""Tests that live tables converge regardless of record order, batch boundaries and crashes."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from changeloom.duckdb_sql import load_sql
from changeloom.operators.parse import flatten_meta
from changeloom.schema import FLAT_FIELDS, POSITION_KEY
from changeloom.sketches.heavy import heavy_pages, run_heavy_pages
from changeloom.sources.dataset import Dataset
from changeloom.sources.file_tables import FileTable
from changeloom.streaming import counters, novelty, pages, queries
from changeloom.streaming.runner import UNTIL_DRAINED
from tests.awkward import write_rows
from tests.support import (
    assert_matches_sql,
    crash,
    event,
    make_events_df,
    delete_last_commit,
    publish,
    collect_rows,
    sql_rows,
)

WAVES = 3


@pytest.fixture
def history(spark, awkward_dir):
    return Dataset(spark, awkward_dir).stream_changes()


@pytest.fixture
def start(topic, open_database, checkpoints):
    """Run a streaming job as if in a new process, drain the topic and return the database."""

    def run(job, **kwargs):
        database = open_database()
        job(
            topic=topic,
            database=database,
            target_table="live",
            checkpoint_base=checkpoints,
            cadence=UNTIL_DRAINED,
            **kwargs,
        )
        return database

    return run


@pytest.fixture
def in_waves(start, topic, checkpoints, awkward_dir):
    """Run a job on batches of shuffled records, simulating a crash and replay between batches."""
    records = pq.read_table(f"{awkward_dir}/topic_records.parquet").to_pylist()
    random.Random(0).shuffle(records)

    def run(job, **kwargs):
        for i in range(WAVES):
            delete_last_commit(checkpoints)
            write_rows(f"{topic.path}/{i}.parquet", "topic_records", records[i::WAVES])
            database = start(job, **kwargs)
        return database

    return run


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (counters.run_hourly_summary, "stream_hourly_summary"),
        (counters.run_hot_pages, "stream_hot_pages"),
        (counters.run_editor_leaderboard, "stream_editor_leaderboard"),
        (pages.run_page_episodes, "stream_page_episodes"),
        (pages.run_new_page_edits, "stream_new_page_edits"),
    ],
)
def test_live_tables_match_reference_sql(in_waves, awkward_dir, job, name):
    assert_matches_sql(in_waves(job).read("live"), load_sql(name), awkward_dir)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (counters.run_surge_alerts, "stream_surge_alerts"),
        (novelty.run_new_editors, "stream_new_editors"),
        (pages.run_page_state, "page_state_upsert"),
    ],
)
def test_live_tables_with_history_match_reference_sql(
    in_waves, history, awkward_dir, job, name
):
    assert_matches_sql(
        in_waves(job, history=history).read("live"), load_sql(name), awkward_dir
    )


def assert_one_whole_record_per_new_event(deduplicated_df, data_dir):
    rows = collect_rows(deduplicated_df.select(*POSITION_KEY, *FLAT_FIELDS))
    records = sql_rows(load_sql("parse_changes"), data_dir)
    known_ids = {row[0] for row in sql_rows(load_sql("table_scan"), data_dir)}
    assert set(rows) <= set(records)
    assert sorted(row[2] for row in rows) == sorted(
        {row[2] for row in records} - known_ids - {None}
    )


def test_heavy_pages_stay_within_error_bounds_with_few_counters(in_waves, awkward_dir):
    num_counters = 30
    sketch_df = in_waves(run_heavy_pages, counters=num_counters).read("live")
    base_sql = "-- uses: topic_events\nSELECT domain, title FROM topic_events"
    exact_counts = Counter(
        sql_rows(f"{base_sql} WHERE type = 'edit' AND has_page", awkward_dir)
    )
    heavy_hitters = collect_rows(heavy_pages(sketch_df, min_share=0))
    estimates = {
        (domain, title): estimate for domain, title, estimate, _ in heavy_hitters
    }
    assert (
        len(exact_counts) > 3 * num_counters and sketch_df.count() <= num_counters + 1
    )
    assert {row[3] for row in heavy_hitters} == {exact_counts.total()}
    for page, count in exact_counts.items():
        assert (
            count - exact_counts.total() / (num_counters + 1)
            <= estimates.get(page, 0)
            <= count
        )


def test_small_batch_writes_one_file_and_empty_batch_writes_none(topic, start):
    publish(topic, *(event(domain=f"{i}.example") for i in range(20)))
    start(counters.run_hourly_summary)
    publish(topic, event(type="log"))
    assert len(start(counters.run_hourly_summary).read("live").inputFiles()) == 1


def test_late_edit_merges_two_episodes(topic, start):
    def run_and_get_episodes():
        return (
            start(pages.run_page_episodes).read("live").select("edit_count", "editors")
        )

    publish(topic, event("2025-03-03T10:00:00Z"), event("2025-03-03T11:00:00Z"))
    assert collect_rows(run_and_get_episodes()) == [(1, 1), (1, 1)]
    publish(topic, event("2025-03-03T10:30:00Z", user="Bo"))
    assert collect_rows(run_and_get_episodes()) == [(3, 2)]


def test_episodes_recover_from_failed_activity_write(topic, start, monkeypatch):
    original_append = FileTable.append

    def fail_on_activity_append(table, df, load_key):
        (crash if table.name.endswith("_activity") else original_append)(
            table, df, load_key
        )

    publish(topic, event("2025-03-03T10:00:00Z"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(FileTable, "append", fail_on_activity_append)
        start(pages.run_page_episodes)
    publish(topic, event("2025-03-03T09:30:00Z"))
    episodes_df = start(pages.run_page_episodes).read("live")
    assert collect_rows(episodes_df.select("edit_count", "editors")) == [(2, 1)]


def test_alert_is_emitted_in_batch_that_crosses_threshold(spark, topic, start):
    def run_and_get_alerts(history):
        database = start(
            counters.run_surge_alerts, history=make_events_df(spark, history)
        )
        return collect_rows(database.read("live").select("edit_count", "usual_count"))

    publish(topic, *[event()] * 6)
    assert run_and_get_alerts([event()] * 2) == []
    publish(topic, event())
    assert run_and_get_alerts([event()] * 50) == [(7, 2.0)]


@pytest.mark.parametrize(
    ("job", "needs", "old_files", "rows"),
    [
        (novelty.run_dedup_ingest, ["history", "side_table"], "*.parquet", 3),
        (novelty.run_new_editors, ["history"], "*.parquet", 2),
        (pages.run_page_state, ["history"], "*.parquet", 1),
        (pages.run_page_episodes, [], "day=20150/*.parquet", 2),
        (pages.run_new_page_edits, [], "day=20150/*.parquet", 3),
    ],
)
def test_batch_does_not_scan_unaffected_days(
    spark, topic, start, tmp_path, checkpoints, job, needs, old_files, rows
):
    all_kwargs = {
        "history": make_events_df(spark, [event(meta_id="0", user="Old")]),
        "side_table": "side",
    }
    kwargs = {name: all_kwargs[name] for name in needs}
    publish(
        topic,
        event(meta_id="1"),
        event("2025-03-20T10:00:00Z", meta_id="2", type="new"),
    )
    start(job, **kwargs)
    folders = [Path(checkpoints), tmp_path / "tables"]
    contents = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.rglob(old_files)
    }
    # Corrupt the old files so that any attempt to read them fails.
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    publish(
        topic, *(event("2025-03-20T10:10:00Z", meta_id=key, user="Bo") for key in "013")
    )
    database = start(job, **kwargs)
    for path, content in contents.items():
        path.write_bytes(content)
    assert contents and database.read("live").count() == rows


def test_episode_lookback_spans_multiple_days(topic, start):
    times = [f"{hour:02}:{minute:02}:00" for hour in range(24) for minute in (0, 30)]
    publish(
        topic, *(event(f"2025-03-0{day} {time}") for day in (3, 4, 5) for time in times)
    )
    start(pages.run_page_episodes)
    publish(topic, event("2025-03-06", user="Bo"))
    episodes_df = start(pages.run_page_episodes).read("live")
    assert collect_rows(episodes_df.select("edit_count", "editors")) == [
        (3 * 48 + 1, 2)
    ]


def test_state_store_uses_rocksdb_without_changing_session_conf(
    spark, topic, start, checkpoints
):
    publish(topic, event())
    start(counters.run_hot_pages)
    assert (
        "RocksDBStateStoreProvider"
        in next(Path(checkpoints).rglob("offsets/0")).read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
