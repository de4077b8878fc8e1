"""Job tests covering reruns, crashes and late data. Malformed payloads are synthetic."""

import json
import logging
import os
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import count_distinct

from changeloom.jobs import chain, rollup
from changeloom.jobs.backfill import (
    follow_files,
    load_new_files,
    republish_missing,
    run_backfill,
)
from changeloom.jobs.chain import run_feed_to_summary
from changeloom.jobs.ingest import (
    record_census,
    run_ingest,
    run_ingest_with_quarantine,
    run_tail,
    running_ingest,
)
from changeloom.jobs.maintenance import widen_table
from changeloom.jobs.relay import run_relay
from changeloom.jobs.rollup import merge_into_summary, run_rollup
from changeloom.jobs.unify import merge_into_unified
from changeloom.schema import ARCHIVE_SCHEMA, EVENT_SCHEMA
from changeloom.sources.database import Database
from changeloom.sources.dataset import Dataset
from changeloom.sources.file_tables import FileTable
from changeloom.sources.files import stream_captures
from changeloom.sources.topics import FolderTopic
from changeloom.streaming.runner import (
    UNTIL_DRAINED,
    TriggerPolicy,
    process_available,
    log_batch_progress,
)
from tests.support import (
    Crash,
    assert_same_rows,
    crash,
    event,
    make_events_df,
    make_failing_df,
    delete_last_commit,
    publish,
    collect_rows,
)

TEN = datetime(2025, 3, 3, 10)
ELEVEN = datetime(2025, 3, 3, 11)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def archive(spark, *contents):
    rows = [
        (file_no, f"{file_no}.jsonl", None, text)
        for file_no, text in enumerate(contents)
    ]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA).coalesce(1)


def test_ingest_and_rollup_handle_late_duplicate_and_malformed_records(
    topic, open_database, checkpoints
):
    def run_pipeline(*payloads):
        if payloads:
            publish(topic, *payloads)
        run_ingest(topic, open_database(), "raw", checkpoints, UNTIL_DRAINED)
        database = open_database()
        run_rollup(database, "raw", "summary")
        assert database.read("raw").schema == EVENT_SCHEMA
        counts = {
            hour: count for hour, _, count in collect_rows(database.read("summary"))
        }
        return database.read("raw").count(), counts

    late_event = event("2025-03-03T10:45:00Z")
    assert run_pipeline(event(), event(type="log"), event("2025-03-03T11:05:00Z")) == (
        3,
        {TEN: 1, ELEVEN: 1},
    )
    assert run_pipeline() == (3, {TEN: 1, ELEVEN: 1})
    assert run_pipeline(late_event) == (4, {TEN: 2, ELEVEN: 1})
    delete_last_commit(checkpoints)
    assert run_pipeline(late_event) == (5, {TEN: 3, ELEVEN: 1})
    assert run_pipeline("nope") == (6, {TEN: 3, ELEVEN: 1})


def test_core_jobs_support_orc_tables(spark, topic, tmp_path, checkpoints):
    database = Database(spark, "managed", str(tmp_path / "managed"), table_format="orc")
    for expected in (1, 2):
        publish(topic, event())
        run_ingest(topic, database, "raw", checkpoints, UNTIL_DRAINED)
        run_rollup(database, "raw", "summary")
        assert collect_rows(database.read("summary")) == [(TEN, "a.example", expected)]
    (tmp_path / "one.json").write_text(json.dumps(event()))
    run_backfill(str(tmp_path / "one.json"), database, "batch")
    assert database.read("batch").count() == 1

    widen_table(database, "batch")
    (tmp_path / "two.json").write_text(json.dumps(event(minor=True)))
    run_backfill(str(tmp_path / "two.json"), database, "batch")
    assert_same_rows(database.read("batch").select("minor"), [(None,), (True,)])


def test_each_target_table_tracks_its_own_offsets(topic, database, checkpoints):
    publish(topic, event())
    for table in ("one", "two"):
        run_ingest(topic, database, table, checkpoints, UNTIL_DRAINED)
        assert database.read(table).count() == 1


def test_new_checkpoint_is_not_treated_as_replay(topic, database, tmp_path):
    publish(topic, event())
    for checkpoint_dir in ("one", "two"):
        run_ingest(
            topic, database, "raw", str(tmp_path / checkpoint_dir), UNTIL_DRAINED
        )
    assert database.read("raw").count() == 2


def test_reader_options_pass_through(spark, topic, database, checkpoints):
    for _ in range(3):
        publish(topic, event(meta_id="same"))
    rate_limited_topic = FolderTopic(
        spark, topic.source, topic.name, {"maxFilesPerTrigger": 1}
    )
    run_ingest(rate_limited_topic, database, "raw", checkpoints, UNTIL_DRAINED)
    assert database.table("raw").load_count() == 3
    for _ in range(2):
        record_census(database, "raw", "census", run_no=1)
    assert collect_rows(database.read("census")) == [(1, "edit", 3, 1)]


@pytest.mark.parametrize(
    "missing", ["topic", "database", "target_table", "checkpoint_base"]
)
def test_ingest_fails_fast_on_missing_argument(topic, database, checkpoints, missing):
    kwargs = {
        "topic": topic,
        "database": database,
        "target_table": "raw",
        "checkpoint_base": checkpoints,
    }
    with pytest.raises(ValueError, match=missing):
        run_ingest(**kwargs | {missing: ""})
    assert not database.table("raw").exists()


def test_rollup_errors_are_logged_and_raised(database, caplog):
    with caplog.at_level(logging.ERROR), pytest.raises(AnalysisException):
        run_rollup(database, "absent", "summary")
    assert "run_rollup failed" in caplog.text
    with pytest.raises(ValueError, match="would replace"):
        run_rollup(database, "raw", "RAW")


def test_failed_rollup_or_merge_leaves_summary_unchanged(spark, database, monkeypatch):
    events_df = make_events_df(spark, [event()])
    database.table("raw").append(events_df)
    run_rollup(database, "raw", "summary")
    count_edits = rollup.hourly_edit_counts
    with monkeypatch.context() as patch:
        patch.setattr(
            rollup, "hourly_edit_counts", lambda df: make_failing_df(count_edits(df))
        )
        with pytest.raises(Exception, match="made-up failure"):
            run_rollup(database, "raw", "summary")
        with pytest.raises(Exception, match="made-up failure"):
            merge_into_summary(events_df, database, "summary", batch_no=1)
    assert collect_rows(database.read("summary")) == [(TEN, "a.example", 1)]
    merge_into_summary(events_df, database, "summary", batch_no=1)
    assert collect_rows(database.read("summary")) == [(TEN, "a.example", 2, 1)]


def test_summary_batches_merge_exactly_once_in_any_order(spark, open_database):
    for batch_no in (2, 0, 2, 1, 0):
        events_df = make_events_df(
            spark, [event(dt=None, domain=None)] * (batch_no + 1)
        )
        merge_into_summary(events_df, open_database(), "summary", batch_no)
    assert collect_rows(open_database().read("summary")) == [(None, None, 6, 2)]


def test_relay_delivers_exactly_once_after_crash(spark, feed, topic, checkpoints):
    (feed / "1.sse").write_bytes(b"data: a\n\nevent: ping\ndata: x\n\ndata: a\n\ndata:")
    run_relay(
        stream_captures(spark, str(feed)), topic, checkpoints, cadence=UNTIL_DRAINED
    )
    delete_last_commit(checkpoints)
    (feed / "2.sse").write_bytes("data: é\r\ndata: b\r\n\r\n".encode())
    run_relay(
        stream_captures(spark, str(feed)), topic, checkpoints, cadence=UNTIL_DRAINED
    )
    assert_same_rows(
        topic.read().select("value"), [(b"a",), (b"a",), (b"",), ("é\nb".encode(),)]
    )


def test_feed_to_summary_is_noop_without_new_captures(
    spark, feed, topic, open_database, checkpoints
):
    def run():
        database = open_database()
        captures = stream_captures(spark, str(feed))
        run_feed_to_summary(captures, topic, database, "raw", "summary", checkpoints)
        return (
            topic.read().count(),
            database.read("raw").count(),
            collect_rows(database.read("summary")),
        )

    (feed / "1.sse").write_text(f"data: {json.dumps(event())}\n\ndata: nope\n\n")
    assert run() == run() == (2, 2, [(TEN, "a.example", 1)])


@pytest.mark.parametrize("backlog", [0, 2])
def test_tail_skips_only_initial_backlog(topic, open_database, checkpoints, backlog):
    def run():
        database = open_database()
        run_tail(topic, database, "seen", checkpoints, UNTIL_DRAINED)
        return sorted(row.meta_id for row in database.read("seen").collect())

    for _ in range(backlog):
        publish(topic, event(meta_id="old"))
    assert run() == []
    publish(topic, event(meta_id="a"))
    assert run() == ["a"]
    publish(topic, event(meta_id="b"))
    assert run() == ["a", "b"]


def test_starting_offset_is_ignored_when_checkpoint_exists(
    topic, database, checkpoints
):
    publish(topic, event())
    run_ingest(topic, database, "raw", checkpoints, UNTIL_DRAINED, start="earliest")
    publish(topic, event())
    run_ingest(topic, database, "raw", checkpoints, UNTIL_DRAINED, start="latest")
    assert database.read("raw").count() == 2


def test_ingest_recovers_from_failed_quarantine_write(
    topic, open_database, checkpoints, monkeypatch
):
    publish(topic, event(), "nope")
    database = open_database()
    monkeypatch.setattr(database.table("rejected"), "append", crash)
    with pytest.raises(StreamingQueryException):
        run_ingest_with_quarantine(
            topic, database, "valid", "rejected", checkpoints, UNTIL_DRAINED
        )
    database = open_database()
    run_ingest_with_quarantine(
        topic, database, "valid", "rejected", checkpoints, UNTIL_DRAINED
    )
    assert collect_rows(database.read("valid").select("record_offset", "user")) == [
        (0, "Ann")
    ]
    assert collect_rows(database.read("rejected")) == [
        (0, 1, b"nope", "no_fields", None)
    ]


def test_backfill_and_ingest_parse_identically(topic, database, checkpoints, tmp_path):
    payloads = [json.dumps(event()), "", "[{}]", '{"id":"7","user":12}', '{"id":']
    publish(topic, *payloads)
    run_ingest(topic, database, "raw", checkpoints, UNTIL_DRAINED)
    (tmp_path / "files.jsonl").write_text("\n".join(payloads))
    run_backfill(str(tmp_path / "files.jsonl"), database, "batch")
    assert database.read("batch").schema == EVENT_SCHEMA
    assert_same_rows(database.read("batch"), database.read("raw"))


@pytest.mark.parametrize("dying_table", ["batch", "ledger"])
def test_failed_file_load_is_completed_by_next_run(
    spark, open_database, monkeypatch, dying_table
):
    line = json.dumps(event()) + "\n"
    database = open_database()
    for write_method in ("append", "replace"):
        monkeypatch.setattr(database.table(dying_table), write_method, crash)
    with pytest.raises(Crash):
        load_new_files(archive(spark, line + "\n", ""), database, "batch", "ledger", 1)
    for run_no in (2, 2, 3):
        database = open_database()
        load_new_files(
            archive(spark, line + "\n", "", line), database, "batch", "ledger", run_no
        )
    expected_run_no = 1 if dying_table == "batch" else 2
    assert_same_rows(
        database.read("ledger").drop("path"),
        [(0, expected_run_no, 2, 1, 1), (1, expected_run_no, 0, 0, 0), (2, 2, 1, 0, 1)],
    )
    assert database.read("batch").count() == 3


def test_republished_events_repair_raw_table(spark, topic, database, checkpoints):
    stored = event(meta_id="stored")
    missing = event(meta_id="lost")
    database.table("raw").append(make_events_df(spark, [stored, {}]))
    archive_df = archive(
        spark, "\n".join(map(json.dumps, [stored, missing, missing, event()]))
    )
    for _ in range(2):
        republish_missing(archive_df, database, "raw", topic)
        run_ingest(topic, database, "raw", checkpoints, UNTIL_DRAINED)
    assert_same_rows(
        database.read("raw").select("meta.id"), [("stored",), (None,), ("lost",)]
    )


def test_merge_into_unified_is_idempotent(spark, awkward_dir, open_database):
    batch_df = Dataset(spark, awkward_dir).batch_changes()
    for _ in range(2):
        database = open_database()
        merge_into_unified(batch_df, database, "unified", "side", "batch", "monday")
    assert (
        database.read("unified").count()
        == batch_df.agg(count_distinct("meta.id")).first()[0]
    )
    assert_same_rows(
        database.read("side").drop("origin"), batch_df.filter("meta.id IS NULL")
    )


def test_stream_logs_batch_progress(topic, database, checkpoints, caplog):
    publish(topic, event(), event(), None)
    with caplog.at_level(logging.INFO, "changeloom"):
        run_ingest(topic, database, "raw", checkpoints, UNTIL_DRAINED)
    assert "batch 0 read 3 rows" in caplog.text and "overran" not in caplog.text


@pytest.mark.parametrize(("seconds", "warned"), [(60, False), (61, True)])
def test_stream_warns_when_batch_exceeds_trigger_interval(caplog, seconds, warned):
    progress = SimpleNamespace(batchId=7, numInputRows=1, stateOperators=[])
    progress.batchDuration = 1000 * seconds
    log_batch_progress(progress, TriggerPolicy(60))
    assert ("batch 7 overran its 60 s interval" in caplog.text) == warned


def write_backdated_file(path, text, days_old=0):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text)
    mtime = path.stat().st_mtime - 86400 * days_old
    os.utime(path, (mtime, mtime))


def test_relay_processes_capture_with_old_mtime(spark, feed, topic, checkpoints):
    for name, days_old in [("new", 0), ("old", 30)]:
        write_backdated_file(feed / f"{name}.sse", f"data: {name}\n\n", days_old)
        run_relay(
            stream_captures(spark, str(feed)), topic, checkpoints, cadence=UNTIL_DRAINED
        )
    assert_same_rows(topic.read().select("value"), [(b"new",), (b"old",)])


@pytest.mark.parametrize("batch_bytes", [1, 1 << 20])
def test_file_stream_loads_files_once_even_if_late(
    feed, open_database, checkpoints, batch_bytes
):
    def load_and_get_ids():
        database = open_database()
        follow_files(
            str(feed), database, "batch", checkpoints, UNTIL_DRAINED, batch_bytes
        )
        return database.read("batch").select("id")

    write_backdated_file(feed / "a.jsonl", '{"id": 1}\n\n')
    write_backdated_file(feed / "b.json", '{\n"id": 2\n}')
    assert_same_rows(load_and_get_ids(), [(1,), (None,), (2,)])
    delete_last_commit(checkpoints)
    write_backdated_file(feed / "older" / "a.jsonl", '{"id": 1}', days_old=30)
    write_backdated_file(feed / "empty.json", "")
    assert_same_rows(load_and_get_ids(), [(1,), (None,), (2,), (1,)])


def count_launched_tasks(spark):
    probe_rdd = spark.sparkContext.parallelize([0], 1)
    return probe_rdd.map(lambda _: TaskContext.get().taskAttemptId()).first()


def test_file_stream_packs_small_files_into_few_tasks(
    spark, feed, database, checkpoints
):
    for i in range(600):
        write_backdated_file(
            feed / f"{i}.{'json' if i % 2 else 'jsonl'}", json.dumps({"id": i})
        )
    tasks_before = count_launched_tasks(spark)
    conf_before = spark.conf.getAll
    follow_files(str(feed), database, "batch", checkpoints, UNTIL_DRAINED)
    assert count_launched_tasks(spark) - tasks_before < 200
    assert len(database.read("batch").inputFiles()) <= 10
    assert spark.conf.getAll == conf_before
    assert_same_rows(database.read("batch").select("id"), [(i,) for i in range(600)])


def test_file_stream_respects_session_open_cost(spark, feed, database, checkpoints):
    for i in range(20):
        write_backdated_file(feed / f"{i}.jsonl", json.dumps({"id": i}))
    open_cost_key = "spark.sql.files.openCostInBytes"
    spark.conf.set(open_cost_key, "1g")
    try:
        follow_files(str(feed), database, "batch", checkpoints, UNTIL_DRAINED)
        assert spark.conf.get(open_cost_key) == "1g"
    finally:
        spark.conf.unset(open_cost_key)
    assert len(database.read("batch").inputFiles()) == 20


def test_ingest_query_stays_active_across_triggers_and_rollups(
    topic, database, checkpoints
):
    with running_ingest(
        topic, database, "raw", checkpoints, interval_seconds=0.1
    ) as query:
        process_available(query)
        for expected in (1, 2, 3):
            publish(topic, event())
            process_available(query)
            run_rollup(database, "raw", "summary")
            assert collect_rows(database.read("summary")) == [
                (TEN, "a.example", expected)
            ]
        assert query.isActive and database.table("raw").load_count() == 3
    assert not query.isActive


def test_ingest_failure_terminates_continuous_job(
    topic, database, checkpoints, monkeypatch, caplog
):
    publish(topic, event())
    monkeypatch.setattr(FileTable, "append", crash)
    with pytest.raises(StreamingQueryException, match="Crash"):
        chain.run_continuously(topic, database, "raw", "summary", checkpoints, 0.1)
    assert "the ingest into" in caplog.text


def test_scheduled_rollups_run_until_stream_is_stopped(
    spark, topic, database, checkpoints, monkeypatch
):
    def roll_up_then_stop(*args):
        run_rollup(*args)
        if database.read("summary").count():
            spark.streams.active[0].stop()

    publish(topic, event())
    monkeypatch.setattr(chain, "run_rollup", roll_up_then_stop)
    schedule = {"interval_seconds": 0.1, "rollup_every": timedelta(seconds=1)}
    chain.run_continuously(topic, database, "raw", "summary", checkpoints, **schedule)
    assert collect_rows(database.read("summary")) == [(TEN, "a.example", 1)]
