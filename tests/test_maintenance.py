"""Tests for compaction, retention, schema evolution and redaction of the raw table."""

import itertools
import json
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, unix_seconds

from changeloom.jobs import rollup
from changeloom.jobs.backfill import run_backfill
from changeloom.jobs.ingest import run_ingest
from changeloom.jobs.maintenance import (
    archive_old_events,
    compact_by_day,
    redact_hidden_fields,
    widen_table,
)
from changeloom.jobs.upkeep import run_upkeep
from changeloom.operators.rollup import hourly_edit_counts
from changeloom.sources.database import Database
from changeloom.sources.dataset import Dataset
from changeloom.sources.file_tables import FileTable
from changeloom.sources.tables import CatalogTable
from changeloom.streaming.runner import UNTIL_DRAINED
from tests.support import (
    Crash,
    assert_same_rows,
    crash,
    dying_at_statement,
    event,
    make_events_df,
    get_executed_plan,
    delete_last_commit,
    publish,
    collect_rows,
    sql_rows,
)

CUTOFF = datetime(2025, 3, 10)


@pytest.fixture
def changes(spark, awkward_dir):
    return Dataset(spark, awkward_dir).stream_changes()


def count_files_per_day(df):
    return Counter(Path(path).parent.name for path in df.inputFiles())


def prunes_day_partitions(df):
    return (
        "event_day"
        in get_executed_plan(df).split("PartitionFilters")[1].split("PushedFilters")[0]
    )


def test_compaction_preserves_rows_and_writes_one_file_per_day(
    database, changes, awkward_dir
):
    database.table("raw").append(changes.repartition(12))
    compact_by_day(database, "raw")
    compacted_df = database.read("raw")
    assert_same_rows(compacted_df.drop("event_day"), changes)
    days = sql_rows(
        "-- uses: raw_events\nSELECT meta_dt, event_day FROM raw_events", awkward_dir
    )
    assert_same_rows(compacted_df.select("meta.dt", "event_day"), days)
    assert set(count_files_per_day(compacted_df).values()) == {1}
    single_day_df = compacted_df.filter(col("event_day") == date(2025, 3, 3))
    assert prunes_day_partitions(single_day_df)


def test_each_compaction_task_writes_at_most_one_day(spark, database):
    events = [event(f"2025-03-{day:02}") for day in range(1, 21)] + [event(None)]
    database.table("raw").append(make_events_df(spark, events * 10))
    compact_by_day(database, "raw")
    files_per_task = Counter(
        Path(path).name.split("-")[1] for path in database.read("raw").inputFiles()
    )
    assert list(files_per_task.values()) == [1] * len(events)


def test_partition_of_identical_rows_is_split_by_target_file_size(spark, database):
    raw_table = database.table("raw")
    raw_table.append(make_events_df(spark, [event()] * 900))
    compact_by_day(database, "raw", file_bytes=raw_table.size_bytes() // 3)
    rows_per_file = raw_table.stored().groupBy("_metadata.file_path").count().collect()
    assert (
        3 <= len(rows_per_file) <= 6
        and max(row["count"] for row in rows_per_file) <= 300
    )


def test_failed_compaction_leaves_table_unchanged(database, changes, monkeypatch):
    database.table("raw").append(changes)
    monkeypatch.setattr(FileTable, "_commit", crash)
    with pytest.raises(Crash):
        compact_by_day(database, "raw")
    assert_same_rows(database.read("raw"), changes)


def test_ingest_resumes_after_compaction_and_schema_evolution(
    topic, open_database, checkpoints
):
    publish(topic, event(minor=True))
    run_ingest(topic, open_database(), "raw", checkpoints, UNTIL_DRAINED)
    delete_last_commit(checkpoints)
    compact_by_day(open_database(), "raw")
    files_before = open_database().read("raw").inputFiles()
    for _ in range(2):
        widen_table(open_database(), "raw")
    assert open_database().read("raw").inputFiles() == files_before

    publish(topic, event("2025-03-04", minor=True, length={"old": 1, "new": 5}), "{}")
    database = open_database()
    run_ingest(topic, database, "raw", checkpoints, UNTIL_DRAINED)
    assert_same_rows(
        database.read("raw").select("event_day", "minor", "length.new"),
        [
            (date(2025, 3, 3), None, None),
            (date(2025, 3, 4), True, 5),
            (None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "dying_step", [None, (FileTable, "_commit"), (DataFrameWriter, "text")], ids=str
)
def test_backfill_from_archive_restores_table(
    open_database, changes, tmp_path, monkeypatch, dying_step, spark
):
    export_path = str(tmp_path / "export")
    late_df = make_events_df(spark, [event()] * 2)
    open_database().table("raw").append(changes.union(late_df))
    if dying_step:
        database = open_database()
        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(*dying_step, crash)
            archive_old_events(database, "raw", export_path, CUTOFF)
        assert database.read("raw").count() == changes.count() + 2
    open_database().table("raw").append(late_df)
    for _ in range(2):
        archive_old_events(open_database(), "raw", export_path, CUTOFF)

    assert (tmp_path / "export" / "event_day=2025-03-09").is_dir()
    assert not (tmp_path / "export" / "event_day=2025-03-10").exists()
    database = open_database()
    assert 0 < database.read("raw").count() < changes.count()
    run_backfill(export_path, database, "raw")
    assert_same_rows(database.read("raw"), changes.union(late_df).union(late_df))


def test_retention_preserves_day_partitioning(spark, database, tmp_path):
    database.table("raw").append(
        make_events_df(spark, [event(), event("2025-03-10"), {}])
    )
    compact_by_day(database, "raw")
    archive_old_events(database, "raw", str(tmp_path / "export"), CUTOFF)
    assert_same_rows(
        database.read("raw").select("event_day"), [(date(2025, 3, 10),), (None,)]
    )
    assert len(count_files_per_day(database.read("raw"))) == 2


def test_rollup_recomputes_only_changed_days(
    spark, open_database, tmp_path, monkeypatch
):
    input_dfs = []

    def spy_hourly_edit_counts(events_df):
        input_dfs.append(events_df)
        return hourly_edit_counts(events_df)

    def run_and_get_recomputed_days():
        database = open_database()
        rollup.roll_up_changed_days(database, "raw", "summary")
        assert_same_rows(
            database.read("summary"), hourly_edit_counts(database.read("raw"))
        )
        return {row.event_day for row in input_dfs[-1].collect()}

    def backfill_events(file_name, *events):
        (tmp_path / file_name).write_text("\n".join(map(json.dumps, events)))
        run_backfill(str(tmp_path / file_name), open_database(), "raw")

    monkeypatch.setattr(rollup, "hourly_edit_counts", spy_hourly_edit_counts)
    early_event = event()
    later_event = event("2025-03-12")
    null_ts_event = event(dt=None)
    backfill_events("first", early_event, later_event, null_ts_event)
    with pytest.raises(ValueError, match="compact it first"):
        run_and_get_recomputed_days()
    compact_by_day(open_database(), "raw")
    assert run_and_get_recomputed_days() == {date(2025, 3, 3), date(2025, 3, 12), None}
    assert run_and_get_recomputed_days() == set()

    backfill_events("late", early_event, null_ts_event)
    assert run_and_get_recomputed_days() == {date(2025, 3, 3), None}
    assert prunes_day_partitions(input_dfs[-1])

    archive_old_events(open_database(), "raw", str(tmp_path / "export"), CUTOFF)
    backfill_events("as-many-as-were-archived", *[event(domain="b.example")] * 2)
    assert date(2025, 3, 3) in run_and_get_recomputed_days()


@pytest.mark.parametrize("by_day", [False, True])
def test_redaction_nulls_only_fields_hidden_in_a_duplicate(spark, database, by_day):
    before_and_after = [
        (("1", "Ann", "rude"), ("1", "Ann", None)),
        (("1", "Ann", "(hidden)"), ("1", "Ann", "(hidden)")),
        (("2", "Bo", "fine"), ("2", None, "fine")),
        (("2", None, "fine"), ("2", None, "fine")),
        (("3", "Cy", ""), ("3", "Cy", "")),
        (("3", "Cy", "reworded"), ("3", "Cy", "reworded")),
        ((None, "Di", "kept"), (None, "Di", "kept")),
        ((None, None, None), (None, None, None)),
    ]
    before, after = zip(*before_and_after)
    events = [
        event(meta_id=key, user=user, comment=comment) for key, user, comment in before
    ]
    database.table("raw").append(make_events_df(spark, events))
    if by_day:
        compact_by_day(database, "raw")
    columns = database.read("raw").columns
    redact_hidden_fields(database, "raw")
    assert database.read("raw").columns == columns
    assert_same_rows(
        database.read("raw").select("meta.id", "user", "comment"), list(after)
    )

    generation = database.file_table("raw").generation()
    redact_hidden_fields(database, "raw")
    assert database.file_table("raw").generation() == generation


def make_catalog_table(spark, database, events):
    """Stub a transactional table with JSON. Spark can resolve a MERGE on it but not execute it."""
    make_events_df(spark, events).write.saveAsTable(
        f"{database.name}.raw", "json", "overwrite"
    )
    return Database(spark, database.name, table_format="json")


def test_redaction_uses_single_merge_in_transactional_catalog(spark, database):
    rows = [
        ("1", "Ann", "rude"),
        ("1", "Ann", "(hidden)"),
        ("2", "Bo", "fine"),
        (None, None, ""),
    ]
    events = [
        event(meta_id=key, user=user, comment=comment) for key, user, comment in rows
    ]
    catalog = make_catalog_table(spark, database, events)
    with pytest.raises(
        Exception, match="not support.*MERGE INTO|MERGE INTO.*not support"
    ):
        redact_hidden_fields(catalog, "raw")

    raw_df = catalog.read("raw")
    with mock.patch.object(type(raw_df), "mergeInto", autospec=True) as merge_into:
        when_matched = merge_into.return_value.whenMatched
        updated_rows = []

        def simulate_merge_with_join():
            source_df, _, merge_condition = merge_into.call_args.args
            df = raw_df.join(source_df, merge_condition).filter(
                *when_matched.call_args.args
            )
            df = df.withColumns(*when_matched.return_value.update.call_args.args)
            updated_rows.extend(collect_rows(df.select("meta.id", "user", "comment")))

        when_matched.return_value.update.return_value.merge = simulate_merge_with_join
        redact_hidden_fields(catalog, "raw")
    assert updated_rows == [("1", "Ann", None)]


def test_retention_in_transactional_catalog_exports_each_row_once(
    spark, database, tmp_path
):
    old = event("2025-03-01T10:00:00Z", meta_id="old")
    new = event(meta_id="new")
    catalog = make_catalog_table(
        spark, database, [old, old, new, event(None, meta_id="untimed")]
    )
    args = catalog, "raw", str(tmp_path / "export"), datetime(2025, 3, 2)
    with mock.patch.object(
        CatalogTable, "delete", side_effect=[Crash, None, None]
    ) as delete:
        with pytest.raises(Crash):
            archive_old_events(*args)
        archive_old_events(*args)
        deleted_df = catalog.read("raw").filter(*delete.call_args.args)
        run_backfill(str(tmp_path / "export"), database, "restored")
        assert collect_rows(deleted_df.select("meta.id")) == [("old",)] * 2
        assert_same_rows(database.read("restored"), deleted_df)

        make_catalog_table(spark, database, [old, new])
        archive_old_events(*args)
    assert spark.read.text(str(tmp_path / "export")).count() == 3


def test_rollup_recomputes_days_outside_python_date_range(spark, database, tmp_path):
    database.table("raw").append(make_events_df(spark, [event()]))
    compact_by_day(database, "raw")
    rollup.roll_up_changed_days(database, "raw", "summary")
    out_of_range_events = [
        event("0001-01-01T00:00:00+02:00"),
        event("9999-12-31T23:00:00-02:00"),
    ]
    (tmp_path / "far").write_text("\n".join(map(json.dumps, out_of_range_events)))
    run_backfill(str(tmp_path / "far"), database, "raw")
    rollup.roll_up_changed_days(database, "raw", "summary")
    rollup.run_rollup(database, "raw", "recount")
    hours = [
        database.read(n).select(unix_seconds("event_hour"))
        for n in ("summary", "recount")
    ]
    assert hours[0].count() == 3
    assert_same_rows(*hours)


def test_maintenance_does_not_rewrite_unaffected_partitions(spark, database, tmp_path):
    duplicates = [
        event("2025-03-11", meta_id="1", comment=text) for text in ("rude", None)
    ]
    raw_table = database.file_table("raw")
    raw_table.append(
        make_events_df(spark, [event(), *duplicates, event("2025-03-12"), {}])
    )
    compact_by_day(database, "raw")
    files_before = set(raw_table.read().inputFiles())
    archive_old_events(database, "raw", str(tmp_path / "export"), CUTOFF)
    redact_hidden_fields(database, "raw")
    unchanged = {
        Path(path).parent.name
        for path in files_before & set(raw_table.read().inputFiles())
    }
    assert unchanged == {"event_day=2025-03-12", "event_day=__HIVE_DEFAULT_PARTITION__"}
    assert len(raw_table.superseded_folders()) == 3

    raw_table.expire(timedelta(0))
    all_files = [str(path) for path in Path(raw_table.root.path).rglob("*.parquet")]
    assert_same_rows(spark.read.parquet(*all_files).select("comment"), [(None,)] * 4)
    assert raw_table.read().count() == 4


def test_maintenance_can_be_retried_after_crash_at_any_step(spark, database):
    old = event(meta_id="old")
    new = event("2025-03-10", meta_id="new")
    missing = event("2025-03-11", meta_id="lost")
    redated = event("2025-03-11", meta_id="old")
    database.table("raw").append(make_events_df(spark, [old, new, event(dt=None)]))
    batch_events = [
        event(meta_id="expired"),
        new,
        missing,
        missing,
        redated,
        event("2025-03-11"),
    ]
    database.table("batch").append(make_events_df(spark, batch_events))
    rollup.run_rollup(database, "raw", "summary")
    with pytest.raises(ValueError, match="full UTC hour"):
        run_upkeep(database, "raw", "batch", "summary", CUTOFF + timedelta(minutes=1))
    for step in itertools.count(1):
        reopened_database = database.reopened()
        with dying_at_statement(spark, step) as outcome:
            run_upkeep(reopened_database, "raw", "batch", "summary", CUTOFF)
        assert spark.table(f"{database.name}.raw").count() in (3, 2, 5)
        if not outcome.died:
            break
    run_upkeep(database.reopened(), "raw", "batch", "summary", CUTOFF)
    expected_ids = ["new", None, "lost", "lost", "old"]
    assert_same_rows(
        database.read("raw").select("meta.id"), [(key,) for key in expected_ids]
    )
    counts = {
        hour and hour.day: count
        for hour, _, count in collect_rows(database.read("summary"))
    }
    assert counts == {3: 1, 10: 1, 11: 3, None: 1}
