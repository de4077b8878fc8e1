"""Tests for table guarantees: atomic replacement, idempotent loads and crash recovery."""

import itertools
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from changeloom.jobs.maintenance import fold_log
from changeloom.sources.database import Database
from changeloom.sources.storage import StoragePath, NumberedEntries
from changeloom.sources.tables import CatalogTable, quoted
from tests.support import (
    Crash,
    assert_same_rows,
    dying_at_statement,
    make_failing_df,
    collect_rows,
)


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_leaves_no_stale_rows_and_allows_schema_change(spark, database):
    table = database.table("t")
    table.replace(spark.range(5))
    table.replace(table.read().filter("id < 2"))
    assert collect_ids(spark.table(table.name)) == [0, 1]
    table.replace(spark.range(1).withColumn("note", lit("x")))
    assert collect_rows(spark.table(table.name)) == [(0, "x")]


def test_failed_write_leaves_table_unchanged(spark, open_database):
    table = open_database().table("t")
    table.replace(spark.range(3))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="made-up failure"):
            write(make_failing_df(spark.range(9)), "retried")
        assert collect_ids(spark.table(table.name)) == [0, 1, 2]
    table = open_database().table("t")
    table.append(spark.range(1), "retried")
    assert collect_ids(table.read()) == [0, 0, 1, 2]


def test_load_key_persists_across_restarts_and_rewrites(spark, open_database):
    open_database().table("t").replace(spark.range(1), "first")
    open_database().table("t").append(spark.range(1, 2), "second")
    open_database().table("t").rewrite(lambda df: df)
    table = open_database().table("t")
    table.replace(spark.range(7), "first")
    table.append(spark.range(7), "second")
    assert collect_ids(table.read()) == [0, 1]


def test_load_that_crashed_after_commit_marker_is_recovered(spark, database):
    database.table("t").append(spark.range(1))
    with dying_at_statement(spark, 0) as outcome:
        database.table("t").append(spark.range(1, 9, numPartitions=3), "load")
    assert outcome.died and collect_ids(spark.table(f"{database.name}.t")) == [0]
    table = database.reopened().table("t")
    table.append(make_failing_df(spark.range(9)), "load")
    assert collect_ids(table.read()) == list(range(9))


def test_partition_layout_change_is_atomic_for_readers(spark, database):
    df = spark.range(4).withColumn("part", nullif(col("id") % 3, lit(0)))
    for step in itertools.count():
        table = database.table(f"t{step}")
        table.append(spark.range(2))
        with dying_at_statement(spark, step) as outcome:
            table.replace(df, partition_by=["part"])
        assert collect_ids(spark.table(table.name)) == (
            [0, 1] if outcome.died else [0, 1, 2, 3]
        )
        assert_same_rows(database.reopened().read(f"t{step}"), df)
        if not outcome.died:
            break
    assert step == 3


def test_append_moves_no_files_and_lists_only_its_own(spark, database, monkeypatch):
    df = spark.range(2).withColumn("part", lit("a/b=c%"))
    table = database.table("t")
    table.replace(df, partition_by=["part"])
    original_names = StoragePath.names
    listed_patterns = []

    def record_listing(directory, pattern="*"):
        listed_patterns.append(f"{directory.path}/{pattern}")
        return original_names(directory, pattern)

    monkeypatch.setattr(StoragePath, "names", record_listing)
    monkeypatch.setattr(StoragePath, "move_to", MagicMock(side_effect=Crash))
    table.append(df, "mine")
    assert listed_patterns and all("/mine/" in pattern for pattern in listed_patterns)
    assert_same_rows(spark.table(table.name), df.union(df))


def test_rewrite_fails_on_concurrent_append(spark, database):
    table = database.table("t")
    table.append(spark.range(1))

    def append_during_rewrite(df):
        table.append(spark.range(1, 2))
        return df.filter("id = 0")

    with pytest.raises(RuntimeError, match="during a rewrite"):
        table.rewrite(append_during_rewrite)
    assert collect_ids(table.read()) == [0, 1]


def test_append_resolves_columns_by_name(spark, database):
    table = database.table("t")
    table.create(StructType().add("id", "long").add("a", "string").add("b", "string"))
    table.append(spark.range(1).select(lit("x").alias("b"), "id"))
    assert collect_rows(table.read()) == [(0, None, "x")]
    with pytest.raises(ValueError, match="no columns"):
        table.append(spark.range(1).withColumn("typo", lit(1)))


def test_append_rejects_missing_partition_column(spark, database):
    table = database.table("t")
    table.replace(spark.range(2).withColumn("part", col("id")), partition_by=["part"])
    with pytest.raises(ValueError, match="partitioned by"):
        table.append(spark.range(1))


def test_expire_respects_retention_and_deletes_only_own_files(spark, open_database):
    open_database().table("t").replace(spark.range(1))
    table = open_database().table("t")
    table.replace(spark.range(2, numPartitions=1))
    snapshot = table.read()
    for _ in range(10):
        table.replace(spark.range(3, numPartitions=1))
        table.expire(timedelta(hours=1))
    assert collect_ids(snapshot) == [0, 1]
    table.expire(timedelta(0))
    (preexisting_dir,) = table.superseded_folders()
    assert collect_ids(spark.read.parquet(preexisting_dir)) == [0] and collect_ids(
        table.read()
    ) == [0, 1, 2]


def test_catalog_table_issues_one_statement_per_change(spark):
    session = MagicMock()
    df = MagicMock()
    condition = MagicMock()
    table = CatalogTable(session, "lake.wiki.t", "iceberg")
    table.append(df)
    table.replace(df)
    table.delete(condition)
    df.writeTo.assert_called_with("`lake`.`wiki`.`t`")
    df.writeTo().append.assert_called_once_with()
    df.writeTo().using("iceberg").createOrReplace.assert_called_once_with()
    unmatched = session.range().toDF().mergeInto().whenNotMatchedBySource
    unmatched.assert_called_once_with(condition)
    unmatched().delete().merge.assert_called_once_with()


def test_numbered_entries_finds_last_entry(spark, tmp_path):
    entries = NumberedEntries(StoragePath(spark, str(tmp_path)))
    for number in range(1, 20):
        entries.entry(number).touch()
        assert (
            entries.last()
            == NumberedEntries(StoragePath(spark, str(tmp_path))).last()
            == number
        )


def test_externally_created_table_is_read_only(spark, database):
    spark.range(2).write.saveAsTable(f"{database.name}.theirs")
    assert collect_ids(database.read("theirs")) == [0, 1]
    with pytest.raises(ValueError, match="not stored in"):
        database.table("theirs").replace(spark.range(9))
    assert collect_ids(database.read("theirs")) == [0, 1]


def test_only_unused_folders_are_listed_as_superseded(spark, database):
    table = database.table("t")
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    (superseded_dir,) = table.superseded_folders()
    assert collect_ids(spark.read.parquet(superseded_dir)) == [0, 1]


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse_dir = tmp_path / "it's a folder"
    Database(spark, "odd_path", str(warehouse_dir)).table("t").replace(spark.range(1))
    table = Database(spark, "odd_path").table("t")
    table.replace(table.read().union(spark.range(1)))
    assert collect_ids(table.read()) == [0, 0]
    assert [path.name for path in Path(tmp_path).iterdir()] == [warehouse_dir.name]


def test_load_key_with_path_traversal_is_rejected(spark, database):
    with pytest.raises(ValueError, match="load key"):
        database.table("t").append(spark.range(1), "../elsewhere")


def test_identifier_parts_are_quoted():
    assert quoted("lake.wiki-data.raw") == "`lake`.`wiki-data`.`raw`"


def test_keyed_table_upserts_match_dict_across_compaction_and_restarts(
    spark, open_database
):
    schema = StructType().add("key", "string").add("value", "long")
    batches = [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {None: -1},
        {"b": -1},
        {None: 4, "c": -1},
    ]
    expected = {}
    for batch_index, batch in enumerate(batches):
        if batch_index == 3:
            fold_log(open_database(), "t")
        database = open_database()
        table = database.keyed_table("t", schema, ["key"])
        updates = spark.createDataFrame(list(batch.items()), schema)
        table.upsert(updates, remove=col("value") < 0)
        expected = {
            key: value for key, value in (expected | batch).items() if value != -1
        }
        assert_same_rows(spark.table(table.name), list(expected.items()))
    assert database.read("t_log").count() == 2 + 1 + 2


def test_multi_file_load_commits_all_files(spark, database):
    database.table("t").append(spark.range(50, numPartitions=50), "load")
    assert (
        len(database.read("t").inputFiles())
        == database.read("t").distinct().count()
        == 50
    )
