"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    explode,
    from_json,
    inline,
    lit,
    rand,
)

from changeloom.duckdb_sql import with_dependency_ctes
from changeloom.plans.lineage import ScratchSpace
from changeloom.schema import EVENT_SCHEMA
from changeloom.sources.topics import Topic
from tests.awkward import SCHEMAS


def event(
    dt="2025-03-03T10:00:00Z", domain="a.example", meta_id=None, **overrides
) -> dict:
    """Build an event that defaults to a human edit, with ``overrides`` applied."""
    defaults = {
        "type": "edit",
        "namespace": 0,
        "title": "Page",
        "user": "Ann",
        "bot": False,
    }
    return {"meta": {"id": meta_id, "dt": dt, "domain": domain}} | defaults | overrides


def make_events_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Build an events DataFrame in the JVM, which makes it much faster to query."""
    parsed = from_json(lit(json.dumps(events)), f"array<{EVENT_SCHEMA.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def publish(topic: Topic, *payloads: dict | str | None) -> None:
    messages = [
        json.dumps(item) if isinstance(item, dict) else item for item in payloads
    ]
    values = topic.spark.range(1, numPartitions=1).select(
        explode(lit(messages)).alias("value")
    )
    topic.publish(values.select(col("value").cast("binary")))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    columns = (
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    )
    return list(zip(*columns))


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a dataset directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(with_dependency_ctes(statement))
        return list(result.columns), [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return run_sql(statement, data_dir)[1]


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that columns and rows match the DuckDB result, and return the row count."""
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)
    return len(expected)


def delete_last_commit(checkpoints: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after writing the last batch."""
    for commits_dir in Path(checkpoints).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails when any row is evaluated."""
    return df.filter(assert_true(rand() < 0, "made-up failure").isNull())


class Crash(Exception):
    """A failure deliberately injected by a test."""


def crash(*_args, **_kwargs):
    raise Crash


@contextmanager
def dying_at_statement(spark: SparkSession, number: int) -> Iterator[SimpleNamespace]:
    """Abort the block at SQL statement ``number`` (zero-based); ``died`` reports if it crashed."""
    original_sql = spark.sql
    counter = itertools.count()
    outcome = SimpleNamespace(died=True)

    def run_or_crash(statement: str) -> DataFrame:
        return (crash if next(counter) == number else original_sql)(statement)

    with mock.patch.object(spark, "sql", run_or_crash), suppress(Crash):
        yield outcome
        outcome.died = False


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )


def _metric_values(node, metric_name: str) -> Iterator[int]:
    if node.metrics().contains(metric_name):
        yield node.metrics().apply(metric_name).value()
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _metric_values(node.executedPlan(), metric_name)
    if node_type.endswith("QueryStageExec"):
        yield from _metric_values(node.plan(), metric_name)
    for index in range(node.children().size()):
        yield from _metric_values(node.children().apply(index), metric_name)


def collect_with_metric(
    query: Callable[[], DataFrame], metric_name: str
) -> tuple[list[tuple], list[int]]:
    """Return a query's rows and a metric per plan node, including materialized intermediates."""
    values, original_keep = [], ScratchSpace.keep

    def collect_and_measure(df: DataFrame) -> list[tuple]:
        rows = collect_rows(df)
        values.extend(
            _metric_values(df._jdf.queryExecution().executedPlan(), metric_name)
        )
        return rows

    def measure_and_materialize(scratch: ScratchSpace, df: DataFrame) -> DataFrame:
        collect_and_measure(df)
        return original_keep(scratch, df)

    with mock.patch.object(ScratchSpace, "keep", measure_and_materialize):
        return collect_and_measure(query()), values
