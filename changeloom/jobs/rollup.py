"""Aggregate the raw table into an hourly summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, zeroifnull

from changeloom.functions.times import utc_date
from changeloom.lifecycle import job
from changeloom.operators.rollup import hourly_edit_counts
from changeloom.plans.lineage import materialize
from changeloom.schema import SUMMARY_KEY
from changeloom.sources.database import Database
from changeloom.sources.file_tables import PIECE_COL


def _validate_distinct_tables(source_table: str, target_table: str) -> None:
    if source_table.lower() == target_table.lower():
        raise ValueError("The summary would replace the table that it is built from.")


@job
def run_rollup(database: Database, source_table: str, target_table: str) -> None:
    """Rebuild the summary of edits per hour and domain from the whole raw table.

    The full recompute counts late events in their event-time hour. If the write fails, the
    previous summary is left intact.
    """
    _validate_distinct_tables(source_table, target_table)
    database.table(target_table).replace(
        hourly_edit_counts(database.read(source_table))
    )


@job
def roll_up_changed_days(
    database: Database, source_table: str, target_table: str
) -> None:
    """Build the same summary as ``run_rollup``, recomputing only the days whose files changed.

    The raw table must be partitioned by day (see ``compact_by_day``). Changes are detected without
    reading data columns, by comparing each day's folders with those that the previous run recorded
    in ``<target>_days``.
    """
    _validate_distinct_tables(source_table, target_table)
    raw = database.file_table(source_table)
    events = raw.read()
    if "event_day" not in events.columns:
        raise ValueError(f"Table {raw.name} is not laid out by day; compact it first.")
    day_folders = (
        raw.stored().select(PIECE_COL, unix_date("event_day")).toDF("piece", "day")
    )
    day_folders = materialize(day_folders.distinct())
    summary = database.file_table(target_table)
    manifest = database.file_table(f"{target_table}_days")

    counts = hourly_edit_counts(events)
    if summary.exists() and manifest.exists():
        occurrences = day_folders.union(manifest.read()).groupBy("piece", "day").count()
        changed_days = [
            row.day
            for row in occurrences.filter("count = 1")
            .select("day")
            .distinct()
            .collect()
        ]

        def is_changed_day(date: Column) -> Column:
            """Match ``date`` against the changed days, as literals to enable partition pruning."""
            return unix_date(date).isin(changed_days).eqNullSafe(True) | (
                date.isNull() & (None in changed_days)
            )

        unchanged_counts = summary.read().filter(
            ~is_changed_day(utc_date("event_hour"))
        )
        counts = hourly_edit_counts(
            events.filter(is_changed_day(col("event_day")))
        ).unionByName(unchanged_counts)
    summary.replace(counts)
    manifest.replace(day_folders)


@job
def merge_into_summary(
    events: DataFrame, database: Database, target_table: str, batch_no: int
) -> None:
    """Incrementally merge one batch of events into the summary.

    Reads only the batch and the summary, which has one row per hour and domain. An already applied
    ``batch_no`` is skipped. ``last_batch`` is the highest batch number that contributed to a row.
    """
    summary = database.file_table(target_table)
    counts = hourly_edit_counts(events).withColumn(
        "last_batch", lit(batch_no).cast("int")
    )
    if summary.exists():
        counts = (
            counts.unionByName(summary.read(), allowMissingColumns=True)
            .groupBy(*SUMMARY_KEY)
            .agg(
                F.sum("edit_count").alias("edit_count"),
                F.max("last_batch").alias("last_batch"),
            )
        )
    summary.replace(counts, load_key=f"batch-{batch_no}")


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of ``after`` with their previous count as ``count_before`` (0 if new)."""
    combined = after.unionByName(
        before.withColumnRenamed("edit_count", "count_before"), allowMissingColumns=True
    )
    return (
        combined.groupBy(*SUMMARY_KEY)
        .agg(
            zeroifnull(F.max("count_before")).alias("count_before"),
            F.max("edit_count").alias("edit_count"),
        )
        .filter(col("edit_count").isNotNull())
    )
