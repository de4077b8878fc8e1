"""Routine maintenance of the raw table and its summary, for any table format."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql.functions import col

from changeloom.functions.events import event_id, event_time, has_id
from changeloom.functions.times import HOUR, timestamp_literal, utc_date
from changeloom.lifecycle import job
from changeloom.operators.rollup import hourly_edit_counts
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import ScratchSpace
from changeloom.sources.database import Database


@job
def run_upkeep(
    database: Database,
    raw_table: str,
    batch_table: str,
    summary_table: str,
    cutoff: datetime,
) -> None:
    """Expire old raw rows, backfill missing events from the batch table, and update the summary.

    Rows with an event time before ``cutoff``, which must be on a UTC hour boundary, are deleted.
    Unexpired batch rows are appended if their event id is not in the remaining raw rows. Summary
    hours before the cutoff keep their counts, since their rows are gone; the rest are recomputed.

    Each of the three steps is atomic and idempotent, so an interrupted run can safely be
    retried.
    """
    if cutoff.replace(tzinfo=cutoff.tzinfo or UTC).timestamp() % HOUR.total_seconds():
        raise ValueError("The cut-off must be a full UTC hour.")
    if len({name.lower() for name in (raw_table, batch_table, summary_table)}) < 3:
        raise ValueError(
            "The raw, batch and summary tables must be three different ones."
        )
    raw = database.table(raw_table)
    summary = database.table(summary_table)
    is_expired = (event_time() < timestamp_literal(cutoff)).eqNullSafe(True)
    batch_events = (
        database.read(batch_table)
        .filter(has_id() & ~is_expired)
        .select("*", event_id())
    )
    historical_counts = summary.read().filter(
        col("event_hour") < timestamp_literal(cutoff)
    )

    raw.delete(is_expired)
    with ScratchSpace(database.spark) as scratch:
        existing_ids = raw.read().filter(has_id()).select(event_id()).distinct()
        missing_events = skew_join(batch_events, existing_ids, ["meta_id"], "left_anti")
        missing_events = scratch.keep(
            missing_events.withColumn("event_day", utc_date(event_time()))
        )
        if not missing_events.isEmpty():
            raw.append(missing_events.to(raw.read().schema))
        counts = hourly_edit_counts(raw.read().filter(~is_expired))
        summary.replace(
            scratch.keep(historical_counts.select(*counts.columns).union(counts))
        )
