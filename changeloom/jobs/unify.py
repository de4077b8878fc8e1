"""Merge events from all ingestion paths into one deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from changeloom.functions.events import event_id, has_id
from changeloom.lifecycle import job
from changeloom.operators.parse import flatten_meta
from changeloom.schema import EVENT_SCHEMA, FLAT_FIELDS, META_FIELDS, TOP_FIELDS
from changeloom.sources.database import Database


def smallest_copies(events: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the smallest flattened row (field by field, nulls last).

    The result depends only on row content, so it is deterministic. Partial aggregation runs on
    each task first, so heavily duplicated events do not cause skew.
    """
    value_columns = [name for name in FLAT_FIELDS if name != "meta_id"]
    sort_key = struct(
        *(
            expr
            for name in value_columns
            for expr in (isnull(name).alias(f"no_{name}"), col(name))
        )
    )
    return (
        flatten_meta(events.filter(has_id()))
        .groupBy("meta_id")
        .agg(F.min(sort_key).alias("kept"))
        .select("meta_id", *(f"kept.{name}" for name in value_columns))
    )


@job
def merge_into_unified(
    events: DataFrame,
    database: Database,
    target_table: str,
    side_table: str,
    origin: str,
    batch_name: str,
) -> None:
    """Insert events that are not yet in the unified table, tagged with ``origin``.

    Existing events are never updated, so merge the most trusted source first. Rows without an id
    cannot be matched and go to the side table. Each ``batch_name`` is merged once per origin.
    """
    unified = database.file_table(target_table)
    side_output = database.file_table(side_table)
    load_key = f"{origin}-{batch_name}"
    origin_col = lit(origin).alias("origin")
    new_events = smallest_copies(events)
    if unified.exists():
        new_events = new_events.join(
            unified.read().select(event_id()), "meta_id", "left_anti"
        )
    meta = struct(*(col(f"meta_{name}").alias(name) for name in META_FIELDS))
    unified.append(
        new_events.select(meta.alias("meta"), *TOP_FIELDS, origin_col), load_key
    )
    side_output.append(
        events.filter(~has_id()).select(*EVENT_SCHEMA.names, origin_col), load_key
    )
