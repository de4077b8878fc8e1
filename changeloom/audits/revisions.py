"""Detect edits missing from the feed using breaks in each page's revision chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from changeloom.functions.events import has_domain
from changeloom.operators.frames import extract_message_values
from changeloom.operators.lines import split_payloads
from changeloom.operators.parse import parse_events
from changeloom.operators.timeline import with_event_time
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import materialize
from changeloom.plans.ordered import filter_by_predecessors, number_block
from changeloom.schema import (
    PAGE_KEY,
    REVISION_FIELDS,
    project_event_schema,
    extend_schema,
)


def find_chain_breaks(events: DataFrame) -> DataFrame:
    """Find page revisions whose parent, ``missing_revision``, has no event on the same wiki.

    The parent must fall between the page's ``previous_revision`` and ``next_revision``, so history
    before a page's first known revision is not reported. ``events`` must include the ``revision``
    struct. Consecutive missing edits produce one row. Duplicates and input order have no effect.
    """
    edited_title = when(col("type").isin("edit", "new"), col("title"))
    revisions = materialize(
        with_event_time(events.filter(has_domain() & col("revision.new").isNotNull()))
        .groupBy("domain", edited_title, "revision.new")
        .agg(F.max("revision.old"), F.min("event_time"))
        .toDF(*PAGE_KEY, "next_revision", "missing_revision", "resumed_at")
    )
    previous = col("previous_1.next_revision")
    missing = col("missing_revision")
    after_gap = filter_by_predecessors(
        revisions.dropna(subset="title"),
        (previous < missing) & (missing < col("next_revision")),
        keys=PAGE_KEY,
        blocks=[number_block("next_revision")],
        order=["next_revision"],
    )
    delivered = revisions.select(
        "domain", col("next_revision").alias("missing_revision")
    )
    return skew_join(
        after_gap, delivered.distinct(), delivered.columns, "left_anti"
    ).select(
        *PAGE_KEY,
        previous.alias("previous_revision"),
        missing,
        "next_revision",
        "resumed_at",
    )


def revision_chain_breaks(
    records: DataFrame, capture_bundle: DataFrame, files: DataFrame
) -> DataFrame:
    """Find edits missing from the union of the topic, feed captures and raw files."""
    payloads = (
        records.select("value")
        .union(extract_message_values(capture_bundle))
        .union(split_payloads(files).select(col("value").cast("binary")))
    )
    schema = extend_schema(
        project_event_schema("meta", "type", "title"), REVISION_FIELDS
    )
    return find_chain_breaks(parse_events(payloads, schema=schema))
