"""Delivery audits that detect missing, duplicate and conflicting events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    try_divide,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from changeloom.functions.events import event_id, event_time, has_id, is_edit
from changeloom.functions.times import (
    HOUR,
    parse_timestamp,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from changeloom.operators.frames import extract_message_values
from changeloom.operators.parse import flatten_meta, parse_events
from changeloom.operators.timeline import with_valid_event_time, with_event_time
from changeloom.plans.joins import skew_join, skew_join_salting_nulls
from changeloom.plans.lineage import materialize
from changeloom.plans.ordered import filter_by_predecessors, number_block
from changeloom.schema import (
    EVENT_SCHEMA,
    FLAT_FIELDS,
    POSITION_KEY,
    SUMMARY_KEY,
    project_event_schema,
)


def _fingerprinted_deliveries(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Union and flatten the events that have an id, adding ``streamed`` and ``fingerprint``.

    Fingerprints are shuffled instead of full rows. They are only compared within an event id,
    where two different versions collide with probability 2^-64.
    """

    def tag_source(events: DataFrame, is_streamed: bool) -> DataFrame:
        return events.filter(has_id()).select(
            *EVENT_SCHEMA.names, lit(is_streamed).alias("streamed")
        )

    # xxhash64 skips nulls, so also hash a null indicator for each field.
    fingerprint = xxhash64(*FLAT_FIELDS, *map(isnull, FLAT_FIELDS))
    deliveries = flatten_meta(tag_source(stream, True).union(tag_source(batch, False)))
    return deliveries.withColumn("fingerprint", fingerprint)


def reconcile_routes(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Count the event ids per day that are in the stream only, the batch only, or both.

    Each id is assigned to the day of its earliest row. It is ``differing`` if it appears in both
    sources but none of its stream rows matches a batch row.
    """
    in_stream = col("in_stream")
    in_batch = col("in_batch")
    return (
        _fingerprinted_deliveries(stream, batch)
        .groupBy("meta_id", "fingerprint")
        .agg(
            F.min(utc_date(parse_timestamp(col("meta_dt")))).alias("event_day"),
            bool_or("streamed").alias("in_stream"),
            bool_or(~col("streamed")).alias("in_batch"),
        )
        .groupBy("meta_id")
        .agg(
            F.min("event_day").alias("event_day"),
            bool_or(in_stream & in_batch).alias("agreed"),
            bool_or(in_stream).alias("in_stream"),
            bool_or(in_batch).alias("in_batch"),
        )
        .groupBy("event_day")
        .agg(
            count_if(in_stream & in_batch).alias("in_both"),
            count_if(~in_batch).alias("stream_only"),
            count_if(~in_stream).alias("batch_only"),
            count_if(in_stream & in_batch & ~col("agreed")).alias("differing"),
        )
    )


def conflicting_copies(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Find event ids delivered with conflicting versions and list the fields that differ.

    Fingerprints identify the few conflicting ids, so only their rows are compared field by field.
    """

    def name_if_differing(field: str) -> Column:
        is_partially_null = F.count(field).between(1, F.count("*") - 1)
        return when(is_partially_null | (F.min(field) != F.max(field)), lit(field))

    differing_fields = (
        name_if_differing(field) for field in FLAT_FIELDS if field != "meta_id"
    )
    deliveries = _fingerprinted_deliveries(stream, batch)
    conflicting_ids = materialize(
        deliveries.groupBy("meta_id")
        .agg((F.min("fingerprint") < F.max("fingerprint")).alias("disputed"))
        .filter("disputed")
        .select("meta_id")
    )
    return (
        skew_join(deliveries, conflicting_ids, ["meta_id"], "left_semi")
        .groupBy(*FLAT_FIELDS)
        .count()
        .groupBy("meta_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            concat_ws(",", *differing_fields).alias("differing_fields"),
        )
    )


def duplicate_inflation(events: DataFrame) -> DataFrame:
    """Compare hourly edit counts before and after deduplication.

    Edits without an id cannot be deduplicated and are counted as unique.
    """
    unique_count = count_distinct("meta.id") + count_if(~has_id())
    return (
        with_event_time(events.filter(is_edit()))
        .groupBy(*SUMMARY_KEY)
        .agg(F.count("*").alias("edit_count"), unique_count.alias("unique_edits"))
        .withColumn("surplus", col("edit_count") - col("unique_edits"))
    )


def relay_losses(capture_bundle: DataFrame, records: DataFrame) -> DataFrame:
    """Count the event ids missing from the topic for each capture, including empty captures."""
    meta_schema = project_event_schema("meta")
    payloads = extract_message_values(capture_bundle, ["capture_id"])
    messages = parse_events(payloads, ["capture_id"], meta_schema)
    sent = (
        messages.select("capture_id", event_id(), lit(1).alias("messages"))
        .unionByName(capture_bundle.select("capture_id"), allowMissingColumns=True)
        .groupBy("capture_id", "meta_id")
        .agg(F.count("messages").alias("messages"))
    )
    received = (
        parse_events(records, schema=meta_schema)
        .filter(has_id())
        .select(event_id())
        .distinct()
    )
    received = received.withColumn("arrived", lit(True))
    has_event_id = col("meta_id").isNotNull()
    return (
        skew_join_salting_nulls(sent, received, "meta_id", col("capture_id"))
        .groupBy("capture_id")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(when(has_event_id, 0).otherwise(col("messages"))).alias(
                "unidentified"
            ),
            F.count("meta_id").alias("event_ids"),
            count_if(has_event_id & isnull("arrived")).alias("lost_ids"),
        )
        .withColumn("loss_rate", try_divide("lost_ids", "event_ids"))
    )


def ingest_backlog(records: DataFrame, events: DataFrame) -> DataFrame:
    """Count ingested and pending records per partition, based on the raw table ``events``.

    The raw table does not store offsets, so use this to recover from a lost checkpoint: restarting
    ingestion at each ``first_pending_offset`` will not skip any event that has an id.
    """
    parsed = parse_events(
        records, [*POSITION_KEY, "record_time"], project_event_schema("meta")
    )
    stored_ids = (
        events.filter(has_id()).select(event_id(), lit(True).alias("stored")).distinct()
    )
    is_stored = col("stored")
    offset = col("record_offset")
    is_pending = col("meta_id").isNotNull() & is_stored.isNull()
    return (
        skew_join_salting_nulls(
            parsed.select("*", event_id()), stored_ids, "meta_id", offset
        )
        .groupBy("partition_id")
        .agg(
            count_if(is_stored).alias("stored_records"),
            count_if(is_pending).alias("pending_records"),
            count_if(isnull("meta_id")).alias("unidentified"),
            F.max(when(is_stored, offset)).alias("last_stored_offset"),
            F.min(when(is_pending, offset)).alias("first_pending_offset"),
            F.min(when(is_pending, col("record_time"))).alias("pending_since"),
        )
    )


def volume_dips(
    events: DataFrame, days: int = 7, min_expected: int = 5, factor: int = 3
) -> DataFrame:
    """Find hours with unusually low event volume, which suggests data loss.

    An hour, even an empty one, is reported if its expected count is at least ``min_expected`` and
    more than ``factor`` times its actual count. The expected count is the mean for that hour of day
    over the preceding or following ``days``, whichever is lower, so a spike does not cause false
    positives. Only hours covered by the table are used, and a window with none is ignored.

    An hour is covered if there are normal-volume hours within ``days`` on both sides, which
    excludes outlier dates and sparse late events. A normal-volume hour has at least 1/``factor``
    of its baseline, the second highest count for that hour on the surrounding days. The baseline
    must be at least ``min_expected``.
    """
    count = col("event_count")
    hour = col("hour")
    window_hours = 24 * days
    hourly_counts = (
        with_valid_event_time(events)
        .groupBy(time_bucket_index("event_time", HOUR).alias("hour"))
        .count()
        .withColumn(
            "shift", explode(sequence(lit(-window_hours), lit(window_hours), lit(24)))
        )
        .groupBy((hour + col("shift")).alias("hour"))
        .agg(
            zeroifnull(F.sum(when(col("shift") == 0, col("count")))).alias(
                "event_count"
            ),
            collect_list(when(col("shift") != 0, col("count"))).alias("others"),
        )
    )
    baseline = get(sort_array("others", asc=False), 1)
    normal_hour = when((baseline >= min_expected) & (factor * count >= baseline), hour)
    is_covered = (
        hour - F.max(normal_hour).over(Window.orderBy(hour)) <= window_hours
    ) & (F.min(normal_hour).over(Window.orderBy(hour.desc())) - hour <= window_hours)
    by_hour_of_day = Window.partitionBy(pmod(hour, lit(24))).orderBy(hour)
    windows = by_hour_of_day.rangeBetween(
        -window_hours, -1
    ), by_hour_of_day.rangeBetween(1, window_hours)
    expected = col("expected_count")
    return (
        hourly_counts.withColumn("covered", is_covered)
        .filter("covered")
        .withColumn("expected_count", least(*map(avg(count).over, windows)))
        .filter((expected >= min_expected) & (factor * count < expected))
        .select(time_bucket_start(hour, HOUR).alias("event_hour"), count, expected)
    )


def change_id_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each wiki's sequence of change ids.

    Gaps are derived from the ids on either side rather than enumerated, so their size does not
    affect the cost. ``resumed_at`` is the earliest event time of the first change after the gap.
    """
    change_ids = (
        events.filter(col("wiki").isNotNull() & col("id").isNotNull())
        .groupBy("wiki", "id")
        .agg(F.min(event_time()).alias("resumed_at"))
    )
    first_missing = col("previous_1.id") + 1
    after_gap = filter_by_predecessors(
        change_ids,
        first_missing < col("id"),
        keys=["wiki"],
        blocks=[number_block("id")],
        order=["id"],
    )
    return after_gap.select(
        "wiki",
        first_missing.alias("first_missing"),
        (col("id") - 1).alias("last_missing"),
        try_subtract("id", first_missing).alias("missing_count"),
        "resumed_at",
    )
