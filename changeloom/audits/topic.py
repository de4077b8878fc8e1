"""Topic audits: outages, partition health, late data and redeliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from changeloom.functions.events import event_id, has_id, is_edit
from changeloom.functions.payloads import payload_size
from changeloom.functions.times import (
    DAY,
    HOUR,
    floor_to_hour,
    to_micros,
    micros_between,
    time_bucket_index,
)
from changeloom.operators.parse import parse_events
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import materialize
from changeloom.plans.ordered import (
    filter_by_predecessors,
    number_block,
    with_running_aggregate,
)
from changeloom.schema import POSITION_KEY, SUMMARY_KEY, project_event_schema

# A feed connection is dropped after being idle for longer than this.
FEED_TIMEOUT = timedelta(seconds=30)

DELAY_THRESHOLDS_SECONDS = (0, 60, 600, 3600, 86400)


def feed_outages(records: DataFrame, timeout: timedelta = FEED_TIMEOUT) -> DataFrame:
    """Find periods longer than ``timeout`` in which no partition received a record.

    An outage cannot fit inside a time bucket of width ``timeout``, so only each bucket's first and
    last timestamps are shuffled.
    """
    buckets = records.groupBy(time_bucket_index("record_time", timeout)).agg(
        F.min("record_time").alias("first"), F.max("record_time").alias("last")
    )
    gap_micros = micros_between("previous_1.last", "first")
    after_gap = filter_by_predecessors(
        buckets.select("first", "last"),
        gap_micros > to_micros(timeout),
        keys=[],
        blocks=[time_bucket_index("first", DAY)],
        order=["first", "last"],
    )
    return after_gap.select(
        col("previous_1.last").alias("silent_from"),
        col("first").alias("silent_until"),
        (gap_micros / 1e6).alias("silent_seconds"),
    )


def partition_health(records: DataFrame) -> DataFrame:
    """Report record share, offset gaps, nulls, bytes and out-of-order timestamps per partition.

    Offsets are sorted within blocks, and out-of-order timestamps at block boundaries are detected
    from per-block aggregates. Payload sizes are computed in the scan, so payloads are not shuffled.
    """
    by_offset = Window.partitionBy("partition_id", "block").orderBy("record_offset")
    by_block = Window.partitionBy("partition_id").orderBy("block")
    block_stats = (
        records.select(
            *POSITION_KEY,
            "record_time",
            number_block("record_offset").alias("block"),
            payload_size(col("value")).alias("size"),
        )
        .withColumn(
            "steps_back", col("record_time") < lag("record_time").over(by_offset)
        )
        .groupBy("partition_id", "block")
        .agg(
            F.count("*").alias("records"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            min_by("record_time", "record_offset").alias("first_time"),
            max_by("record_time", "record_offset").alias("last_time"),
            count_if(isnull("size")).alias("null_values"),
            F.sum(zeroifnull("size")).alias("value_bytes"),
            count_if("steps_back").alias("inner_steps"),
        )
        .withColumn("steps_back", col("first_time") < lag("last_time").over(by_block))
    )
    count = F.sum("records")
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    partition_stats = block_stats.groupBy("partition_id").agg(
        count.alias("records"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - count + 1).alias("missing_offsets"),
        F.sum("null_values").alias("null_values"),
        F.sum("value_bytes").alias("value_bytes"),
        (F.sum("inner_steps") + count_if("steps_back")).alias("backward_steps"),
    )
    share = col("records") / records.agg(F.count("*")).scalar()
    return partition_stats.select(
        "partition_id",
        "records",
        share.alias("record_share"),
        *partition_stats.columns[2:],
    )


def lateness_costs(
    records: DataFrame, allowances_seconds: Sequence[int] = DELAY_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count the late records, late edits and affected summary rows for each watermark delay.

    Lateness is how far a record's event time lags the running maximum in its partition.
    Records with an event time after their arrival time indicate clock skew and are excluded.
    """
    events = with_valid_event_time(
        parse_events(
            records,
            [*POSITION_KEY, "record_time"],
            project_event_schema("meta", "type"),
        )
    )
    valid_events = events.filter(col("event_time") <= col("record_time"))
    events_with_max_time = with_running_aggregate(
        materialize(
            valid_events.select(
                *POSITION_KEY, "event_time", "domain", is_edit().alias("edit")
            )
        ),
        "newest",
        "max",
        col("event_time"),
        keys=["partition_id"],
        block=number_block("record_offset"),
        order=["record_offset"],
    )
    lateness = micros_between("event_time", "newest")
    hourly_counts = events_with_max_time.groupBy(
        "edit", "domain", floor_to_hour("event_time")
    ).agg(
        F.count("*").alias("records"),
        *(
            count_if(lateness > to_micros(timedelta(seconds=seconds))).alias(
                f"late_{seconds}"
            )
            for seconds in allowances_seconds
        ),
    )

    def build_metrics(seconds: int) -> Column:
        late_edits = when(col("edit"), col(f"late_{seconds}"))
        return struct(
            lit(seconds).alias("allowance_seconds"),
            zeroifnull(F.sum("records")).alias("records"),
            zeroifnull(F.sum(f"late_{seconds}")).alias("late_records"),
            zeroifnull(F.sum(late_edits)).alias("late_edits"),
            count_if(late_edits > 0).alias("summary_rows_hit"),
        )

    metrics = array(*map(build_metrics, allowances_seconds))
    return hourly_counts.agg(metrics.alias("costs")).select(inline("costs"))


def rollup_completeness(
    records: DataFrame, waits_seconds: Sequence[int] = DELAY_THRESHOLDS_SECONDS
) -> DataFrame:
    """Measure how complete an hourly rollup would be at each delay after the hour ends.

    Use this to schedule the rollup. An edit is missing if it reached the topic after the delay,
    and ``unsettled_rows`` counts the summary rows with missing edits. Edits without a valid event
    time are excluded.
    """
    events = parse_events(
        records, ["record_time"], project_event_schema("meta", "type")
    )
    arrival_delay = micros_between("event_hour", "record_time") - to_micros(HOUR)
    missing_counts = (
        count_if(arrival_delay > to_micros(timedelta(seconds=seconds))).alias(
            f"missing_{seconds}"
        )
        for seconds in waits_seconds
    )
    edits = with_valid_event_time(events.filter(is_edit()))
    summary = edits.groupBy(*SUMMARY_KEY).agg(
        F.count("*").alias("edits"), *missing_counts
    )

    def build_metrics(seconds: int) -> Column:
        return struct(
            lit(seconds).alias("wait_seconds"),
            zeroifnull(F.sum("edits")).alias("edit_count"),
            zeroifnull(F.sum(f"missing_{seconds}")).alias("missing_edits"),
            F.count("*").alias("summary_rows"),
            count_if(col(f"missing_{seconds}") > 0).alias("unsettled_rows"),
        )

    metrics = array(*map(build_metrics, waits_seconds))
    return summary.agg(metrics.alias("waits")).select(inline("waits"))


def redelivery_delays(
    records: DataFrame, memories_seconds: Sequence[int] = DELAY_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count the duplicates that deduplication would miss for each state retention period.

    Every record after the first for an event id is a redelivery. It is missed if the time since
    the first record exceeds the retention period from ``memories_seconds``.
    """
    events_with_id = parse_events(
        records, ["record_time"], project_event_schema("meta")
    ).filter(has_id())
    deliveries = materialize(events_with_id.select(event_id(), "record_time"))
    duplicate_ids = (
        deliveries.groupBy("meta_id")
        .agg(F.min("record_time").alias("first_time"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    delay = micros_between("first_time", "record_time")

    def build_metrics(seconds: int) -> Column:
        return struct(
            lit(seconds).alias("memory_seconds"),
            (F.count("*") - count_distinct("meta_id")).alias("redeliveries"),
            count_if(delay > to_micros(timedelta(seconds=seconds))).alias("missed"),
        )

    metrics = array(*map(build_metrics, memories_seconds)).alias("costs")
    return (
        skew_join(deliveries, duplicate_ids, ["meta_id"])
        .agg(metrics)
        .select(inline("costs"))
    )
