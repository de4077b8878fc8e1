"""Field-level audits: schema drift, column profiling and cross-field consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    count_if,
    isnull,
    lit,
    map_keys,
    posexplode,
    struct,
    substring,
    unix_seconds,
    when,
)

from changeloom.functions.payloads import STRING_MARKER, json_members, member_name
from changeloom.operators.parse import expand_struct, flatten_meta
from changeloom.operators.timeline import with_event_time
from changeloom.schema import EVENT_SCHEMA, FLAT_FIELDS

CLOCK_TOLERANCE_SECONDS = 60


def payload_schema_drift(records: DataFrame) -> DataFrame:
    """List each top-level key and JSON type in parseable payloads, with first and last seen times.

    Payloads are read with the same lenient parser used for ingestion.
    """
    parsed = struct(json_members(col("value").cast("string")).alias("members"))
    keys = map_keys("members")
    later_keys = F.slice("repeating", col("index") + 2, array_size("repeating"))
    first_char = col("initial")
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    key_name = member_name(col("key"))
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return (
        expand_struct(records, parsed, keep=["record_time"])
        .withColumn("repeating", when(array_distinct(keys) != keys, keys))
        .select(
            "record_time",
            "repeating",
            posexplode("members").alias("index", "key", "text"),
        )
        .filter(isnull("repeating") | ~array_contains(later_keys, col("key")))
        .groupBy("key", substring("text", 1, 1).alias("initial"))
        .agg(
            F.count("*").alias("records"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
        .groupBy(key_name.alias("key_name"), json_type.alias("value_kind"))
        .agg(F.sum("records").alias("records"), *time_range_aggs)
        .withColumn("in_schema", col("key_name").isin(EVENT_SCHEMA.names))
    )


def field_profile(events: DataFrame) -> DataFrame:
    """Profile each field: null count, exact cardinality, top value frequency and max string length.

    All fields are profiled in a single scan and a single shuffle of their distinct values.
    """
    flat_events = flatten_meta(events).select(*FLAT_FIELDS)
    string_fields = [name for name, dtype in flat_events.dtypes if dtype == "string"]
    has_value = col("value").isNotNull()
    count = col("count")
    length = when(col("field").isin(string_fields), F.length("value"))
    profiles = (
        flat_events.select(*(col(name).cast("string") for name in FLAT_FIELDS))
        .unpivot([], list(FLAT_FIELDS), "field", "value")
        .groupBy("field", "value")
        .count()
        .groupBy("field")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(~has_value, count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(when(has_value, count)).alias("top_count"),
            F.max(length).alias("max_length"),
        )
    )
    all_fields = events.sparkSession.tvf.explode(lit(list(FLAT_FIELDS))).toDF("field")
    return all_fields.join(profiles, "field", "left").fillna(
        0, ["row_count", "null_count", "distinct_count", "top_count"]
    )


def field_agreement(events: DataFrame) -> DataFrame:
    """Count rows per domain whose timestamp, host or wiki name is inconsistent with ``meta``.

    The summary relies on ``meta.dt`` and ``meta.domain``; this shows how often other fields
    disagree with them.
    """
    event_seconds = unix_seconds("event_time")
    timestamp_matches = col("timestamp").between(
        event_seconds - CLOCK_TOLERANCE_SECONDS, event_seconds + CLOCK_TOLERANCE_SECONDS
    )
    counts = {
        "row_count": F.count("*"),
        "untimed": count_if(isnull("event_time")),
        "clock_mismatches": count_if(~timestamp_matches),
        "host_mismatches": count_if(col("domain") != col("server_name")),
    }
    has_wiki = col("wiki").isNotNull()
    wiki_row_count = when(has_wiki, col("row_count")).otherwise(0)
    most_frequent = F.min(when(has_wiki, struct(-col("row_count"), "wiki")))
    return (
        with_event_time(events)
        .groupBy("domain", "wiki")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("domain")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            most_frequent["wiki"].alias("usual_wiki"),
            (F.sum(wiki_row_count) - F.max(wiki_row_count)).alias("wiki_mismatches"),
        )
    )
