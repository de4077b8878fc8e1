"""Parse payloads into typed events and flatten their nested fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, when
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from changeloom.functions.payloads import (
    decode_payload,
    nested_json_members,
    parse_json_fields,
    json_members,
    last_member_value,
    payload_size,
)
from changeloom.schema import EVENT_SCHEMA, META_FIELDS

_FLAGGED_PAYLOAD_COL = "_flagged_payload"
_FLAGGED_MEMBERS_COL = "_flagged_members"


def decode_payloads(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns, the decoded ``payload`` and its size in ``payload_bytes``."""
    value = col("value")
    return records.select(
        *keep,
        decode_payload(value).alias("payload"),
        payload_size(value).alias("payload_bytes"),
    )


def expand_struct(
    df: DataFrame, struct: Column, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and each field of ``struct``, leaving inner structs nested.

    The struct passes through a single-row generator so that it is evaluated once. With
    ``struct.*``, the optimizer would re-evaluate it for every downstream filter.
    """
    return df.select(*keep, inline(array(struct)))


def parse_events(
    records: DataFrame,
    keep: Sequence[Column | str] = (),
    schema: StructType = EVENT_SCHEMA,
) -> DataFrame:
    """Parse each batch or streaming row's binary or string ``value`` into exactly one event.

    A payload that does not start with a complete JSON object yields an all-null event. Unknown keys
    are dropped, and a type mismatch nulls only the affected field. Only the input columns listed
    in ``keep`` are passed through.

    Spark flags both type mismatches and malformed JSON as corrupt records. It returns partial
    results when a syntax error is inside a nested object, and retains the earlier value when a
    duplicate key has the wrong type. The few flagged payloads are reparsed to correct both cases.
    """
    parsed = expand_struct(
        records, parse_json_fields(col("value"), schema, _FLAGGED_PAYLOAD_COL), keep
    )
    is_valid = isnull(_FLAGGED_PAYLOAD_COL)
    resolved = {
        f.name: _resolve_duplicate_field(col(f.name), f, col(_FLAGGED_MEMBERS_COL))
        for f in schema
    }
    fields = {
        name: when(is_valid, col(name)).otherwise(value)
        for name, value in resolved.items()
    }
    reparsed = parsed.withColumn(
        _FLAGGED_MEMBERS_COL, json_members(col(_FLAGGED_PAYLOAD_COL))
    )
    return reparsed.withColumns(fields).drop(_FLAGGED_PAYLOAD_COL, _FLAGGED_MEMBERS_COL)


def _resolve_duplicate_field(
    value: Column, field: StructField, members: Column
) -> Column:
    """Null out the parts of ``value`` that conflict with the last ``field`` entry in ``members``.

    Returns null if ``members`` is null, meaning that the JSON object was malformed.
    """
    raw_value = last_member_value(members, field.name)
    if isinstance(field.dataType, StructType):
        resolved = value
        for subfield in field.dataType:
            if not isinstance(subfield.dataType, StringType):
                leaf = _resolve_duplicate_field(
                    value[subfield.name], subfield, nested_json_members(raw_value)
                )
                resolved = resolved.withField(subfield.name, leaf)
        return when(raw_value.startswith("{"), resolved)
    if isinstance(field.dataType, IntegralType | BooleanType):
        return when(raw_value == value.cast("string"), value)
    return when(members.isNotNull(), value)


def flatten_meta(events: DataFrame) -> DataFrame:
    """Flatten ``meta`` into ``meta_id``, ``meta_dt`` and ``meta_domain``, keeping column order."""
    meta_index = events.columns.index("meta")
    meta_cols = [col("meta")[name].alias(f"meta_{name}") for name in META_FIELDS]
    return events.select(
        *events.columns[:meta_index], *meta_cols, *events.columns[meta_index + 1 :]
    )
