"""Conversions between the bytes on the topic, JSON text and typed events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_keys,
    map_values,
    octet_length,
    replace,
    reverse,
    substr,
)
from pyspark.sql.types import StructType

STRING_MARKER = " "


def encode_payload(text: Column) -> Column:
    """Encode ``text`` as UTF-8 bytes, whether or not it is valid JSON."""
    return text.cast("binary")


def decode_payload(value: Column) -> Column:
    """Decode a binary or string ``value``, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def payload_size(value: Column) -> Column:
    """Return the size of ``value`` in bytes, or null for null input."""
    return octet_length(value).cast("long")


def _replace_after_quotes(text: Column, old: str, new: str) -> Column:
    for quote in "\"'":
        text = replace(text, lit(quote + old), lit(quote + new))
    return text


def json_members(text: Column) -> Column:
    """Parse top-level members into a string map; null unless ``text`` starts with a full object.

    Duplicate keys are preserved. To distinguish ``7`` from ``"7"`` in the result, a space is first
    inserted after every quote. This is harmless after a closing quote, and ensures that all keys
    and string values, and only those, start with ``STRING_MARKER``.
    """
    return nested_json_members(_replace_after_quotes(text, "", STRING_MARKER))


def nested_json_members(value: Column) -> Column:
    """Parse a nested object from a ``json_members`` map, whose strings are already marked."""
    return from_json(value, "map<string, string>")


def member_name(key: Column) -> Column:
    """Strip the markers from a ``json_members`` key to recover its original name."""
    return _replace_after_quotes(substr(key, lit(2)), STRING_MARKER, "")


def last_member_value(members: Column, name: str) -> Column:
    """Return the last value for the key ``name`` in a ``json_members`` map."""
    index = array_position(reverse(map_keys(members)), STRING_MARKER + name) - 1
    return get(reverse(map_values(members)), index.cast("int"))


def parse_json_fields(value: Column, schema: StructType, corrupt_col: str) -> Column:
    """Parse a binary or string ``value`` into a struct of ``schema`` plus ``corrupt_col``.

    Parsing never fails. ``corrupt_col`` holds the raw payload if it is malformed or has a type
    mismatch, and is null otherwise.
    """
    full_schema = StructType(list(schema)).add(corrupt_col, "string")
    return from_json(
        value.cast("string"), full_schema, {"columnNameOfCorruptRecord": corrupt_col}
    )


def may_contain_word(value: Column, word: str) -> Column:
    """Build a cheap prefilter for payloads with the alphabetic ``word`` in a JSON string.

    JSON can encode a letter as a Unicode escape, so any payload with one also matches. This allows
    false positives but no false negatives.
    """
    text = value.cast("string")
    return text.contains(word) | text.contains("\\u")
