"""Schemas for change events, topic records, feed captures and archive files."""

from __future__ import annotations

from pyspark.sql.types import StructType

# The change event fields stored in the raw table. Every field is nullable.
EVENT_SCHEMA = (
    StructType()
    .add(
        "meta",
        StructType().add("id", "string").add("dt", "string").add("domain", "string"),
    )
    .add("id", "long")
    .add("type", "string")
    .add("namespace", "integer")
    .add("title", "string")
    .add("comment", "string")
    .add("timestamp", "long")
    .add("user", "string")
    .add("bot", "boolean")
    .add("server_name", "string")
    .add("wiki", "string")
)

META_FIELDS = tuple(EVENT_SCHEMA["meta"].dataType.fieldNames())
TOP_FIELDS = tuple(name for name in EVENT_SCHEMA.fieldNames() if name != "meta")
FLAT_FIELDS = (*(f"meta_{name}" for name in META_FIELDS), *TOP_FIELDS)

# Payload fields that describe edit size. A raw table's schema can be extended to include them.
SIZE_FIELDS = (
    StructType()
    .add("minor", "boolean")
    .add("length", StructType().add("old", "long").add("new", "long"))
)

# Payload fields of log entries. For a page move, the target is the new title.
LOG_FIELDS = (
    StructType()
    .add("log_type", "string")
    .add("log_params", StructType().add("target", "string"))
)

# The parent revision id and new revision id of an edit.
REVISION_FIELDS = StructType().add(
    "revision", StructType().add("old", "long").add("new", "long")
)

RECORD_SCHEMA = (
    StructType()
    .add("record_offset", "long")
    .add("partition_id", "long")
    .add("topic", "string")
    .add("record_time", "timestamp")
    .add("record_key", "binary")
    .add("value", "binary")
)

CAPTURE_SCHEMA = (
    StructType()
    .add("capture_id", "long")
    .add("opened_at", "timestamp")
    .add("body", "string")
)

ARCHIVE_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("path", "string")
    .add("landed_at", "timestamp")
    .add("content", "string")
)

# Key columns for a page, a topic record and an hourly summary row.
PAGE_KEY = ("domain", "title")
POSITION_KEY = ("partition_id", "record_offset")
SUMMARY_KEY = ("event_hour", "domain")


def project_event_schema(*field_names: str) -> StructType:
    """Prune the event schema to the given top-level fields to avoid unnecessary parsing."""
    return StructType([EVENT_SCHEMA[name] for name in field_names])


def extend_schema(schema: StructType, extra_fields: StructType) -> StructType:
    """Return ``schema`` with any missing fields from ``extra_fields`` appended."""
    return StructType(
        [*schema, *(field for field in extra_fields if field.name not in schema.names)]
    )
