"""Server-Sent Events (SSE) frame parsing for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
)

from changeloom.functions.payloads import encode_payload
from changeloom.operators.lines import normalize_line_endings
from changeloom.plans.ordered import with_running_aggregate

MESSAGE_EVENT = "message"


def _is_field(line: Column, name: str) -> Column:
    return line.startswith(f"{name}:") | (line == name)


def _field_values(lines: Column, name: str) -> Column:
    """Extract the values of field ``name`` from ``lines``, stripping at most one leading space."""

    def extract_value(line: Column) -> Column:
        return substr(line, len(name) + 2 + line.startswith(f"{name}: ").cast("int"))

    return transform(F.filter(lines, lambda line: _is_field(line, name)), extract_value)


def _has_data(lines: Column) -> Column:
    return exists(lines, lambda line: _is_field(line, "data"))


def assemble_bodies(captures: DataFrame) -> DataFrame:
    """Assemble a batch of ``stream_captures`` into rows whose ``body`` holds complete frames.

    Line-level input is grouped into frames by file and running count of empty lines.
    """
    if "body" in captures.columns:
        return captures
    lines = captures.withColumn("place", monotonically_increasing_id())
    is_empty = (col("line") == "").cast("long")
    framed_lines = with_running_aggregate(
        lines,
        "frame",
        "sum",
        is_empty,
        keys=["file"],
        block=col("split"),
        order=["place"],
    )
    sorted_lines = sort_array(collect_list(struct("split", "place", "line")))["line"]
    frames = framed_lines.filter(col("line") != "").groupBy("file", "frame")
    return frames.agg(array_join(sorted_lines, "\n").alias("body"))


def split_frames(captures: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each ``body`` into one row per frame that has a ``data`` field.

    Returns the ``keep`` columns plus ``frame_no``, ``event`` and ``data``. A frame ends at an empty
    line or the end of the body. Its ``data`` lines are joined with LF, and its last ``event`` line
    sets the event type (``message`` by default). Comments and other fields are ignored.
    """
    blocks = split(normalize_line_endings(col("body")), "\n\n")
    frames = F.filter(transform(blocks, lambda block: split(block, "\n")), _has_data)
    event_type = try_element_at(_field_values(col("frame"), "event"), lit(-1))
    return captures.select(*keep, posexplode(frames).alias("index", "frame")).select(
        *keep,
        (col("index") + 1).alias("frame_no"),
        coalesce(nullif(event_type, lit("")), lit(MESSAGE_EVENT)).alias("event"),
        array_join(_field_values(col("frame"), "data"), "\n").alias("data"),
    )


def filter_message_frames(frames: DataFrame) -> DataFrame:
    """Keep frames whose type is exactly ``message``; pings and other types have no change data."""
    return frames.filter(col("event") == MESSAGE_EVENT)


def extract_message_values(captures: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns and each message's unmodified data as a binary ``value``."""
    messages = filter_message_frames(split_frames(captures, keep))
    return messages.select(*keep, encode_payload(col("data")).alias("value"))
