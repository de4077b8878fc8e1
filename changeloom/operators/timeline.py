"""Derive event time and wiki domain columns from raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from changeloom.functions.events import domain, event_time, has_page, is_human_edit
from changeloom.functions.times import floor_to_hour, utc_date


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``domain``, ``event_time`` and its UTC ``event_hour`` and ``event_day``.

    The time columns are null if the timestamp is missing or unparseable. The timestamp passes
    through a one-row generator, so it is parsed once however many filters and columns use it.
    """
    return events.withColumn("event_time", explode(array(event_time()))).withColumns(
        {
            "domain": domain(),
            "event_hour": floor_to_hour("event_time"),
            "event_day": utc_date("event_time"),
        }
    )


def with_valid_event_time(events: DataFrame) -> DataFrame:
    """Apply ``with_event_time`` and drop events whose ``event_time`` is null."""
    return with_event_time(events).filter(col("event_time").isNotNull())


def human_page_edits(events: DataFrame) -> DataFrame:
    """Filter to human page edits and apply ``with_valid_event_time``."""
    return with_valid_event_time(events.filter(is_human_edit() & has_page()))
