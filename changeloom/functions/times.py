"""Timestamp parsing and UTC calendar helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    overlay,
    pmod,
    regexp_extract,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ZONE_PATTERN = r"Z|[+-][0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = (
    rf"(?U)\A\s*({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?!\S)))({_ZONE_PATTERN})?\s*\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null if it is invalid.

    The zone defaults to UTC and the time to midnight: each regex group is overlaid on a template
    that supplies any missing suffix. The feed's standard format needs no defaults and takes a
    fast path, so the regex only runs for the rare other formats.
    """

    def extract_part(group: int, template: str) -> Column:
        return overlay(
            lit(template), regexp_extract(text, _TIMESTAMP_PATTERN, group), 1
        )

    is_standard = (
        text.startswith("2") & text.endswith("Z") & (substring(text, 11, 1) == "T")
    )
    normalized = concat(extract_part(1, "yyyy-MM-ddT00:00:00"), extract_part(2, "Z"))
    return try_to_timestamp(when(is_standard, text).otherwise(normalized))


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a literal, treating naive datetimes as UTC rather than local time."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Floor-divide the elapsed time by ``unit``, without precision loss even across millennia."""
    elapsed = micros_between(start, end)
    unit_micros = lit(to_micros(unit))
    return call_function("div", elapsed - pmod(elapsed, unit_micros), unit_micros)


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's half-open bucket. ``width`` must be whole seconds."""
    return floor(unix_seconds(timestamp) / int(width.total_seconds()))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the bucket at ``bucket_index``."""
    return timestamp_seconds(bucket_index.cast("long") * int(width.total_seconds()))


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return time_bucket_start(time_bucket_index(timestamp, HOUR), HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return pmod(time_bucket_index(timestamp, HOUR), lit(24)).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))
