"""Column expressions shared by all jobs, for events with a nested ``meta`` struct."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from changeloom.functions.times import parse_timestamp
from changeloom.schema import META_FIELDS, TOP_FIELDS


def event_time() -> Column:
    """Return the event time, parsed from ``meta.dt`` rather than the ``timestamp`` field."""
    return parse_timestamp(col("meta.dt"))


def wiki_timestamp() -> Column:
    """Convert the ``timestamp`` field from epoch seconds or milliseconds; null if implausible.

    From 2001 until 2286, epoch seconds have ten digits and epoch milliseconds have thirteen.
    """
    epoch = col("timestamp")
    return when(epoch.between(10**9, 10**10 - 1), timestamp_seconds(epoch)).when(
        epoch.between(10**12, 10**13 - 1), timestamp_millis(epoch)
    )


def event_id() -> Column:
    """Return the event's deduplication key, aliased as ``meta_id``."""
    return col("meta.id").alias("meta_id")


def domain() -> Column:
    """Return the wiki's hostname, aliased as ``domain``; null if ``meta`` is null."""
    return col("meta.domain").alias("domain")


def user_name() -> Column:
    """Alias ``user`` as ``user_name``, since a bare ``user`` in SQL can mean the session user."""
    return col("user").alias("user_name")


def is_edit() -> Column:
    """Check whether the event type is exactly ``edit``."""
    return col("type") == "edit"


def is_human_edit() -> Column:
    """Check whether the event is an edit with a non-null user and ``bot`` explicitly false."""
    return is_edit() & ~col("bot") & col("user").isNotNull()


def is_article() -> Column:
    """Check whether the page is an article, not a talk, user, file, template or category page."""
    return col("namespace") == 0


def has_id() -> Column:
    """Check whether the event has an ID to deduplicate on."""
    return col("meta.id").isNotNull()


def has_domain() -> Column:
    """Check whether the event has a wiki domain."""
    return col("meta.domain").isNotNull()


def has_page() -> Column:
    """Check whether the event has both a wiki domain and a title."""
    return has_domain() & col("title").isNotNull()


def all_fields_null() -> Column:
    """Check whether every field is null, as happens when a payload cannot be parsed."""
    leaf_fields = [*(f"meta.{name}" for name in META_FIELDS), *TOP_FIELDS]
    return coalesce(*(col(field).cast("string") for field in leaf_fields)).isNull()
