"""Tests for event timestamps and the hourly summary."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from changeloom.functions import times
from changeloom.operators.queries import sort_summary
from changeloom.operators.rollup import hourly_edit_counts, repaired_hourly_counts
from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    collect_rows,
    settings,
)

VALID_TIMESTAMPS = {
    "2024-03-01T08:59:59.999999Z": datetime(2024, 3, 1, 8, 59, 59, 999999),
    "2024-03-01T08:59:59.9999999Z": datetime(2024, 3, 1, 8, 59, 59, 999999),
    "2024-03-01T09:00:00Z": datetime(2024, 3, 1, 9),
    "2024-03-01T01:30:00+02:00": datetime(2024, 2, 29, 23, 30),
    "2024-03-01 08:30:00-00:30": datetime(2024, 3, 1, 9),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "\t2024-03-01T08:30:00.5 \n": datetime(2024, 3, 1, 8, 30, 0, 500000),
    "2024-03-01": datetime(2024, 3, 1),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
    "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    "now",
    "epoch",
    "1709281800",
    "2024",
    "08:30:00",
]
INVALID_TIMESTAMPS += [
    "2024-02-30T00:00:00Z",
    "2024-03-01T24:00:01Z",
    "0000-01-01T00:00:00Z",
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamps_are_independent_of_session_config(spark, zone, ansi):
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        texts = spark.range(1).select(
            explode(lit([*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])).alias("text")
        )
        parsed = times.parse_timestamp(col("text"))
        actual = collect_rows(
            texts.select(parsed, times.floor_to_hour(parsed), times.utc_date(parsed))
        )
    assert actual == [
        (
            timestamp,
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp.date(),
        )
        for timestamp in VALID_TIMESTAMPS.values()
    ] + [(None, None, None)] * len(INVALID_TIMESTAMPS)


def test_calendar_units(spark):
    sunday_night = times.timestamp_literal(datetime(1969, 12, 28, 23, 59, 59, 999999))
    monday = times.timestamp_literal(datetime(1969, 12, 29))
    units = spark.range(1).select(
        times.week_start(times.utc_date(sunday_night)),
        times.utc_hour_of_day(sunday_night),
        times.whole_units_between(monday, sunday_night, times.SECOND),
    )
    assert collect_rows(units) == [(date(1969, 12, 22), 23, -1)]


def test_counts_need_only_type_time_and_domain(spark):
    rows = [
        (("2024-07-25T10:05:00Z", "en.example"), "edit"),
        (("2024-07-25T10:15:00Z", "en.example"), "edit"),
        (("2024-07-25T10:25:00Z", "de.example"), "edit"),
        (("2024-07-25T10:35:00Z", "en.example"), "log"),
        (("2024-07-25T11:05:00Z", "fr.example"), "edit"),
    ]
    events = spark.createDataFrame(
        rows, "meta struct<dt: string, domain: string>, type string"
    )
    assert_same_rows(
        hourly_edit_counts(events),
        [
            (datetime(2024, 7, 25, 10), "de.example", 1),
            (datetime(2024, 7, 25, 10), "en.example", 2),
            (datetime(2024, 7, 25, 11), "fr.example", 1),
        ],
    )


def test_counts_require_exact_edit_type_and_keep_null_keys(spark):
    edits = [event(), event(), event(bot=True), event(dt="junk"), event(domain=None)]
    non_edits = [event(type="Edit"), event(type="edit "), event(type=None), {}]
    hour = datetime(2025, 3, 3, 10)
    assert_same_rows(
        hourly_edit_counts(
            make_events_df(spark, [*edits, {"type": "edit"}, *non_edits])
        ),
        [
            (hour, "a.example", 3),
            (None, "a.example", 1),
            (hour, None, 1),
            (None, None, 1),
        ],
    )


def test_missing_keys_are_repaired_only_from_valid_fallback_fields(spark):
    hour = datetime(2025, 3, 3, 10)
    epoch_seconds = 1740996000
    complete_event = event(timestamp=epoch_seconds + 7200, server_name="mirror.example")
    repairable = [
        event(None, timestamp=epoch_seconds),
        event("junk", timestamp=epoch_seconds * 1000),
    ]
    repairable += [event(domain=None, server_name="a.example")]
    unrepairable = [
        event(None, None, timestamp=timestamp) for timestamp in (0, None, 2**63 - 1)
    ]
    assert_same_rows(
        repaired_hourly_counts(
            make_events_df(spark, [complete_event, *repairable, *unrepairable])
        ),
        [(hour, "a.example", 4, 3), (None, None, 3, 0)],
    )


def test_sort_summary_returns_rows_in_rank_order(spark, awkward_dir):
    ranks = [row.place for row in sort_summary(spark, awkward_dir).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
