"""Boundary tests for audits and reports, with hand-computed expected results."""

import json
from datetime import datetime, timedelta

from pyspark.sql.functions import array_repeat, col, explode, from_json, inline, lit

from changeloom.audits import delivery, fields, revisions, topic
from changeloom.operators.parse import parse_events
from changeloom.reports import categories, domains, editors, pages
from changeloom.schema import (
    EVENT_SCHEMA,
    RECORD_SCHEMA,
    REVISION_FIELDS,
    SIZE_FIELDS,
    extend_schema,
)
from tests.support import assert_same_rows, event, make_events_df

START, TICK = datetime(2025, 3, 3), 0.000001
MINUTE, HOUR, DAY = 60, 3600, 86400


def at(seconds):
    return START + timedelta(seconds=seconds)


def edit(seconds, **overrides):
    return event(at(seconds).isoformat(), **overrides)


def records(spark, *arrivals):
    """Build a DataFrame of topic records from ``(seconds, payload[, partition])`` tuples."""
    rows = [
        {
            "record_offset": offset,
            "partition_id": partition[0] if partition else 0,
            "record_time": f"{at(seconds).isoformat()}Z",
            "value": payload if isinstance(payload, str) else json.dumps(payload),
        }
        for offset, (seconds, payload, *partition) in enumerate(arrivals)
    ]
    record_ddl = (
        "record_offset: long, partition_id: long, record_time: timestamp, value: string"
    )
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{record_ddl}>>")
    df = spark.range(1, numPartitions=1).select(inline(parsed))
    return df.withColumn("value", col("value").cast("binary")).to(RECORD_SCHEMA)


def test_volume_dips_include_first_and_last_day_but_nothing_outside_range(spark):
    counts = dict.fromkeys(range(9 * 24 + 15), 6)
    counts |= dict.fromkeys(range(4 * 24, 5 * 24), 60) | {-30: 1, 400_000: 9}
    counts |= {12: 0, 9 * 24 + 13: 0, 8 * 24 + 5: 1, 8 * 24 + 6: 2}
    events = make_events_df(
        spark, [edit(hour * HOUR, id=count) for hour, count in counts.items()]
    )
    events = events.withColumn(
        "copy", explode(array_repeat(lit(0), col("id").cast("int")))
    )
    mean_with_burst = (6 * 6 + 60) / 7
    assert_same_rows(
        delivery.volume_dips(events),
        [
            (at(12 * HOUR), 0, mean_with_burst),
            (at(8 * DAY + 5 * HOUR), 1, 6.0),
            (at(9 * DAY + 13 * HOUR), 0, mean_with_burst),
        ],
    )


def test_backlog_starts_at_first_record_not_ingested(spark):
    arrivals = [
        (n, event(meta_id=key)) for n, key in enumerate(["a", None, "b", "c", "b"])
    ]
    records_df = records(spark, *arrivals, (9, event(meta_id="a"), 1))
    ingested_df = make_events_df(
        spark, [event(meta_id=key) for key in ("a", "c", "c", None)]
    )
    assert_same_rows(
        delivery.ingest_backlog(records_df, ingested_df),
        [(0, 2, 2, 1, 3, 2, at(2)), (1, 1, 0, 0, 5, None, None)],
    )


def test_gap_of_exactly_thirty_seconds_is_not_an_outage(spark):
    records_df = records(spark, (0, ""), (30, "", 1), (60 + TICK, ""), (61, ""))
    assert_same_rows(
        topic.feed_outages(records_df), [(at(30), at(60 + TICK), 30 + TICK)]
    )


def test_record_exactly_at_allowed_lateness_is_kept(spark):
    arrivals = [(DAY, edit(HOUR + MINUTE)), (DAY, edit(HOUR)), (DAY, edit(HOUR - TICK))]
    arrivals += [(DAY, edit(0, type="log")), (DAY, edit(DAY + 1)), (DAY, edit(0), 1)]
    costs = topic.lateness_costs(records(spark, *arrivals), [0, MINUTE])
    assert_same_rows(costs, [(0, 5, 3, 2, 2), (MINUTE, 5, 2, 1, 1)])


def test_rollup_includes_edit_arriving_exactly_at_end_of_grace_period(spark):
    arrivals = [(HOUR + delay, edit(5)) for delay in (0, MINUTE, MINUTE + TICK)]
    records_df = records(
        spark, *arrivals, (HOUR, edit(HOUR)), (DAY, edit(0, type="log"))
    )
    assert_same_rows(
        topic.rollup_completeness(records_df, [0, MINUTE, HOUR]),
        [(0, 4, 2, 2, 1), (MINUTE, 4, 1, 2, 1), (HOUR, 4, 0, 2, 0)],
    )


def test_duplicate_exactly_at_end_of_deduplication_window_is_detected(spark):
    duplicates = [
        (seconds, event(meta_id="a")) for seconds in (MINUTE, 0, 0, MINUTE + TICK)
    ]
    records_df = records(
        spark, *duplicates, (0, event(meta_id="b")), (0, event()), (DAY, event())
    )
    assert_same_rows(
        topic.redelivery_delays(records_df, [0, MINUTE]), [(0, 3, 2), (MINUTE, 3, 1)]
    )


def test_schema_drift_distinguishes_types_and_uses_last_duplicate_key(spark):
    # The last two payloads are intentionally malformed.
    payloads = [
        '{"id":7}',
        '{"id":"7","new":null}',
        '{"id":[],"id":8}',
        '{"id":9',
        '[{"id":1}]',
    ]
    assert_same_rows(
        fields.payload_schema_drift(records(spark, *enumerate(payloads))),
        [
            ("id", "number", 2, at(0), at(2), True),
            ("id", "string", 1, at(1), at(1), True),
            ("new", "null", 1, at(1), at(1), False),
        ],
    )


def test_parser_uses_last_duplicate_key_in_nested_objects(spark):
    lengths = ['"old":1,"new":5,"old":"x"', '"old":"x","old":2', '"new":5,"new":"5"']
    lengths += ['"old":1,"old":3']
    records_df = records(
        spark, *((0, f'{{"length":{{{members}}}}}') for members in lengths)
    )
    assert_same_rows(
        parse_events(records_df, schema=SIZE_FIELDS).select("length.*"),
        [(None, 5), (2, None), (None, None), (3, None)],
    )


def test_z_score_of_exactly_three_is_not_a_spike(spark):
    def make_domain_edits(domain, last_hour_count):
        baseline = [edit(hour * HOUR, domain=domain) for hour in range(0, 24, 2)] * 4
        return baseline + [edit(DAY, domain=domain)] * last_hour_count

    spikes = domains.domain_spikes(
        make_events_df(
            spark, make_domain_edits("level", 8) + make_domain_edits("above", 9)
        )
    )
    assert_same_rows(spikes, [("above", at(DAY), 9, 2.0, 2.0, 3.5)])


def test_gap_of_exactly_thirty_minutes_continues_session(spark):
    edits = [
        edit(0),
        edit(30 * MINUTE, domain="b.example"),
        edit(HOUR + TICK, title=None),
    ]
    assert_same_rows(
        editors.editor_sessions(make_events_df(spark, edits)),
        [
            ("Ann", at(0), at(30 * MINUTE), 2, 2, 2),
            ("Ann", *[at(HOUR + TICK)] * 2, 1, 0, 1),
        ],
    )


def test_edit_war_window_includes_one_day_boundary(spark):
    def make_edits(title, last_edit_seconds):
        times = enumerate([0, 1, DAY, DAY + 1, last_edit_seconds])
        return [
            edit(seconds, title=title, user=["Ann", "Bo"][n % 2])
            for n, seconds in times
        ]

    events = make_events_df(
        spark, make_edits("War", 2 * DAY) * 2 + make_edits("Peace", 2 * DAY + TICK)
    )
    assert_same_rows(
        pages.edit_wars(events),
        [("a.example", "War", "Ann", "Bo", 3, at(DAY), at(2 * DAY))],
    )


def test_only_next_edit_by_another_user_counts_as_revert(spark):
    history = [
        ("Ann", "undo"),
        ("Bo", "Undid it"),
        ("Bo", "rv"),
        ("Ann", "undone"),
        ("Bo", "revert"),
    ]
    edits = [
        edit(n, user=user, comment=comment) for n, (user, comment) in enumerate(history)
    ]
    assert_same_rows(
        editors.undone_edits(make_events_df(spark, edits * 2)),
        [("Ann", 2, 0, 2, 1.0), ("Bo", 3, 2, 0, 0.0)],
    )


def test_category_membership_starts_and_ends_at_categorize_event_time(spark):
    def make_change(seconds, category, comment):
        return edit(seconds, type="categorize", title=category, comment=comment)

    changes = [
        make_change(10, "A", "[[:Page]] filed here!"),
        make_change(HOUR, "A", "[[:Page]] taken out"),
    ]
    changes += [
        make_change(10, "Tie", f"[[:Page]] {action}")
        for action in ("filed here", "taken out")
    ]
    changes += [
        make_change(0, "B", "[[:Page]]]] filed here"),
        make_change(DAY, "A", "[[:Page]] filed here"),
    ]
    edits = [edit(seconds) for seconds in (10 - TICK, 10, 10, HOUR, DAY + HOUR)]
    edits += [
        edit(HOUR - TICK, user=None),
        edit(20, domain="b.example"),
        edit(20, title="Page]]"),
    ]
    assert_same_rows(
        categories.category_activity(make_events_df(spark, changes * 2 + edits)),
        [
            (at(0).date(), "a.example", "A", 3, 1, 1),
            (at(DAY).date(), "a.example", "A", 1, 1, 1),
        ],
    )


def test_revision_is_missing_only_if_no_event_in_same_wiki_created_it(spark):
    def make_revision(old, new, **overrides):
        return 0, edit(new, revision={"old": old, "new": new}, **overrides)

    chain = [
        make_revision(5, 10),
        make_revision(10, 20),
        make_revision(25, 30),
        make_revision(27, 30),
        make_revision(35, 40),
        make_revision(None, 50),
    ]
    others = [
        make_revision(1, 35, type="log", title=None),
        make_revision(1, 27, domain="b.example"),
        make_revision(60, 60),
    ]
    schema = extend_schema(EVENT_SCHEMA, REVISION_FIELDS)
    events = parse_events(records(spark, *chain, *others), schema=schema)
    assert_same_rows(
        revisions.find_chain_breaks(events), [("a.example", "Page", 20, 27, 30, at(30))]
    )
