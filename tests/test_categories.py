"""Test exact counts for hot pages in many categories, without edit-by-category join fan-out."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from changeloom.reports.categories import category_activity
from tests.support import assert_same_rows, event, make_events_df, collect_with_metric

START = datetime(2025, 3, 3)


def feed(spark, edits, category_changes):
    def format_timestamp(minute):
        return (START + timedelta(minutes=minute)).isoformat()

    events = [
        event(format_timestamp(minute), title=title, user=user)
        for minute, title, user in edits
    ]
    for minute, removed, title, category in category_changes:
        comment = f"[[:{title}]] {'taken out' if removed else 'filed here'}"
        events.append(
            event(
                format_timestamp(minute),
                type="categorize",
                title=category,
                comment=comment,
            )
        )
    return make_events_df(spark, events)


def reference_category_activity(edits, category_changes):
    grouped_edits, category_changes = defaultdict(list), sorted(category_changes)
    for minute, title, user in edits:
        latest = {
            name: removed
            for time, removed, page, name in category_changes
            if page == title and time <= minute
        }
        day = (START + timedelta(minutes=minute)).date()
        for category in (name for name, removed in latest.items() if not removed):
            grouped_edits[day, "a.example", category].append((title, user))
    return [
        (
            *key,
            len(rows),
            len({row[0] for row in rows}),
            len({row[1] for row in rows} - {None}),
        )
        for key, rows in grouped_edits.items()
    ]


def test_hot_page_edits_do_not_fan_out_by_category(spark):
    edits = [(n, "Busiest", f"U{n % 1100}") for n in range(1400)]
    edits += [
        (1440 + n, title, f"U{n + len(title)}")
        for n in range(500)
        for title in ("A", "Bb")
    ]
    category_changes = [
        (n, False, title, f"C{n}")
        for n in range(200)
        for title in ("Busiest", "A", "Bb")
    ]
    events = feed(spark, edits, category_changes)
    rows, output_row_counts = collect_with_metric(
        lambda: category_activity(events), "numOutputRows"
    )
    assert_same_rows(rows, reference_category_activity(edits, category_changes))
    assert max(output_row_counts) < 5 * (len(edits) + len(category_changes))


def test_counts_distinct_editors_across_pages_with_changing_membership(spark):
    rng = random.Random(1)
    titles = ["A"] * 30 + ["B"] * 20 + ["C"] * 12 + [f"Quiet{n}" for n in range(8)]
    users = [None] * 20 + [f"U{n}" for n in range(700)]
    minutes = range(0, 2 * 1440, 5)
    edits = [tuple(map(rng.choice, (minutes, titles, users))) for _ in range(5000)]
    choices = minutes, [False, False, True], titles, [f"C{n}" for n in range(30)]
    category_changes = [tuple(map(rng.choice, choices)) for _ in range(300)]
    edits += [(7, "Nameless", None)] * 200
    category_changes += [(0, False, "Nameless", "Alone"), (0, False, "Nameless", "C0")]
    assert_same_rows(
        category_activity(feed(spark, edits, category_changes)),
        reference_category_activity(edits, category_changes),
    )
