"""A small edge-case dataset with many ties, boundary values, duplicates and malformed records.

All data is synthetic, including the corrupted payloads and the addresses.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from changeloom.schema import (
    ARCHIVE_SCHEMA,
    CAPTURE_SCHEMA,
    EVENT_SCHEMA,
    RECORD_SCHEMA,
)

SCHEMAS = {
    "stream_changes": EVENT_SCHEMA,
    "batch_changes": EVENT_SCHEMA,
    "topic_records": RECORD_SCHEMA,
    "feed_captures": CAPTURE_SCHEMA,
    "archive_files": ARCHIVE_SCHEMA,
}

_DOMAINS = (
    ["a.example"] * 8 + ["b.example"] * 3 + ["c.example", "A.example", " a.example", ""]
)
_TITLES = ["Hot"] * 8 + ["hot", "Café", "Café", "～", "\U0001f331", "", 'It\'s "x"']
_USERS = (
    ["Ann"] * 5 + ["Bo"] * 3 + ["ann", "", "～", "\U0001f331", "10.0.0.1", "10.0.0.1\n"]
)
_USERS += ["1:2:3:4:5:6:7:Ab", "::1"]
_COMMENTS = ["", "Undo: fix typo", "Undoing Fix FIX fix2x"]
_COMMENTS += ["a\nb\r\nc d", "back\\slash {x}?", "Köln 東京"]
_TYPES = ["edit"] * 14 + ["new", "log", "log", "categorize", "Edit", "edit "]
_INVALID_TIMESTAMPS = ["", "unknown", "1741000000", "2025-02-30T10:00:00Z"]
_EXTREME_TIMESTAMPS = [
    "1969-12-31T23:59:58.25Z",
    "1969-12-31T23:30:00Z",
    "2037-08-09T01:00:00Z",
]
_LINE_ENDINGS = ["\n", "\r\n", "\r"]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp biased toward half-hour boundaries (+/- 1 microsecond) and one short burst."""
    if rng.random() < 0.2:
        burst_start = datetime(2025, 3, 16, 23, 59, tzinfo=UTC)
        return burst_start + timedelta(seconds=10 * rng.randrange(14))
    day = datetime(2025, 3, rng.choice([2, 3, 9, 10, 16, 17, 18, 31]), tzinfo=UTC)
    minutes = rng.choice([30 * rng.randrange(-4, 5), rng.randrange(1440)])
    return day + timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 0, -1, 1]))


def _format_timestamp(rng: random.Random, timestamp: datetime) -> str:
    naive = timestamp.replace(tzinfo=None)
    localized = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([330, -480, -30])))
    )
    edge_cases = [
        localized.isoformat(),
        str(naive),
        f" {naive.isoformat()}Z\n",
        str(naive.date()),
    ]
    edge_cases += [rng.choice(_INVALID_TIMESTAMPS), rng.choice(_EXTREME_TIMESTAMPS)]
    return rng.choice(edge_cases) if rng.random() < 0.2 else f"{naive.isoformat()}Z"


def _make_event(rng: random.Random, index: int) -> dict:
    def inject_nulls(fields: dict) -> dict:
        return {
            name: None if rng.random() < 0.03 else value
            for name, value in fields.items()
        }

    event_time = _random_timestamp(rng)
    domain = rng.choice(_DOMAINS)
    cluster_id = rng.randrange(12) if rng.random() < 0.4 else None
    meta = {
        "id": f"e{index}",
        "dt": _format_timestamp(rng, event_time),
        "domain": domain,
    }
    event = inject_nulls(
        {
            "meta": inject_nulls(meta),
            "id": rng.choice([0, 65536, 2**32]) + rng.randrange(-150, 150),
            "type": rng.choice(_TYPES),
            "namespace": rng.choice([0, 0, 0, 1]),
            "title": (
                rng.choice(_TITLES)
                if cluster_id is None
                else f"P{cluster_id}-{rng.randrange(5)}"
            ),
            "comment": rng.choice(_COMMENTS),
            "timestamp": int(event_time.timestamp())
            + rng.choice([0, 60, 61, -60, -61, -(2**62)]),
            "user": (
                rng.choice(_USERS)
                if cluster_id is None
                else f"U{3 * cluster_id + rng.randrange(5)}"
            ),
            "bot": rng.random() < 0.1,
            "server_name": rng.choice([domain] * 9 + ["mirror.example"]),
            "wiki": rng.choice(["awiki", "bwiki", "Awiki"]),
        }
    )
    return (
        event | _make_category_change(index) if event["type"] == "categorize" else event
    )


def _make_category_change(seed: int) -> dict:
    rng = random.Random(seed)
    action = rng.choice(
        ["filed here"] * 3 + ["taken out", "filed here\ntoo", "]] filed here", ""]
    )
    return {"comment": f"[[:{rng.choice(_TITLES)}]] {action}"}


def _make_revision(event: dict) -> dict:
    rng = random.Random(str(event.get("meta")))
    new_id = rng.randrange(60_000, 70_000)
    return {
        "old": rng.choice([new_id - 1, new_id - 3, new_id, None, str(new_id - 1)]),
        "new": new_id,
    }


def _simulate_deliveries(rng: random.Random, events: list[dict]) -> list[dict]:
    """Return the events shuffled with exact duplicates, modified duplicates and all-null rows."""
    duplicates = rng.choices(events, k=len(events) // 10) + [events[0]] * 20
    nullable_fields = ["comment", "user", "bot"]
    modified = [
        event | {rng.choice(nullable_fields): None}
        for event in rng.choices(events, k=40)
    ]
    rows = [*events, *duplicates, *modified, {}, {}, {"meta": {}}]
    return rng.sample(rows, len(rows))


def _make_payload(rng: random.Random, event: dict) -> str:
    extra_fields = {
        "minor": rng.choice([True, False, "yes", None]),
        "length": rng.choice(
            [{"old": 7, "new": rng.randrange(99)}, {"old": "7", "new": 1}, 3]
        ),
        "revision": _make_revision(event),
        "log_type": rng.choice(["move", "move", "Move"]),
        "log_params": rng.choice([{"target": rng.choice(_TITLES)}] * 4 + [[], {}]),
    }
    schema_mismatches = [
        {"id": "7"},
        {"id": 1.5},
        {"bot": "true"},
        {"meta": "x"},
        {"title": 12},
    ]
    schema_mismatches += [{"namespace": 2**40}, {"it's": "7"}]
    payload = (
        event
        | extra_fields
        | (rng.choice(schema_mismatches) if rng.random() < 0.05 else {})
    )
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    edge_cases = [
        "",
        "null",
        "{}",
        "nope",
        f"[{text}]",
        text[:-9],
        f" {text} tail}}",
        "{'type':'edit'}",
    ]
    edge_cases += ['{"type": 1, ' + text[1:], json.dumps(payload, indent=1)]
    edge_cases += [
        text[: text.find(key) + len(key)] for key in ('"domain":', '"new":', '"target"')
    ]
    return rng.choice(edge_cases) if rng.random() < 0.08 else text


def _records(rng: random.Random, events: list[dict]) -> list[dict]:
    offsets = [65_400, 0, 5 * 10**9]
    record_time = datetime(2025, 3, 26, 20, tzinfo=UTC)
    records = []
    for event in _simulate_deliveries(rng, events):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 30 + [3, 65_536])
        record_time += timedelta(seconds=rng.choice([0, 1, 30, 30.000001, 95, -20]))
        value = _make_payload(rng, event).encode()
        invalid_values = [None, b"\xff\x00", value.replace(b"typo", b"\xff?")]
        records.append(
            {
                "record_offset": offsets[partition],
                "partition_id": partition,
                "topic": "changes",
                "record_time": record_time,
                "value": rng.choice(invalid_values) if rng.random() < 0.05 else value,
            }
        )
    return records


def _make_capture(rng: random.Random, events: list[dict]) -> str:
    lines = [":connected", ""]
    for event in events:
        sse_fields = [
            [],
            [],
            ["event: message"],
            ["event:ping"],
            ["event: ping", "event"],
            ["id: 4"],
        ]
        lines += rng.choice(
            [*sse_fields, ["event:  message"], ["database: x", ": data: y"]]
        )
        lines += [f"data: {line}" for line in _make_payload(rng, event).split("\n")]
        lines += rng.choice(
            [[""], [""], ["", "", ""], ["data", ""], ["", "event: lonely", ""]]
        )
    return (
        rng.choice(_LINE_ENDINGS).join(lines)[: -rng.randrange(1, 6)] if events else ""
    )


def _make_archive_file(rng: random.Random, file_id: int, events: list[dict]) -> dict:
    is_single_json = file_id % 4 == 0
    line_ending = rng.choice(_LINE_ENDINGS)
    content = line_ending.join(
        _make_payload(rng, event)
        for event in (events[:1] if is_single_json else events)
    )
    return {
        "file_id": file_id,
        "path": f"raw/{file_id}.json" if is_single_json else f"raw/{file_id}.jsonl",
        "landed_at": datetime(2025, 3, rng.choice([22, 23, 29]), tzinfo=UTC),
        "content": content + line_ending * rng.randrange(3),
    }


def tables(seed: int, size: int = 3000) -> dict[str, list[dict]]:
    """Generate rows for each table. Events overlap across tables, as they do in the real sources."""
    rng = random.Random(seed)
    events = [_make_event(rng, index) for index in range(size)]

    def slice_events(start: float, end: float) -> list[dict]:
        return events[int(start * size) : int(end * size)]

    def sample_events() -> list[dict]:
        return rng.choices(slice_events(0.5, 0.8), k=rng.choice([0, 1, 25]))

    opened_at = datetime(2025, 3, 29, tzinfo=UTC)
    return {
        "stream_changes": _simulate_deliveries(rng, slice_events(0, 0.7)),
        "batch_changes": rng.sample(
            _simulate_deliveries(rng, slice_events(0.6, 0.8)), size // 6
        ),
        "topic_records": _records(rng, slice_events(0.6, 1)),
        "feed_captures": [
            {
                "capture_id": capture_id,
                "opened_at": opened_at,
                "body": _make_capture(rng, sample_events()),
            }
            for capture_id in range(20)
        ],
        "archive_files": [
            _make_archive_file(rng, file_id, sample_events()) for file_id in range(30)
        ],
    }


def write_rows(path: Path | str, table: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_dataset(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write a dataset directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)
