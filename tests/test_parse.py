"""Tests for parsing payloads into events. The malformed payloads are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from changeloom.operators import queries
from changeloom.operators.parse import flatten_meta, parse_events
from changeloom.schema import EVENT_SCHEMA, FLAT_FIELDS, SIZE_FIELDS, extend_schema
from changeloom.sources.queries import topic_stream_scan
from tests.support import assert_same_rows

EXTENDED_SCHEMA = extend_schema(EVENT_SCHEMA, SIZE_FIELDS)

MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "nope",
    "null",
    "7",
    '"text"',
    '[{"id":1}]',
    '{"id":1,"type":"edit"',
]
MALFORMED_PAYLOADS += [
    '{"type":"edit","meta":{"id":"a",}}',
    '{"type":"edit","title":"a\nb"}',
]
PARSEABLE_PAYLOADS = {
    "{}": {},
    '{"id":1,"extra":2}': {"id": 1},
    '{"id":"7","type":"edit"}': {"type": "edit"},
    '{"id":1.5,"type":"edit"}': {"type": "edit"},
    '{"id":[1,{"a":2}],"type":"edit"}': {"type": "edit"},
    '{"namespace":3000000000,"type":"edit"}': {"type": "edit"},
    '{"bot":"true","type":"edit"}': {"type": "edit"},
    '{"meta":"x","type":"edit"}': {"type": "edit"},
    '{"length":{"old":"1","new":2}}': {"length": {"new": 2}},
    '{"title":12,"user":true,"wiki":[1]}': {
        "title": "12",
        "user": "true",
        "wiki": "[1]",
    },
    '{"Type":"edit"}': {},
    '{"id":1,"id":2}': {"id": 2},
    '{"id":1,"id":null}': {},
    '{"id":1,"id":"1","bot":true,"bot":0,"namespace":-0}': {"namespace": 0},
    '{"id":"x","id":2,"bot":false}': {"id": 2, "bot": False},
    '{"meta":{"id":"a"},"meta":"{}","title":"it\'s \\"x\\""}': {"title": 'it\'s "x"'},
    ' \n{"id":\n1} tail': {"id": 1},
    "{'id':1}": {"id": 1},
    '{"title":"Köln 東京 \\ud83c\\udf31"}': {"title": "Köln 東京 \U0001f331"},
}


def parse_non_null_fields(spark, payloads, value_type="string"):
    """Parse each payload and return the non-null fields of its event."""
    records = spark.createDataFrame(
        [(payload,) for payload in payloads], f"value {value_type}"
    )
    return [
        json.loads(row)
        for row in parse_events(records, schema=EXTENDED_SCHEMA).toJSON().collect()
    ]


def test_complete_event_preserves_all_values(spark):
    complete_event = {
        "meta": {"id": "e1", "dt": "2025-03-03T10:00:00Z", "domain": "a.example"},
        "id": 5_000_000_000,
        "type": "edit",
        "namespace": 4,
        "title": "Some page",
        "comment": "",
        "timestamp": 1740996000,
        "user": "Ann",
        "bot": False,
        "server_name": "b.example",
        "wiki": "awiki",
    }
    assert parse_non_null_fields(spark, [json.dumps(complete_event, indent=2)]) == [
        complete_event
    ]


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_each_payload_produces_exactly_one_event(spark, kind):
    texts = [*MALFORMED_PAYLOADS, *PARSEABLE_PAYLOADS]
    payloads = (
        texts if kind == "string" else [None, *(text.encode() for text in texts[1:])]
    )
    assert parse_non_null_fields(spark, payloads, kind) == [{}] * len(
        MALFORMED_PAYLOADS
    ) + list(PARSEABLE_PAYLOADS.values())


def test_truncated_payload_parses_to_all_nulls(spark):
    text = (
        '{"type":"edit","id":"7","meta":{"id":"\\u00e9","dt":null,"x":[{"a":true}],"domain":"d"},'
        '"title":{"a":[1]},"bot":false,"length":{"old":12,"new":-3.5},"revision":{"old":1}}'
    )
    assert parse_non_null_fields(spark, [text[:end] for end in range(len(text))]) == [
        {}
    ] * len(text)


def test_invalid_bytes_decode_to_replacement_characters(spark):
    payloads = [b'{"title":"a\xffb"}', b"\xff\x00"]
    assert parse_non_null_fields(spark, payloads, "binary") == [{"title": "a�b"}, {}]


def test_record_columns_are_dropped_unless_kept(spark):
    records = spark.range(1).select(lit("{}").alias("value"), lit(3).alias("offset"))
    assert parse_events(records).schema == EVENT_SCHEMA
    assert flatten_meta(parse_events(records, keep=["offset"])).columns == [
        "offset",
        *FLAT_FIELDS,
    ]


@pytest.mark.parametrize("query", [queries.payload_decode, topic_stream_scan])
def test_value_decoding_matches_python(spark, awkward_dir, query):
    expected = [
        (record["partition_id"], record["record_offset"])
        + (
            (None, None)
            if value is None
            else (value.decode(errors="replace"), len(value))
        )
        for record in pq.read_table(f"{awkward_dir}/topic_records.parquet").to_pylist()
        for value in [record["value"]]
    ]
    assert_same_rows(query(spark, awkward_dir).drop("topic", "record_time"), expected)
