"""Test SSE frame parsing and raw file splitting against line-by-line reference implementations."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, posexplode

from changeloom.operators.frames import (
    assemble_bodies,
    filter_message_frames,
    split_frames,
)
from changeloom.operators.lines import split_payloads
from changeloom.sources.files import read_payloads, stream_captures
from changeloom.streaming.runner import (
    UNTIL_DRAINED,
    await_termination,
    start_foreach_batch,
)
from tests import awkward, support
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    "data",
    "data:",
    "event:",
    "event",
    "message",
    ":",
    " ",
    "x",
    "\n",
    "\n",
    "\r",
    "\r\n",
]
FRAGMENTS += [" ", "\x85"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=40
)
FAST_SETTINGS = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def reference_frames(body):
    frames, event_name, data_lines = [], "", []
    for line in [*re.split(r"\r\n|\n|\r", body), ""]:
        field, _, value = line.partition(":")
        if not line:
            frames += (
                [(event_name or "message", "\n".join(data_lines))] if data_lines else []
            )
            event_name, data_lines = "", []
        elif field == "event":
            event_name = value.removeprefix(" ")
        elif field == "data":
            data_lines.append(value.removeprefix(" "))
    return frames


def reference_payloads(path, content):
    if path.endswith(".json"):
        return [content] if content else []
    return [line.decode() for line in content.encode().splitlines()]


def make_numbered_df(spark, texts, column_name):
    return spark.range(1).select(posexplode(lit(texts)).alias("number", column_name))


def test_parses_all_frame_types_and_filters_messages(spark):
    body = (
        ':ok\n\nevent: message\nid: 1\ndata: {"id":1}\n\ndata: {"id":\ndata: 2}\n\n'
        'data:{"id":3}\n\nevent: ping\ndata: x\n\nevent: message\n\nevent: Message\ndata\n\n'
        'data:  two spaces\n\n\n\ndata: {"id":4'
    )
    frames_df = split_frames(make_numbered_df(spark, [body], "body"))
    assert collect_rows(frames_df) == [
        (1, "message", '{"id":1}'),
        (2, "message", '{"id":\n2}'),
        (3, "message", '{"id":3}'),
        (4, "ping", "x"),
        (5, "Message", ""),
        (6, "message", " two spaces"),
        (7, "message", '{"id":4'),
    ]
    assert [row.frame_no for row in filter_message_frames(frames_df).collect()] == [
        1,
        2,
        3,
        6,
        7,
    ]


@FAST_SETTINGS
@given(bodies=TEXTS)
def test_split_frames_matches_reference(spark, bodies):
    assert_same_rows(
        split_frames(make_numbered_df(spark, bodies, "body"), keep=["number"]),
        [
            (number, frame_no, *frame)
            for number, body in enumerate(bodies)
            for frame_no, frame in enumerate(reference_frames(body), start=1)
        ],
    )


@FAST_SETTINGS
@given(contents=TEXTS, path=st.sampled_from(["a.jsonl", "a.json", "a.JSON"]))
def test_split_payloads_matches_reference(spark, contents, path):
    files_df = make_numbered_df(spark, contents, "content").withColumn(
        "path", lit(path)
    )
    assert_same_rows(
        split_payloads(files_df, keep=["number"]),
        [
            (number, index, payload)
            for number, content in enumerate(contents)
            for index, payload in enumerate(reference_payloads(path, content))
        ],
    )


def streamed(captures_df, checkpoints):
    """Drain the capture stream and return its frames and the maximum text length of any row."""
    frames, max_lengths = [], []

    def collect_batch(batch_df, _):
        frames.extend(
            collect_rows(split_frames(assemble_bodies(batch_df)).drop("frame_no"))
        )
        max_lengths.append(batch_df.agg(F.max(length(batch_df.columns[-1]))).first()[0])

    with support.settings(
        captures_df.sparkSession, {"spark.sql.files.maxPartitionBytes": "3000"}
    ):
        await_termination(
            start_foreach_batch(captures_df, collect_batch, checkpoints, UNTIL_DRAINED),
            UNTIL_DRAINED,
        )
    return frames, max(max_lengths)


def write_capture_files(folder, bodies):
    folder.mkdir()
    for number, body in enumerate(bodies):
        (folder / f"{number}.sse").write_bytes(body.encode())
    return str(folder)


@pytest.mark.parametrize("line_end", [None, "\n", "\r\n"])
def test_streamed_frames_are_independent_of_file_split_boundaries(
    spark, tmp_path, checkpoints, line_end
):
    bodies = [row["body"] for row in awkward.tables(seed=2, size=300)["feed_captures"]]
    captures_df = stream_captures(
        spark, write_capture_files(tmp_path / "feed", bodies), line_end=line_end
    )
    expected = [frame for body in bodies for frame in reference_frames(body)]
    assert_same_rows(streamed(captures_df, checkpoints)[0], expected)


def test_large_captures_with_mixed_line_endings_are_split_into_short_rows(
    spark, tmp_path, checkpoints
):
    body = "".join(f"event: e{n}\ndata: {n}\ndata: more\n\n" for n in range(300))
    bodies = [body.replace("\n", line_end) for line_end in ("\n", "\r\n", "\r")]
    frames, max_length = streamed(
        stream_captures(spark, write_capture_files(tmp_path / "feed", bodies)),
        checkpoints,
    )
    assert_same_rows(frames, reference_frames(body) * 3)
    assert max_length < 20


def test_read_payloads_reads_raw_files_recursively(spark, tmp_path):
    files = {
        "day=1/lines.jsonl": '{"id":1}\r\n\r\n[1]\rlast line',
        "day=1/empty.jsonl": "",
        "deep/er/one.json": '{\n "id": 2\n}\n',
        "deep/er/empty.json": "",
        "blank.txt": "\n",
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content.encode())
    assert_same_rows(
        read_payloads(spark, str(tmp_path)),
        [(payload,) for item in files.items() for payload in reference_payloads(*item)],
    )
