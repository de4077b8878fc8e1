"""After any edits, the token tree's incremental count matches a full re-encode of the text."""

import os
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from changeloom.llm import token_counts
from changeloom.llm.token_counts import Tokenizer, apply_edits, count_tokens
from tests.llm.corpus import frame, edge_case_rows, random_words
from tests.support import assert_same_rows

PARTS = [
    "the",
    "'",
    "s",
    "ll",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "12",
    "é",
    "漢",
    "!",
    "😀",
]
TEXT = st.lists(st.sampled_from([*PARTS, "<|endoftext|>"]), max_size=40).map("".join)
EDIT = st.fixed_dictionaries(
    {"start": st.integers(0, 90), "length": st.integers(0, 30), "replacement": TEXT}
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def whole():
    """Return a reference token counter using the `tokenizers` library with the same vocabulary."""
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@settings(deadline=None, max_examples=400)
@given(text=TEXT, edits=st.lists(EDIT, max_size=6))
def test_counts_match_reference_after_edits_on_small_segments(
    tokenizer, whole, text, edits
):
    with mock.patch.object(token_counts, "_SEGMENT_CHARS", 3):
        columns = pa.array([text]), pa.nulls(1), pa.array([edits])
        (row,) = token_counts._count_batch_tokens(*columns, tokenizer).to_pylist()
    assert row["n_tokens_before"] == whole(text)
    for edit in edits:
        text = (
            text[: edit["start"]]
            + edit["replacement"]
            + text[edit["start"] + edit["length"] :]
        )
    assert (row["text"], row["n_tokens"]) == (text, whole(text))
    assert row["token_tree"]["chars"][1] == len(text)


def test_handles_very_long_whitespace_run(tokenizer, whole):
    text = "before" + " " * 1_200_000 + "after"
    assert tokenizer.count(text) == whole(text)


def test_applies_edits_table_to_persisted_trees(spark, tmp_path, tokenizer, whole):
    long_text = " ".join(random_words("edited", 20_000))
    rows = [(1, long_text), (2, None), (3, "gone"), *edge_case_rows()]
    count_tokens(frame(spark, rows), tokenizer).write.parquet(str(tmp_path / "counted"))
    counts_df = spark.read.parquet(str(tmp_path / "counted"))
    expected = [(*row, whole(row[1])) for row in rows]
    assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)

    edits = [(1, 2, 50_002, 1, "é"), (1, 1, 50_000, 9, "new"), (1, 1, 50_000, 9, "new")]
    edits += [(2, None, 99, None, "born"), (3, 1, -5, 99, None), (3, 2, None, 1, "x")]
    edits += [(None, 1, 0, 0, "x"), (404, 1, 0, 0, "x")]
    schema = "doc_id long, sequence int, start int, length int, replacement string"
    updated_df = apply_edits(counts_df, spark.createDataFrame(edits, schema), tokenizer)
    rows[:3] = [
        (1, f"{long_text[:50_000]}neé{long_text[50_009:]}"),
        (2, "born"),
        (3, ""),
    ]
    expected = [(*row, whole(row[1]), "theirs") for row in rows]
    assert updated_df.columns == counts_df.columns
    assert_same_rows(updated_df.select("doc_id", "text", "n_tokens", "edits"), expected)
    assert 0 < updated_df.groupBy().sum("n_recoded").first()[0] < len(long_text) / 100


def test_existing_tree_avoids_full_reencode(tokenizer):
    texts = pa.array([" ".join(random_words("edited", 20_000))])
    trees = token_counts._count_batch_tokens(
        texts, pa.nulls(1), pa.nulls(1), tokenizer
    ).field("token_tree")
    edits = pa.array([[{"start": 777, "length": 3, "replacement": "x"}]])
    with mock.patch.object(tokenizer, "count", wraps=tokenizer.count) as spy_count:
        token_counts._count_batch_tokens(texts, trees, edits, tokenizer)
    assert sum(len(call.args[0]) for call in spy_count.call_args_list) < 500


def test_no_documents(spark, tokenizer):
    assert count_tokens(frame(spark, []), tokenizer).count() == 0


def test_rebuilds_stale_or_invalid_tree(tokenizer, whole):
    def count_after_edit(text, tree):
        edits = pa.array([[{"start": 0, "length": 0, "replacement": "So "}]])
        return token_counts._count_batch_tokens(
            pa.array([text]), pa.array([tree]), edits, tokenizer
        )[0].as_py()

    text = " ".join(random_words("rewritten", 200))
    stale_tree = count_after_edit("an earlier text", None)["token_tree"]
    for tree in (
        stale_tree,
        {"chars": None, "tokens": None},
        {"chars": [], "tokens": []},
    ):
        assert count_after_edit(text, tree)["n_tokens"] == whole(f"So {text}")
