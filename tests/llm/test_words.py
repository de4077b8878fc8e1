"""Vectorised code for words, shingles and compact windows matches naive reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from changeloom.llm.arrays import sizes_to_offsets, split_by_offsets, mix64
from changeloom.llm.compact_windows import CartesianTrees, find_compact_windows
from changeloom.llm.rows import pieces
from changeloom.llm.words import Words
from tests.llm.corpus import word_ngrams, split_words

PARTS = st.sampled_from(
    ["a", "A", "b", "é", "É", "\0", " ", "\n", "\v", " ", "abcdefgh"]
)
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=30).map("".join), max_size=6)


def assert_same_equivalence_classes(values: list, hashes: list) -> None:
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_words_and_shingles_match_reference(texts, shingle_size):
    words = Words(pa.array(texts, pa.string()))
    expected_words = [split_words(text) for text in texts]
    all_words = [word.encode() for doc in expected_words for word in doc]
    assert words.counts.tolist() == [len(doc) for doc in expected_words]
    assert words.spelled(np.arange(len(all_words))).to_pylist() == all_words
    assert_same_equivalence_classes(all_words, words.hashes().tolist())
    shingles = [
        word_ngrams(doc, shingle_size) or [tuple(doc)] * bool(doc)
        for doc in expected_words
    ]
    hashes, offsets = words.shingles(shingle_size)
    assert np.diff(offsets).tolist() == [len(doc) for doc in shingles]
    assert_same_equivalence_classes(
        [shingle for doc in shingles for shingle in doc], hashes.tolist()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 12), max_size=60), st.integers(2, 7))
def test_compact_windows_match_sliding_window_minima(values, width):
    hashes = np.pad(np.array(values, np.uint64), width)
    actual = [
        (start, hashes[centre])
        for centre, first, stop in zip(*find_compact_windows(hashes, width))
        for start in range(first, stop)
    ]
    minima = enumerate(map(min, word_ngrams(hashes.tolist(), width)))
    assert actual == [(start, min_hash) for start, min_hash in minima if min_hash]


def test_windows_are_bounded_in_number_and_respect_text_boundaries():
    offsets = sizes_to_offsets([20_000, 0, 30, 5_000])
    tokens = mix64(np.minimum(np.arange(1, offsets[-1] + 1, dtype=np.uint64), 20_030))
    trees = CartesianTrees(tokens, offsets, 46, 2)
    distinct, empty, short, constant = trees.windows().to_pylist()
    signatures = [window["signature"] for window in distinct + constant]
    assert sorted(trees.signatures().view(np.int64)) == sorted(signatures)
    assert (
        len(distinct) < 2 * 2.2 * 20_000 / 46
        and len(constant) == 2
        and empty == short == []
    )
    for windows, doc_tokens in zip(
        (distinct, constant), split_by_offsets(tokens, offsets)[::3]
    ):
        assert sum(window["stop"] - window["start"] for window in windows) == 2 * (
            len(doc_tokens) - 45
        )


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 5000, None, "b", "c" * 900, "d" * 900, ""])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in pieces(texts, 1000)]
    assert len(chunks) > 2 and sum(chunks, []) == texts.to_pylist()
