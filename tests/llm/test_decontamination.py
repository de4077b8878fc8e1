"""Test contamination detection against a brute-force n-gram search."""

import numpy as np
import pyarrow as pa
import pytest

from changeloom.llm import decontamination, queries
from changeloom.llm.decontamination import drop_contaminated, find_contamination
from changeloom.llm.words import Words
from tests.llm.corpus import (
    assert_query_matches_sql,
    frame,
    make_documents,
    edge_case_rows,
    random_words,
    word_ngrams,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEM = random_words("item", 30)
BENCHMARK_ITEMS = make_documents(
    [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM[5:20],
        "One",
        "é-A",
        "la " * 12,
        "",
        "...",
        random_words("few", 200, 2),
    ],
    8,
)
BENCHMARK_ITEMS += [
    (2, None),
    (None, "same id"),
    BENCHMARK_ITEMS[0],
    (3, " ".join(random_words("long", 30_000)[-10:])),
]
TEXTS = [
    BENCHMARK_ITEM[:9],
    BENCHMARK_ITEM[9:18],
    BENCHMARK_ITEM[:10],
    "?".join(BENCHMARK_ITEM).upper(),
    [*BENCHMARK_ITEM[:12], "x", *BENCHMARK_ITEM[12:]],
]
ROWS = (
    make_documents(TEXTS + [random_words(n, 300, 2) for n in range(10)])
    + edge_case_rows()
)


def benchmark(spark, items):
    return frame(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_contamination(text):
    words = split_words(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        if length := min(len(split_words(item, WORD_PATTERN)), 10):
            item_ngrams = set(word_ngrams(split_words(item, WORD_PATTERN), length))
            for start in (
                i
                for i, ngram in enumerate(word_ngrams(words, length))
                if ngram in item_ngrams
            ):
                matched_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_contamination_matches_reference(spark, block_bytes):
    result = find_contamination(
        frame(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), 10, block_bytes
    )
    assert_same_rows(
        result.select("doc_id", "key", "n_words", "n_hit", "item_ids", "contaminated"),
        [(doc_id, "theirs", *reference_contamination(text)) for doc_id, text in ROWS],
    )


def test_empty_benchmark_leaves_rows_unchanged(spark):
    documents = frame(spark, ROWS)
    assert_same_rows(drop_contaminated(documents, benchmark(spark, [])), documents)


def test_matcher_skips_most_positions_and_handles_hash_collisions(monkeypatch):
    items = pa.table({"item_id": ["a"], "text": [" ".join(BENCHMARK_ITEM)]})
    matcher = decontamination._BenchmarkMatcher(items, 10)
    probe_counts = []
    original_suffix = decontamination._PatternIndex._suffix

    def suffix_spy(pattern_index, hashes, starts):
        probe_counts.append(len(starts))
        return original_suffix(pattern_index, hashes, starts)

    monkeypatch.setattr(decontamination._PatternIndex, "_suffix", suffix_spy)
    matcher.search(pa.array([" ".join(random_words("clean", 8000))]))
    assert sum(probe_counts) < 8000 / 7

    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    texts = pa.array([" ".join(random_words("clean", 20) + BENCHMARK_ITEM[3:14])])
    (result,) = decontamination._BenchmarkMatcher(items, 10).search(texts).to_pylist()
    assert result["spans"] == [{"start": 20, "stop": 31}]


def test_benchmark_overlap_matches_sql_with_one_udf_pass_and_no_shuffle(
    spark, sample_dir
):
    assert_query_matches_sql(spark, queries.benchmark_overlap, sample_dir)
    plan = get_executed_plan(
        queries.benchmark_overlap(spark, sample_dir).filter("contaminated")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
