"""Repeated passages are removed from later documents, and all other text is preserved."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from changeloom.llm import queries
from changeloom.llm.passages import _verified, drop_repeated_passages
from changeloom.plans.lineage import ScratchSpace
from tests.llm.corpus import (
    replace_words,
    frame,
    make_documents,
    edge_case_rows,
    random_words,
    word_ngrams,
    split_words,
)
from tests.support import collect_rows

SHARED = random_words("shared", 160)
SPLIT = random_words("split", 55)
CASES = {
    "first": (SHARED, 0),
    "exact": (SHARED, 160),
    "just long enough": (SHARED[20:70], 50),
    "too short": (SHARED[20:69], 0),
    "other case": ([word.upper() for word in SHARED], 160),
    "one word in fifty replaced": (replace_words(SHARED, 30, 79, 128), 160),
    "a word added": ([*SHARED[:40], "new", *SHARED[40:80]], 81),
    "a word left out": (SHARED[:40] + SHARED[41:81], 80),
    "one word in eight replaced": (replace_words(SHARED, *range(0, 160, 8)), 0),
    "repeats itself": (random_words("self", 60) * 2, 0),
    "has the start first": (SPLIT[:35], 0),
    "has the end first": (SPLIT[25:], 0),
    "has all of it first": (SPLIT, 0),
    "has all of it again": (SPLIT, 55),
}


def exact_repeats(rows):
    """Yield, per row, the word positions in 50-grams that also occur under a smaller doc_id."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(split_words(text), 50):
            first_doc_ids.setdefault(hash(ngram), doc_id)
    for doc_id, text in rows:
        ngrams = enumerate(
            word_ngrams(split_words(text), 50) if doc_id is not None else []
        )
        yield {
            n + k
            for n, ngram in ngrams
            if first_doc_ids[hash(ngram)] < doc_id
            for k in range(50)
        }


def reference_repeated_words(words, source_words):
    """Return the word positions in passages repeated from the source, comparing all 50-word windows."""
    shingles = word_ngrams(words, 5)
    source_shingles = word_ngrams(source_words, 5)
    source_windows = [set(window) for window in word_ngrams(source_shingles, 46)]
    match_starts = (
        n
        for n, window in enumerate(map(set, word_ngrams(shingles, 46)))
        if any(
            5 * len(window & other) >= 4 * len(window | other)
            for other in source_windows
        )
    )
    positions = sorted(
        {
            n + k
            for n in match_starts
            for k in range(46)
            if shingles[n + k] in source_shingles
        }
    )
    return (
        set(range(positions[0], positions[-1] + 5))
        if positions and positions[-1] - positions[0] >= 45
        else set()
    )


def removed_words(spark, texts):
    cleaned_df = drop_repeated_passages(frame(spark, make_documents(texts))).select(
        "doc_id", "passages"
    )
    return {doc_id: covered(passages) for doc_id, passages in cleaned_df.collect()}


def covered(passages):
    return {n for passage in passages for n in range(passage["start"], passage["stop"])}


@pytest.fixture(scope="module")
def cleaned(spark):
    texts = [
        random_words(name, 30) + words + random_words([name], 30)
        for name, (words, _) in CASES.items()
    ]
    duplicates = [random_words(n, 5) + SHARED[:60] for n in range(300)]
    rows = (
        make_documents(texts + duplicates)
        + make_documents(["has the id of a longer text"] * 2, 100)
        + edge_case_rows()
    )
    return drop_repeated_passages(frame(spark, rows)).toArrow().to_pylist()


@pytest.mark.parametrize("name", CASES)
def test_removes_expected_words_for_each_case(cleaned, name):
    (row,) = (row for row in cleaned if row["doc_id"] == list(CASES).index(name))
    assert row["n_removed"] == CASES[name][1]
    padding = " ".join(random_words(name, 30) + random_words([name], 30))
    assert row["kept_text"] == (padding if row["n_removed"] else row["text"])


def test_removes_all_exact_repeats_and_reports_consistent_counts(cleaned):
    assert len(cleaned) == len(CASES) + 302 + len(edge_case_rows())
    for row, exact in zip(
        cleaned, exact_repeats([(r["doc_id"], r["text"]) for r in cleaned])
    ):
        words, removed = split_words(row["text"]), covered(row["passages"])
        assert exact <= removed and (exact == removed or row["doc_id"] < len(CASES))
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["key"] == row["tokens"] == "theirs"
        assert split_words(row["kept_text"]) == [
            w for n, w in enumerate(words) if n not in removed
        ]
        assert removed or row["kept_text"] == row["text"]


def test_removes_near_duplicates_whose_shingles_first_occur_in_fragments(spark):
    texts, duplicate_ids = [], []
    for passage, fragment_repeats in (
        (SPLIT, 1),
        (random_words("quoted often", 55), 300),
    ):
        parts = [passage[:35], passage[25:]] * fragment_repeats + [
            passage,
            replace_words(passage, 30),
        ]
        texts += [
            random_words(n, 30) + part + random_words([n], 30)
            for n, part in enumerate(parts, len(texts))
        ]
        duplicate_ids.append(len(texts) - 1)
    expected = {
        n: reference_repeated_words(texts[n], texts[n - 1]) for n in duplicate_ids
    }
    assert [len(words) for words in expected.values()] == [55, 55]
    assert {
        n: words for n, words in removed_words(spark, texts).items() if words
    } == expected


def make_shifted_copies(pair_count, around=30):
    """Build pairs of a minimum-length passage and a copy, alternately inserting or deleting a word."""
    texts = []
    for n in range(pair_count):
        longer = random_words(f"shifted {n}", 51)
        pair = [longer[:25] + longer[26:], longer]
        texts += pair[::-1] if n % 2 else pair
    return [
        random_words(n, around) + words + random_words([n], around)
        for n, words in enumerate(texts)
    ]


def test_inserted_or_deleted_word_does_not_split_votes(spark):
    texts = make_shifted_copies(400)
    expected = {
        n: reference_repeated_words(texts[n], texts[n - 1])
        for n in range(1, len(texts), 2)
    }
    actual = {n: words for n, words in removed_words(spark, texts).items() if words}
    assert all(expected.values()) and all(
        words == expected[n] for n, words in actual.items()
    )
    assert len(actual) >= 0.97 * len(expected)


def test_detects_shifted_copies_without_neighbouring_windows(spark):
    texts = make_shifted_copies(400, around=0)
    expected = {
        n: reference_repeated_words(texts[n], texts[n - 1])
        for n in range(1, len(texts), 2)
    }
    actual = {n: words for n, words in removed_words(spark, texts).items() if words}
    assert all(expected.values())
    assert all(len(words) >= 50 and words <= expected[n] for n, words in actual.items())
    assert len(actual) >= 0.97 * len(expected)


def test_frequent_passage_does_not_trigger_all_pairs_comparison(spark):
    texts = [
        [f"before{n // 2}", *SHARED[:48], f"after{(n + 1) // 2}"] for n in range(300)
    ]
    candidate_counts = []

    def spy_verified(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return _verified(candidates_df, *args)

    with mock.patch("changeloom.llm.passages._verified", spy_verified):
        actual = removed_words(
            spark, [*texts, replace_words(texts[250], 25), texts[200]]
        )
    all_positions = set(range(50))
    assert {n: words for n, words in actual.items() if words} == {
        300: all_positions,
        301: all_positions,
    }
    assert sum(candidate_counts) < 10 * len(texts)


def test_long_duplicates_are_not_materialised_as_one_row_per_window(spark):
    texts = [random_words(n // 2, 5000) for n in range(20)]
    original_keep, row_counts = ScratchSpace.keep, []

    def spy_keep(scratch, df):
        materialised_df = original_keep(scratch, df)
        row_counts.append(materialised_df.count())
        return materialised_df

    with mock.patch.object(ScratchSpace, "keep", spy_keep):
        actual = removed_words(spark, texts)
    assert actual == {n: set(range(5000 * (n % 2))) for n in range(len(texts))}
    assert max(row_counts) < 10 * len(texts)


def test_int32_and_negative_ids_preserve_type_and_order(spark):
    rows = [(doc_id, " ".join(SHARED)) for doc_id in (7, -3)]
    result_df = drop_repeated_passages(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    result_df = result_df.select("doc_id", "n_removed", "passages.source_id")
    assert dict(result_df.dtypes)["source_id"] == "array<int>"
    assert sorted(map(tuple, result_df.collect())) == [(-3, 0, []), (7, 160, [-3])]


def test_no_documents(spark):
    assert drop_repeated_passages(frame(spark, [])).count() == 0


def test_passage_removal_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    passages_by_doc = dict(
        collect_rows(
            queries.passage_removal(spark, sample_dir).select("doc_id", "passages")
        )
    )
    assert 50 < sum(map(bool, passages_by_doc.values())) < len(texts) / 2
    for (doc_id, text), exact in zip(texts.items(), exact_repeats(texts.items())):
        assert exact <= covered(passages_by_doc[doc_id])
        for passage in passages_by_doc[doc_id]:
            shingles = set(
                word_ngrams(split_words(text)[passage["start"] : passage["stop"]], 5)
            )
            source_shingles = set(
                word_ngrams(split_words(texts[passage["source_id"]]), 5)
            )
            assert passage["source_id"] < doc_id and len(
                shingles & source_shingles
            ) >= 0.8 * len(shingles)
