"""Test the distributed Katz backoff model against a reference model whose probabilities sum to 1."""

import functools
import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from changeloom.llm import ngrams, queries
from changeloom.llm.language_model import KatzModel, good_turing_discounts
from tests.llm.corpus import (
    frame,
    make_documents,
    edge_case_rows,
    word_ngrams,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

BEGIN, END = " begin", " end"


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for n in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in self.grams(text, n))
            self.discounts[n] = good_turing_discounts(Counter(counts.values()), 5)
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
        self.weights = functools.cache(self.weights)

    @staticmethod
    def grams(text, n):
        return word_ngrams([BEGIN] * (n - 1) + split_words(text) + [END], n)

    def discounted(self, context, count):
        return count * self.discounts[len(context) + 1][min(count, 6)]

    def weights(self, context):
        counts = self.followers[context]
        discounted_total = math.fsum(
            self.discounted(context, count) for count in counts.values()
        )
        total = counts.total() + (discounted_total == counts.total())
        lower_order_mass = math.fsum(
            self.probability(context[1:], word) for word in counts if context
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(self, context, word):
        total, backoff = self.weights(context)
        if count := self.followers[context][word]:
            return self.discounted(context, count) / total
        return backoff * (self.probability(context[1:], word) if context else 1)

    def scores(self, text):
        unigrams = self.followers[()]
        text_ngrams = self.grams(text, self.order)
        counts = [unigrams[ngram[-1]] for ngram in text_ngrams]
        smoothed_total = unigrams.total() + len(unigrams) + 1
        return (
            len(text_ngrams),
            sum(map(bool, counts)),
            math.fsum(math.log10((count + 1) / smoothed_total) for count in counts),
            math.fsum(
                math.log10(self.probability(ngram[:-1], ngram[-1]))
                for ngram in text_ngrams
            ),
        )


def skewed_words(seed, length):
    rng = random.Random(seed)
    return [f"w{int(rng.paretovariate(0.6))}" for _ in range(length)]


TRAINING_ROWS = make_documents(
    [skewed_words(n, 80) for n in range(100)] + ["always this"] * 9
)


def test_discounts_match_hand_computed_values():
    assert good_turing_discounts({1: 100, 2: 30, 3: 10}, 2) == pytest.approx(
        [1, 3 / 7, 2 / 7, 1]
    )
    for sparse_counts in ({}, {2: 5}, {1: 3}, {1: 1, 3: 9}):
        assert good_turing_discounts(sparse_counts, 2) == [1, 1, 1, 1]


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel([text for _, text in TRAINING_ROWS], 3)
    vocabulary = [*model.followers[()], "unknown"]
    for context in [
        (),
        ("w1",),
        ("always",),
        (BEGIN, BEGIN),
        ("w1", "w2"),
        ("new", "w1"),
    ]:
        assert math.fsum(
            model.probability(context, w) for w in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3])
def test_saved_model_matches_reference(spark, tmp_path, monkeypatch, order):
    training_rows = TRAINING_ROWS + edge_case_rows()
    rows = training_rows + make_documents(
        [skewed_words(-n, 40) for n in range(1, 20)] + ["always new"], 500
    )
    KatzModel.train(frame(spark, training_rows), str(tmp_path), order)
    with pytest.raises(FileExistsError):
        KatzModel.train(frame(spark, training_rows), str(tmp_path), order)

    monkeypatch.setattr(ngrams, "SHARD_TOKENS", 1000)
    scored = (
        KatzModel(spark, str(tmp_path)).score(frame(spark, rows)).drop("perplexity")
    )
    reference = ReferenceLanguageModel([text for _, text in training_rows], order)
    assert_same_rows(
        scored, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_handles_empty_corpus(spark, tmp_path):
    model = KatzModel.train(frame(spark, []), str(tmp_path))
    assert model.train_tokens == model.score(frame(spark, [])).count() == 0
    assert collect_rows(model.score(frame(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]


def test_scores_match_reference_on_sample_data(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 2
    )
    scored = queries.language_model_scores(spark, str(data_root / "sf0.001"))
    columns = "doc_id held_out train_tokens n_tokens n_known base_score score".split()
    train_tokens = model.followers[()].total()
    expected = [
        (doc_id, doc_id in held_out, train_tokens, *model.scores(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(scored.select(*columns), expected)
    assert sum(row[-1] - row[-2] for row in expected if row[1]) > 0
