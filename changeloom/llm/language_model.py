"""An n-gram language model with Katz backoff, for training on and scoring a whole corpus.

A word seen r times after a context has probability d(r) r / total(context), where d is the
Good-Turing discount. Any other word gets backoff(context) times its lower-order probability, with
the backoff weight chosen so that the probabilities sum to exactly 1. The probability mass
discounted from unigrams is assigned to the unknown word. No n-grams are pruned.

Counts above the discount limit are considered reliable and are not discounted. A context with only
such counts would leave no mass for unseen words, so its total is incremented by one.
"""

from __future__ import annotations

import functools
import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit

from changeloom.llm.arrays import flatten_list_array
from changeloom.llm.bucketed import bucket_count, read_buckets, write_buckets
from changeloom.llm.ngrams import (
    BEGIN,
    SHARD_TOKENS,
    Chunk,
    Corpus,
    Entries,
    lookup_ngram_values,
)
from changeloom.llm.shards import partition_by_shard, sum_by_hash
from changeloom.plans.lineage import ScratchSpace, materialize
from changeloom.sources.storage import StoragePath

_COUNTS_SCHEMA = "shard long, hash array<long>, count array<long>"
_BACKOFF_SCHEMA = f"{_COUNTS_SCHEMA}, total array<long>, log_backoff array<double>"
_CONTEXT_SUMS_SCHEMA = "shard long, hash array<long>, seen array<long>, freed array<double>, covered array<double>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_SHARDS_PER_BUCKET = 4


def good_turing_discounts(
    count_of_counts: Mapping[int, int], limit: int
) -> list[float]:
    """Compute Katz's d(r) for r from 0 to ``limit + 1`` from the number of n-grams with each count.

    A count is left undiscounted if sparse data puts its estimated discount outside (0, 1).
    """
    discounts = [1.0] * (limit + 2)
    correction = (
        (limit + 1)
        * count_of_counts.get(limit + 1, 0)
        / (count_of_counts.get(1) or math.nan)
    )
    for count in range(1, limit + 1):
        if count_of_counts.get(count) and correction < 1:
            adjusted_count = (
                (count + 1) * count_of_counts.get(count + 1, 0) / count_of_counts[count]
            )
            discount = (adjusted_count / count - correction) / (1 - correction)
            discounts[count] = discount if 0 < discount < 1 else 1.0
    return discounts


@dataclass(frozen=True)
class _ModelSummary:
    """Model state other than the n-gram tables. ``freed`` is the mass discounted from unigrams."""

    shards: int
    buckets: int
    tokens: int
    vocabulary: int
    freed: float
    discounts: list[list[float]]

    def _discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts, mode="clip")

    def probabilities(self, entries: list[Entries], order: int) -> np.ndarray:
        """Return the probability of each token given the preceding ``order - 1`` tokens."""
        counts = entries[order - 1]["count"]
        discounted = counts * self._discount(order, counts)
        if order == 1:
            total = self.tokens + (not self.freed)
            return np.where(counts > 0, discounted, self.freed or 1) / total
        context = entries[order - 2]
        probs = self.probabilities(entries, order - 1)
        probs[1:] *= np.exp(context["log_backoff"][:-1])
        np.divide(
            discounted[1:], context["total"][:-1], out=probs[1:], where=counts[1:] > 0
        )
        return probs

    def context_sums(self, chunk: Chunk, entries: list[Entries]) -> pa.Table:
        """Sum a chunk's tokens, discounted mass and covered lower-order mass per context.

        An n-gram with count r contributes 1/r of its value per occurrence, so it is counted exactly
        once across the corpus.
        """
        order = len(entries)
        positions = np.flatnonzero(chunk.predicted)
        counts = entries[-1]["count"][positions]
        contexts, context_indices = chunk.indexed(order - 1)
        sum_by_context = functools.partial(
            np.bincount, context_indices[positions - 1], minlength=len(contexts)
        )
        return partition_by_shard(
            contexts,
            self.shards,
            seen=sum_by_context(),
            freed=sum_by_context(1 - self._discount(order, counts)),
            covered=sum_by_context(
                self.probabilities(entries, order - 1)[positions] / counts
            ),
        )

    def with_backoff(self, counts: pa.Table, context_sums: pa.Table) -> pa.Table:
        """Add each n-gram's context total and log backoff weight to one shard of counts."""
        ngrams = flatten_list_array(counts["hash"]).view(np.uint64)
        seen, freed_mass, covered_mass = lookup_ngram_values(
            ngrams, *sum_by_hash(context_sums, ["seen", "freed", "covered"])
        )
        total = seen.astype(np.int64) + (freed_mass == 0)
        unseen_mass = np.maximum(1 - covered_mass, np.finfo(float).eps)
        log_backoff = np.log(
            np.where(freed_mass == 0, 1, freed_mass) / total / unseen_mass
        )
        count = flatten_list_array(counts["count"])
        return partition_by_shard(
            ngrams, self.shards, count=count, total=total, log_backoff=log_backoff
        )

    def scores(self, chunk: Chunk, entries: list[Entries]) -> pa.Table:
        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.where(chunk.predicted, values, 0), chunk.bounds[:-1]
            )

        counts = entries[0]["count"]
        smoothed_probs = (counts + 1) / (self.tokens + self.vocabulary + 1)
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_tokens": np.diff(chunk.bounds) - 1,
                "n_known": sum_by_document(counts > 0),
                "base_score": sum_by_document(np.log10(smoothed_probs)),
                "score": sum_by_document(
                    np.log10(self.probabilities(entries, len(entries)))
                ),
            }
        )


def _count_ngrams(corpus: Corpus, order: int, num_shards: int) -> DataFrame:
    """Count the n-grams of one order. ``BEGIN`` only appears as a context, so its count is 0."""

    def count_chunk(chunk: Chunk) -> pa.Table:
        ngrams, counts = np.unique(chunk.ngrams(order), return_counts=True)
        return partition_by_shard(
            ngrams, num_shards, count=np.where(ngrams == BEGIN, 0, counts)
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        ngrams, (counts,) = sum_by_hash(partial_counts, ["count"])
        return partition_by_shard(ngrams, num_shards, count=counts.astype(np.int64))

    return (
        corpus.map(count_chunk, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )


def _summarise(
    tables: list[DataFrame], num_shards: int, num_buckets: int, limit: int
) -> _ModelSummary:
    def collect_histogram(table: DataFrame) -> list:
        counts = table.select(explode("count").alias("r")).filter(col("r") > 0)
        by_count = counts.groupBy(least("r", lit(limit + 2)))
        return by_count.agg(F.count("r"), F.sum("r")).collect()

    histograms = [collect_histogram(table) for table in tables]
    discounts = [
        good_turing_discounts({r: n for r, n, _ in rows}, limit) for rows in histograms
    ]
    unigram_bins = sorted(histograms[0])
    freed_mass = sum(
        num_tokens * (1 - discounts[0][r])
        for r, _, num_tokens in unigram_bins
        if r <= limit
    )
    num_tokens = sum(row[2] for row in unigram_bins)
    vocab_size = sum(row[1] for row in unigram_bins)
    return _ModelSummary(
        num_shards, num_buckets, num_tokens, vocab_size, freed_mass, discounts
    )


class KatzModel:
    """A Katz backoff model saved by ``train`` in ``folder``: a summary and a bucketed table per order.

    Text is split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
    Null or empty text has only the end token, and texts may be of any length. Duplicate rows and
    rows with a null id are each counted and scored. Scoring empty input returns no rows; training
    on it gives a model that treats every token as the unknown word, with probability 1.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._summary = _ModelSummary(
            **json.loads((StoragePath(spark, folder) / "model.json").read_text())
        )
        self.order, self.train_tokens = (
            len(self._summary.discounts),
            self._summary.tokens,
        )
        schemas = [_BACKOFF_SCHEMA] * (self.order - 1) + [_COUNTS_SCHEMA]
        self._tables = [
            read_buckets(
                spark, f"{folder}/order-{order}", schema, "shard", self._summary.buckets
            )
            for order, schema in enumerate(schemas, 1)
        ]

    @classmethod
    def train(
        cls, documents: DataFrame, folder: str, order: int = 2, discount_limit: int = 5
    ) -> KatzModel:
        """Train on all n-grams up to ``order`` and save the model to a new or empty ``folder``.

        Counts up to ``discount_limit`` are discounted.
        """
        if order < 1 or discount_limit < 1:
            raise ValueError("order and discount_limit must be at least 1.")
        spark = documents.sparkSession
        if StoragePath(spark, folder).names():
            raise FileExistsError(f"{folder} is not empty.")
        with ScratchSpace(spark) as scratch:
            corpus = Corpus.encode(documents, scratch)
            min_shards = math.ceil(corpus.positions / SHARD_TOKENS)
            num_buckets = bucket_count(
                spark, math.ceil(min_shards / _SHARDS_PER_BUCKET)
            )
            num_shards = max(min_shards, _SHARDS_PER_BUCKET * num_buckets)

            def write_and_reload(df: DataFrame, path: str) -> DataFrame:
                write_buckets(df, path, "shard", num_buckets)
                return read_buckets(
                    spark, path, df.schema.toDDL(), "shard", num_buckets
                )

            paths = [
                *(scratch.folder().path for _ in range(1, order)),
                f"{folder}/order-{order}",
            ]
            tables = [
                write_and_reload(_count_ngrams(corpus, n, num_shards), path)
                for n, path in enumerate(paths, 1)
            ]
            summary = _summarise(tables, num_shards, num_buckets, discount_limit)

            def with_backoff(counts: pa.Table, context_sums: pa.Table) -> pa.Table:
                return summary.with_backoff(counts, context_sums)

            for n in range(1, order):
                context_sums = corpus.map_with_entries(
                    tables[: n + 1],
                    num_shards,
                    summary.context_sums,
                    _CONTEXT_SUMS_SCHEMA,
                )
                cogrouped = (
                    tables[n - 1]
                    .groupBy("shard")
                    .cogroup(context_sums.groupBy("shard"))
                )
                backoff_table = cogrouped.applyInArrow(with_backoff, _BACKOFF_SCHEMA)
                tables[n - 1] = write_and_reload(backoff_table, f"{folder}/order-{n}")
        (StoragePath(spark, folder) / "model.json").create_text(
            json.dumps(asdict(summary))
        )
        return cls(spark, folder)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for every input row.

        ``score`` is the log10 probability of the text. ``base_score`` is the same under a unigram
        model with add-one smoothing, and ``n_known`` counts the tokens seen in training.
        """
        with ScratchSpace(documents.sparkSession) as scratch:
            scores = Corpus.encode(documents, scratch).map_with_entries(
                self._tables, self._summary.shards, self._summary.scores, _SCORES_SCHEMA
            )
            perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
            return materialize(scores.withColumn("perplexity", perplexity))
