"""A quality classifier: ordinal cumulative-link regression on graded ratings.

Each text gets one score, a weighted sum of its hashed words and a few dense features (``shape``).
All grades share that score and are separated by ordered thresholds:

    P(grade >= k) = sigmoid(score - threshold[k])

The model is fitted on a bounded sample of the rated documents and applied on the executors.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from changeloom.llm.arrays import (
    sizes_to_offsets,
    distinct,
    find,
    flatten_list_array,
    split_by_offsets,
    to_list_array,
    to_struct_array,
)
from changeloom.llm.ordinal import (
    NO_INDICATORS,
    fit_cumulative_link,
    loss_gradients,
    sigmoid,
)
from changeloom.llm.rows import text_udf, with_fields
from changeloom.llm.words import ASCII_NON_ALPHANUMERIC, Words
from changeloom.plans.joins import skew_join, broadcast_if_small
from changeloom.plans.lineage import ScratchSpace

# Character classes whose ratios are used as features. Lowercase letters and all non-ASCII characters
# form the baseline class, so that no writing system looks anomalous by itself.
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,",
    "!?",
    ":;'\"()-",
]
_CHAR_CLASSES.append(
    "".join(sorted(set(string.punctuation) - set("".join(_CHAR_CLASSES))))
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (n for n, char_class in enumerate(_CHAR_CLASSES) if chr(code) in char_class),
        len(_CHAR_CLASSES),
    )
    for code in range(256)
)
_NUM_RATIOS = len(_CHAR_CLASSES) + 3
# Ratios are encoded piecewise linearly between these knots, so an effect can start and saturate.
_KNOTS = np.array([0, 0.01, 0.03, 0.06, 0.12, 0.25, 0.4, 0.6, 0.8])
_NUM_DENSE_FEATURES = _NUM_RATIOS * (len(_KNOTS) - 1)
# Smooth ratios as if each text had this many extra plain words, since very short texts are noisy.
_PRIOR_WORDS = 4
_WORD_BYTES = 6
_INITIAL_ACTIVE_WORDS = 1024
# Gradients are summed as integer multiples of this unit, so the result is independent of order.
_GRADIENT_UNIT = 2.0**-32
_FEATURES_SCHEMA = "words array<long>, shape array<double>"


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word hashes, their offsets, and a row of dense features per text."""
    words = Words(texts, ASCII_NON_ALPHANUMERIC)
    char_classes = split_by_offsets(
        np.frombuffer(words.raw.translate(_BYTE_TO_CHAR_CLASS), np.uint8),
        words.text_starts,
    )
    word_sets = []
    ratios = np.zeros((len(texts), _NUM_RATIOS))
    for text_ratios, hashes, class_ids in zip(
        ratios, split_by_offsets(words.hashes(), words.bounds), char_classes
    ):
        word_sets.append(distinct(hashes))
        trigrams = hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:]
        repeats = (
            np.count_nonzero(hashes[1:] == hashes[:-1]),
            len(trigrams) - len(distinct(trigrams)),
            len(hashes) - len(word_sets[-1]),
        )
        counts = np.bincount(class_ids[:-1], minlength=len(_CHAR_CLASSES) + 1)[:-1]
        text_ratios[: len(_CHAR_CLASSES)] = counts / (
            len(class_ids) + _PRIOR_WORDS * _WORD_BYTES
        )
        text_ratios[len(_CHAR_CLASSES) :] = np.divide(
            repeats, len(hashes) + _PRIOR_WORDS
        )
    hashes = np.concatenate(word_sets).view(np.int64)
    dense_features = ((ratios[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS)).clip(0, 1)
    return (
        hashes,
        sizes_to_offsets([len(word_set) for word_set in word_sets]),
        dense_features.reshape(-1, _NUM_DENSE_FEATURES),
    )


def _extract_arrow_features(texts: pa.Array) -> pa.Array:
    hashes, word_offsets, dense_features = _extract_features(texts)
    dense_offsets = _NUM_DENSE_FEATURES * np.arange(len(texts) + 1)
    return to_struct_array(
        words=to_list_array(hashes, word_offsets),
        shape=to_list_array(dense_features.ravel(), dense_offsets),
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. It holds only plain numbers, so ``dataclasses.asdict`` is JSON-serializable.

    ``grades`` are in ascending order, with one of the ``thresholds`` between each adjacent pair.
    ``words`` are sorted hashes.
    """

    grades: list[int]
    thresholds: list[float]
    shape_weights: list[float]
    words: list[int]
    word_weights: list[float]

    def _scores(self, texts: pa.Array) -> np.ndarray:
        hashes, offsets, dense_features = _extract_features(texts)
        vocab_indices = find(np.array(self.words, np.int64), hashes)
        known_positions = np.flatnonzero(vocab_indices >= 0)
        rows = np.searchsorted(offsets, known_positions, "right") - 1
        word_scores = np.bincount(
            rows,
            np.array(self.word_weights)[vocab_indices[known_positions]],
            len(texts),
        )
        return word_scores + (dense_features * self.shape_weights).sum(axis=1)

    def grade(
        self, documents: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept``.

        A document is kept if that probability is at least ``min_probability``. Null text is treated
        as empty and scores 0, and text of any length is supported. Rows are graded independently,
        including duplicates, and empty input returns no rows. A model fitted without any ratings
        returns null predictions and keeps every document.
        """

        def predict(texts: pa.Array) -> pa.Array:
            tail_probs = sigmoid(
                self._scores(texts)[:, None] - [-np.inf, *self.thresholds, np.inf]
            )
            expected_grade = (-np.diff(tail_probs) * self.grades).sum(axis=1)
            min_grade_prob = tail_probs[
                :, np.searchsorted(self.grades, min_grade)
            ].copy()
            meets_threshold = min_grade_prob >= min_probability
            return to_struct_array(
                expected_grade=expected_grade,
                tail_probability=min_grade_prob,
                kept=meets_threshold,
            )

        schema = (
            "struct<expected_grade: double, tail_probability: double, kept: boolean>"
        )
        default_result = struct(lit(None), lit(None), lit(True)).cast(schema)
        results = text_udf(predict, schema)("text") if self.grades else default_result
        return with_fields(documents, results)

    def select(self, documents: DataFrame, min_grade: int, **options) -> DataFrame:
        """Return the rows that ``grade`` keeps, with their original columns unchanged."""
        packed = documents.select("text", struct("*").alias("original"))
        return (
            self.grade(packed, min_grade, **options).filter("kept").select("original.*")
        )


def _select_candidate_words(
    occurrences: DataFrame, active_words: np.ndarray, penalty: float
) -> np.ndarray:
    """Select the inactive words with the largest absolute gradients above ``penalty``."""
    active_words_df = occurrences.sparkSession.createDataFrame(
        pa.table({"word": active_words})
    )
    candidates = (
        occurrences.groupBy("word")
        .agg((F.abs(F.sum("slope")) * _GRADIENT_UNIT).alias("gain"))
        .filter(col("gain") > penalty)
        .join(broadcast(active_words_df), "word", "left_anti")
        .orderBy(desc("gain"), "word")
        .limit(max(_INITIAL_ACTIVE_WORDS, len(active_words)))
    )
    return np.sort(np.array([row.word for row in candidates.collect()], np.int64))


def _fit_lasso(examples: DataFrame, table: pa.Table, penalty: float) -> QualityModel:
    """Fit a lasso over all words of the ``examples`` in ``table``, which must be sorted by ``lot``.

    Uses an active-set method: a word's weight stays 0 while its gradient is within the penalty.
    Spark sums the gradient for every word, and words that exceed the penalty are added to the
    active set until none remain.
    """
    spark = examples.sparkSession
    example_ids = table["lot"].to_numpy()
    grades, labels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades.tolist(), [], [0.0] * _NUM_DENSE_FEATURES, [], [])
    dense_features = flatten_list_array(table["shape"]).reshape(-1, _NUM_DENSE_FEATURES)
    active_words = np.zeros(0, np.int64)
    indicators = NO_INDICATORS
    while True:
        weights, thresholds = fit_cumulative_link(
            dense_features, labels, penalty, indicators
        )
        gradients = (
            loss_gradients(dense_features, labels, indicators, weights, thresholds)
            / _GRADIENT_UNIT
        )
        gradients = spark.createDataFrame(
            pa.table({"lot": example_ids, "slope": gradients.astype(np.int64)})
        )
        occurrences = examples.join(broadcast(gradients), "lot").withColumn(
            "word", explode("words")
        )
        if not len(
            new_words := _select_candidate_words(occurrences, active_words, penalty)
        ):
            break
        new_words_df = broadcast(spark.createDataFrame(pa.table({"word": new_words})))
        matches = occurrences.join(new_words_df, "word").select("lot", "word").toArrow()
        rows = find(example_ids, matches["lot"].to_numpy())
        columns = find(new_words, matches["word"].to_numpy())
        rows, columns = np.divmod(
            np.sort(rows * len(new_words) + columns), len(new_words)
        )
        active_words, indicators = np.append(active_words, new_words), np.hstack(
            [indicators, [rows, len(active_words) + columns]]
        )

    nonzero = np.flatnonzero(weights[_NUM_DENSE_FEATURES:])
    nonzero = nonzero[np.argsort(active_words[nonzero])]
    fields = (
        grades,
        thresholds,
        weights[:_NUM_DENSE_FEATURES],
        active_words[nonzero],
        weights[_NUM_DENSE_FEATURES + nonzero],
    )
    return QualityModel(*(field.tolist() for field in fields))


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    *,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model to ``ratings``, which have a ``doc_id`` and an integer ``grade``.

    The training examples are the distinct (text, grade) pairs from at most ``max_examples``
    ratings, sampled by a hash of their id. Any word in them can get a weight. ``penalty`` is the
    strength of the L1 regularization, which is the only vocabulary pruning applied.

    Ratings with a null id or grade, or with no matching document, are ignored. Duplicate ratings
    count once, and different grades for the same document each count.
    """
    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("long")).dropna().distinct()
    )
    valid_ratings = valid_ratings.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        sample = scratch.keep(
            valid_ratings.orderBy(xxhash64("doc_id"), "grade").limit(max_examples)
        )
        texts = skew_join(
            documents.select("doc_id", "text"), broadcast_if_small(sample), ["doc_id"]
        )
        texts = texts.withColumn("lot", xxhash64("text", "grade")).dropDuplicates(
            ["lot"]
        )
        features = inline(
            array(text_udf(_extract_arrow_features, _FEATURES_SCHEMA)("text"))
        )
        examples = scratch.keep(texts.select("lot", "grade", features))
        table = examples.drop("words").orderBy("lot").limit(max_examples).toArrow()
        return _fit_lasso(examples, table, penalty)
