"""The ordinal regression model recovers known weights and generalises to unseen documents."""

import json
from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, left, lit, pmod, xxhash64

from changeloom.llm import queries
from changeloom.llm.ordinal import fit_cumulative_link
from changeloom.llm.quality import QualityModel, fit_quality_model
from changeloom.llm.tables import CLEAN, JUNK, TOXIC, read_ratings, read_table
from tests.llm.corpus import frame, make_documents, edge_case_rows, random_words
from tests.support import assert_same_rows, collect_rows


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int").withColumn(
        "text", lit("theirs")
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 4))
    weights = [2, -1, 0, 0.5]
    thresholds = [-2, 0.5, 1]
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted = fit_cumulative_link(features, levels, penalty=1)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.08)
    assert fit_cumulative_link(features, levels, penalty=500)[0][2] == 0


def test_sparse_and_dense_features_fit_same_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5000, 2))
    indicators = rng.random((5000, 30)) < 0.1
    all_features = np.hstack([features, indicators])
    levels = np.searchsorted(
        [-1, 1], all_features @ rng.normal(size=32) + rng.logistic(size=5000)
    )
    sparse_fit = fit_cumulative_link(
        features, levels, 1, np.array(np.nonzero(indicators))
    )
    dense_fit = fit_cumulative_link(all_features, levels, 1)
    assert np.concatenate(sparse_fit) == pytest.approx(
        np.concatenate(dense_fit), abs=0.01
    )


def test_vocabulary_includes_every_predictive_word(spark):
    # The insults are synthetic placeholders.
    insults = [f"insult{n:04}" for n in range(1500)]
    benign_words = [f"kindly{n:04}" for n in range(9000)]
    texts = [f"{word} note{n:05}" for n, word in enumerate(insults * 6 + benign_words)]
    grades = [
        (n, TOXIC if text.startswith("insult") else CLEAN)
        for n, text in enumerate(texts)
    ]
    model = fit_quality_model(
        frame(spark, make_documents(texts)), make_ratings_df(spark, grades)
    )
    unseen_rows = make_documents(
        [f"{word} note99999" for word in [*insults, "kindly9999"]]
    )
    selected_df = model.select(frame(spark, unseen_rows), CLEAN)
    assert collect_rows(selected_df.select("text")) == [("kindly9999 note99999",)]
    assert len(model.words) == len(insults)


def test_model_generalises_to_held_out_documents(spark, large_dir):
    documents_df = read_table(spark, large_dir, "documents")
    ratings_df = read_ratings(spark, large_dir)
    is_held_out = pmod(xxhash64(left("text", lit(200))), lit(4)) == 0
    model = fit_quality_model(documents_df.filter(~is_held_out), ratings_df)
    model = QualityModel(**json.loads(json.dumps(asdict(model))))
    graded_df = model.grade(documents_df.filter(is_held_out), CLEAN).join(
        ratings_df, "doc_id"
    )
    means_df = graded_df.groupBy("grade").agg(
        avg(col("kept").cast("int")), avg("expected_grade")
    )
    keep_rates, mean_predictions = (
        {row[0]: row[n] for row in collect_rows(means_df)} for n in (1, 2)
    )
    assert (
        keep_rates[CLEAN] > 0.99 and keep_rates[TOXIC] < 0.1 and keep_rates[JUNK] < 0.05
    )
    assert all(round(mean) == grade for grade, mean in mean_predictions.items())


def test_keeps_clean_documents_with_small_training_set(spark, sample_dir):
    ratings_df = read_ratings(spark, sample_dir)
    graded_df = queries.quality_grades(spark, sample_dir).join(ratings_df, "doc_id")
    keep_rates = dict(
        collect_rows(graded_df.groupBy("grade").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[CLEAN] > 0.98 and keep_rates[JUNK] < 0.1


def test_handles_arbitrary_grade_scale_and_edge_case_rows(spark):
    word_by_grade = {-1: "awful", 3: "passable", 10: "splendid"}
    grades = list(word_by_grade) * 40
    rows = make_documents(
        [
            [*random_words(n, 30, 60), word_by_grade[grade]]
            for n, grade in enumerate(grades)
        ]
    )
    edge_case_ratings = [
        (None, 3),
        (1, None),
        (0, -1),
        (777, 3),
        (9000, 3),
        (9100, 3),
        (9100, -1),
    ]
    documents_df = frame(spark, rows + edge_case_rows())
    model = fit_quality_model(
        documents_df,
        make_ratings_df(spark, [*enumerate(grades), *edge_case_ratings]),
        100,
    )
    assert model.grades == [-1, 3, 10] and model.thresholds == sorted(model.thresholds)
    graded_rows = model.grade(documents_df, min_grade=4).toArrow().to_pylist()
    assert len(graded_rows) == len(rows + edge_case_rows())
    assert all(
        -1 <= r["expected_grade"] <= 10 and 0 <= r["tail_probability"] <= 1
        for r in graded_rows
    )
    rated_df = documents_df.filter(col("doc_id").between(0, 119))
    assert_same_rows(
        model.select(rated_df, min_grade=4), rated_df.filter(col("doc_id") % 3 == 2)
    )
    assert model.grade(frame(spark, []), 4).count() == 0


@pytest.mark.parametrize(
    ("rated", "expected"),
    [
        ([], (None, None, True)),
        ([(0, 2)], (2.0, 1.0, True)),
        ([(0, 1)], (1.0, 0.0, False)),
    ],
)
def test_fewer_than_two_grades(spark, rated, expected):
    documents_df = frame(spark, [(0, "some text"), (1, None)])
    graded_df = fit_quality_model(documents_df, make_ratings_df(spark, rated)).grade(
        documents_df, 2
    )
    assert (
        collect_rows(graded_df.select("expected_grade", "tail_probability", "kept"))
        == [expected] * 2
    )
