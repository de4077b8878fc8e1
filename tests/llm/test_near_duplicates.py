"""Near-duplicate clusters match those from a brute-force pairwise comparison."""

import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from changeloom.llm import crowds, queries
from changeloom.llm.forest import LSHForest, assign_leaves, find_candidate_pairs
from changeloom.llm.near_duplicates import near_duplicate_groups
from changeloom.llm.rows import select_kept_documents
from tests.llm.corpus import (
    replace_words,
    assert_query_matches_sql,
    frame,
    make_documents,
    edge_case_rows,
    random_words,
    word_ngrams,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_clusters(rows, shingle_size, threshold_percent):
    doc_words = [split_words(text) for _, text in rows]
    shingle_sets = [
        set(word_ngrams(words, shingle_size) or [tuple(words)] * bool(words))
        for words in doc_words
    ]
    labels = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        intersection = len(shingle_sets[i] & shingle_sets[j])
        union = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection
        if (
            intersection
            and 100 * intersection >= threshold_percent * union
            and labels[i] != labels[j]
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def make_near_duplicate_corpus():
    """Build a dense cluster, outliers similar to one member each, a chain, and pairs at the threshold."""
    base = random_words("crowd", 150)
    chain_words = random_words("chain", 300)
    pair = random_words("pair", 22)
    cluster = [replace_words(base, 3 + n % 40, mark=n) for n in range(200)]
    outliers = [
        replace_words(cluster[n], 60, 80, 100, 120, mark=f"o{n}") for n in range(40)
    ]
    hub = random_words("hub", 150)
    positions = range(3, 147, 3)
    spokes = [
        replace_words(hub, *random.Random(n).sample(positions, 4), mark=n)
        for n in range(150)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 200, 5)]
    overlapping = [random_words("passage", 80) + random_words(n, 20) for n in range(60)]
    texts = [
        *cluster,
        *outliers,
        hub,
        *spokes,
        *chain,
        *overlapping,
        pair,
        pair[:19],
        pair[4:],
    ]
    texts += [cluster[0]] * 30
    random.Random(0).shuffle(texts)
    return make_documents(texts)


def test_clusters_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_BLOCK_WEIGHT", 30_000)
    rows = make_near_duplicate_corpus() + edge_case_rows()
    documents_df = frame(spark, rows)
    clusters_df = near_duplicate_groups(
        documents_df, shingle_words=3, min_similarity=0.85
    )
    expected = list(reference_clusters(rows, 3, 85))
    assert_same_rows(clusters_df.drop("key"), expected)

    deduplicated_df = select_kept_documents(documents_df, clusters_df)
    assert deduplicated_df.columns == documents_df.columns
    canonical_rows = {row for row, assignment in zip(rows, expected) if assignment[-1]}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(canonical_rows))


def test_skewed_root_is_split_into_small_leaves_with_few_candidate_pairs(spark):
    skewed_df = spark.range(3000).select(
        col("id").cast("string").cast("binary").alias("node"),
        lit(100).alias("size"),
        lit(7).cast("long").alias("root"),
        when(col("id") < 1000, (col("id") % 250 + 1) * 2**48)
        .otherwise(0)
        .alias("path"),
        lit(3000).alias("crowd"),
    )
    forest = LSHForest(trees=1, leaf_size=8)
    leaf_stats = collect_rows(
        assign_leaves(skewed_df, forest).groupBy("leaf").agg(count("*"), F.max("path"))
    )
    assert [size for _, size, path in leaf_stats if path] == [4] * 250
    assert max(size for _, size, _ in leaf_stats) < 25
    assert find_candidate_pairs(skewed_df, forest).count() < 4 * 3000


def test_lower_similarity_threshold_uses_more_trees():
    tree_counts = [
        LSHForest.for_similarity(threshold, 1e-6, 8).trees
        for threshold in (1, 0.85, 0.8)
    ]
    assert tree_counts == [1, 24, 35]


def test_near_duplicates_match_sql_on_sample_data(spark, sample_dir):
    assert_query_matches_sql(spark, queries.near_copies, sample_dir)
