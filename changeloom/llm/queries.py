"""Corpus queries over a directory with the ``documents``, ``labels`` and ``benchmark`` tables.

Each query returns one row per document. Texts and lists are reported as digests to keep rows small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from changeloom.llm.decontamination import find_contamination
from changeloom.llm.exact_duplicates import exact_duplicate_groups
from changeloom.llm.language_model import KatzModel
from changeloom.llm.licences import scan_licences
from changeloom.llm.lines import drop_common_lines
from changeloom.llm.mixing import plan_mix
from changeloom.llm.near_duplicates import near_duplicate_groups
from changeloom.llm.passages import drop_repeated_passages
from changeloom.llm.quality import fit_quality_model
from changeloom.llm.tables import CLEAN, read_ratings, read_table
from changeloom.plans.lineage import ScratchSpace


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 85% three-word shingle similarity."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, shingle_words=3, min_similarity=0.85).drop(
        "key"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages found in an earlier document."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        (col("n_removed") > 0).alias("has_repeat"),
        "passages",
        sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing lines that occur in ten or more documents."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    kept_sha256 = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, marking the document with the largest id in each group as kept."""
    documents = read_table(spark, data_dir, "documents")
    return exact_duplicate_groups(documents, keep="largest").drop("key")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all licences detected in it."""
    ranked = transform("licences", lambda m: struct(m.dice, -m.start, m.alias("match")))
    best_match = array_max(ranked)["match"]
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("licence", "category", "dice")),
        size("licences").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("licences.licence")), ",").alias(
            "all_licences"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    with ScratchSpace(spark) as scratch:
        model = KatzModel.train(documents.filter(~held_out), scratch.folder().path)
        return model.score(documents).select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(model.train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "perplexity",
        )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether clean is more likely than junk or toxic."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_ratings(spark, data_dir))
    graded = model.grade(documents, min_grade=CLEAN)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size.

    Source weights cycle through 3, 1 and 2, and no source is repeated more than twice.
    """
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, weights=(3, 1, 2), budget=1.5, max_repeats=2).drop("key")
