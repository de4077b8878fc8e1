"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical sets collapse into one *node*, so exact duplicates add no further work. An
LSH forest generates candidate pairs, and every edge is verified on the full sets. Each node's top
few candidates are verified first; the rest only if they connect different components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    desc,
    inline,
    least,
    row_number,
    size,
)

from changeloom.graphs.components import connected_components, with_component
from changeloom.llm.arrays import (
    sizes_to_offsets,
    distinct,
    split_by_offsets,
    to_list_array,
    to_struct_array,
)
from changeloom.llm.crowds import find_hot_bucket_edges
from changeloom.llm.forest import (
    LSHForest,
    find_candidate_pairs,
    find_colliding_entries,
)
from changeloom.llm.rows import document_key, select_kept_documents, text_udf
from changeloom.llm.words import Words
from changeloom.plans.joins import skew_join, broadcast_if_small
from changeloom.plans.lineage import ScratchSpace, materialize

_SIGNATURE_SCHEMA = "node binary, size long, root array<long>, path array<long>"
_FIRST_PASS_PAIRS = 3


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [
        distinct(shingles)
        for shingles in split_by_offsets(*Words(texts).shingles(shingle_words))
    ]


def _compute_signatures(
    texts: pa.Array, shingle_words: int, forest: LSHForest
) -> pa.Array:
    shingle_sets = _shingle_sets(texts, shingle_words)
    node_ids = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
        for hashes in shingle_sets
    ]
    roots, paths = forest.labels(shingle_sets)
    offsets = forest.trees * np.arange(len(shingle_sets) + 1)
    return to_struct_array(
        node=pa.array(node_ids, pa.binary()),
        size=pa.array(map(len, shingle_sets), pa.int64()),
        root=to_list_array(roots, offsets),
        path=to_list_array(paths, offsets),
    )


def _recompute_shingles(
    documents: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the ``shingles`` of each ``node`` from the document with the same ``key``."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = _shingle_sets(texts, shingle_words)
        return to_list_array(
            np.concatenate(shingle_sets),
            sizes_to_offsets([len(hashes) for hashes in shingle_sets]),
        )

    node_texts = skew_join(
        documents.select(document_key(), "text"), broadcast_if_small(nodes), ["key"]
    )
    return node_texts.dropDuplicates(["node"]).select(
        "node", text_udf(compute_shingles, "array<long>")("text").alias("shingles")
    )


def _is_similar(overlap: Column, threshold: Fraction) -> Column:
    """Test the Jaccard threshold for sets of ``size`` and ``other_size`` in integer arithmetic."""
    scaled_min_overlap = (col("size") + col("other_size")) * threshold.numerator
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        >= scaled_min_overlap
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    joined = skew_join(
        skew_join(pairs, shingle_sets, ["node"]),
        shingle_sets.toDF("other", "other_shingles"),
        ["other"],
    )
    return joined.filter(
        _is_similar(size(array_intersect("shingles", "other_shingles")), threshold)
    )


def _find_components(
    entries: DataFrame,
    shingle_sets: DataFrame,
    forest: LSHForest,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the first-pass component labels and their mapping to the final merged components."""
    affinity_window = Window.partitionBy("node").orderBy(desc("affinity"), "other")
    pairs = scratch.keep(
        find_candidate_pairs(entries, forest)
        .filter(_is_similar(least("size", "other_size"), threshold))
        .withColumn("first", row_number().over(affinity_window) <= _FIRST_PASS_PAIRS)
    )
    first_pass_edges = _verify_pairs(pairs.filter("first"), shingle_sets, threshold)
    labels = connected_components(first_pass_edges.select("node", "other"))

    remaining_pairs = with_component(
        pairs.filter(~col("first")), labels, "node", "component"
    )
    remaining_pairs = with_component(
        remaining_pairs, labels, "other", "other_component"
    )
    cross_edges = _verify_pairs(
        remaining_pairs.filter("component != other_component"), shingle_sets, threshold
    )
    hot_entries = entries.filter(forest.crowded()).select("root", "node", "size")
    hot_members = with_component(hot_entries, labels, "node", "component")
    hot_edges = find_hot_bucket_edges(hot_members, shingle_sets, threshold, scratch)
    return labels, connected_components(
        hot_edges.union(cross_edges.select(*hot_edges.columns)).distinct()
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    miss_rate: float = 1e-6,
    leaf_size: int = 8,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, key`` for every row.

    Text is split on ASCII whitespace, ignoring ASCII case. Each shingle is a 64-bit hash of
    ``shingle_words`` consecutive words; a shorter text forms a single shingle. Two documents share
    an edge if the Jaccard similarity of their shingle sets is at least ``min_similarity``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    There are no false positives. An edge exactly at the threshold is missed with probability
    ``miss_rate``, and more similar pairs are missed less often.

    Null or empty text matches nothing, and there is no length limit. Each row is clustered by its
    own text, so duplicate rows get the same result. Null ids are ignored when taking the minimum,
    so ``component_id`` is null only if all ids in the group are. Empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    forest = LSHForest.for_similarity(min_similarity, miss_rate, leaf_size)
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    signature_udf = text_udf(
        lambda texts: _compute_signatures(texts, shingle_words, forest),
        _SIGNATURE_SCHEMA,
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        signatures = scratch.keep(
            documents.select(document_key(), inline(array(signature_udf("text"))))
        )
        non_empty_docs = signatures.filter(col("size") > 0)
        nodes = non_empty_docs.dropDuplicates(["node"])
        entries = scratch.keep(find_colliding_entries(nodes))
        candidate_nodes = nodes.select("node", "key").join(
            entries.select("node").distinct(), "node"
        )
        shingle_sets = scratch.keep(
            _recompute_shingles(documents, scratch.keep(candidate_nodes), shingle_words)
        )
        labels, merges = _find_components(
            entries, shingle_sets, forest, threshold, scratch
        )

        labelled_docs = with_component(
            non_empty_docs.select("key", "size", "node"), labels, "node", "part"
        )
        labelled_docs = scratch.keep(
            with_component(labelled_docs, merges, "part", "component")
        )
        component_ids = labelled_docs.groupBy("component").agg(
            F.min("key.doc_id").alias("component_id")
        )
        grouped_docs = skew_join(labelled_docs, component_ids, ["component"]).select(
            "key", "size", "component_id"
        )
        empty_docs = signatures.filter(col("size") == 0).select(
            "key", "size", "key.doc_id"
        )
        return materialize(
            grouped_docs.union(empty_docs).select(
                "key.doc_id",
                col("size").alias("n_shingles"),
                "component_id",
                col("key.doc_id").eqNullSafe(col("component_id")).alias("kept"),
                "key",
            )
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per group, unchanged. ``options`` are passed to ``near_duplicate_groups``.

    Distinct texts that tie for a group's smallest id are all kept.
    """
    return select_kept_documents(documents, near_duplicate_groups(documents, **options))
