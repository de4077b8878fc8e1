"""An LSH forest over MinHash signatures, based on Bawa, Condie and Ganesan (2005).

Each tree sorts the nodes by a different rotation of their signature. The first min-hashes of a
rotation form its ``root``, and the next ones its ``path``. Nodes that share a long prefix sort next
to each other and are likely to be similar. The prefix length adapts to density: a sparse bucket
stops at the root, while a hot bucket is split along the path until its leaves are small.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from changeloom.llm.arrays import GOLDEN_GAMMA, hash_ngrams, mix64
from changeloom.plans.joins import skew_join

ROOT_DEPTH = 5
# A path stores one byte per min-hash and fits in a positive long.
PATH_DEPTH = 7
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` sort orders, with at most about ``leaf_size`` nodes per leaf."""

    trees: int
    leaf_size: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, leaf_size: int
    ) -> LSHForest:
        """Size the forest so pairs at ``similarity`` share no root with probability <= ``miss_rate``."""
        if not (0 < similarity <= 1 and 0 < miss_rate < 1 and leaf_size >= 2):
            raise ValueError(
                "Need 0 < similarity <= 1, 0 < miss_rate < 1 and leaf_size >= 2."
            )
        tree_miss_rate = max(1 - similarity**ROOT_DEPTH, miss_rate)
        return cls(math.ceil(math.log(miss_rate) / math.log(tree_miss_rate)), leaf_size)

    def labels(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the root and path of each shingle set in each tree, ordered by set."""
        num_hashes = self.trees * ROOT_DEPTH
        multipliers = mix64(
            GOLDEN_GAMMA * np.arange(1, num_hashes + 1, dtype=np.uint64)
        )
        multipliers = multipliers.astype(np.uint32) | 1
        signatures = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, hashes in zip(signatures, shingle_sets):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                batch = hashes[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(
                    signature, (multipliers[:, None] * batch).min(axis=1), out=signature
                )

        # Tag each min-hash with its position so that roots do not collide across trees.
        tagged = signatures | np.arange(num_hashes, dtype=np.uint64) << 32
        starts = np.arange(0, tagged.size, ROOT_DEPTH)
        roots = hash_ngrams(mix64(tagged.ravel()), starts, ROOT_DEPTH)
        paths = np.zeros((len(shingle_sets), self.trees), np.uint64)
        for depth in range(ROOT_DEPTH, ROOT_DEPTH + PATH_DEPTH):
            paths = paths << 8 | np.roll(tagged, -depth, axis=1)[:, ::ROOT_DEPTH] & 0xFF
        return roots, paths.ravel()

    def crowded(self) -> Column:
        """Return a predicate for entries whose root has more than ``leaf_size`` nodes."""
        return col("crowd") > self.leaf_size


def find_colliding_entries(nodes: DataFrame) -> DataFrame:
    """Return one row per node and tree with a shared root, with the bucket size in ``crowd``."""
    entries = nodes.select("node", "size", inline(arrays_zip("root", "path")))
    bucket_sizes = entries.groupBy("root").agg(count("*").alias("crowd"))
    return skew_join(entries, bucket_sizes.filter(col("crowd") > 1), ["root"])


def assign_leaves(entries: DataFrame, forest: LSHForest) -> DataFrame:
    """Assign each entry a ``leaf``: its shortest prefix shared by at most ``leaf_size`` nodes.

    Groups that are still too large at the maximum depth are split by a salt that differs per tree.
    """
    columns = ["node", "size", "root", "path"]
    depth = explode(sequence(lit(1), lit(PATH_DEPTH))).alias("depth")
    prefix = call_function("shiftright", col("path"), 8 * (PATH_DEPTH - col("depth")))
    branches = entries.filter(forest.crowded()).select(*columns, depth)
    branches = branches.withColumn("branch", xxhash64("root", "depth", prefix))
    hot_entries = (
        skew_join(branches, branches.groupBy("branch").count(), ["branch"])
        .filter((col("count") <= forest.leaf_size) | (col("depth") == PATH_DEPTH))
        .groupBy(*columns)
        .agg(*(min_by(name, "depth").alias(name) for name in ("branch", "count")))
    )
    salt = pmod(xxhash64("node", "root"), ceil(col("count") / forest.leaf_size))
    sparse_entries = entries.filter(~forest.crowded()).select(
        *columns, col("root").alias("leaf")
    )
    return sparse_entries.union(hot_entries.select(*columns, xxhash64("branch", salt)))


def find_candidate_pairs(entries: DataFrame, forest: LSHForest) -> DataFrame:
    """Return pairs ``node > other`` that are close in a leaf's sort order, with their sizes.

    ``affinity`` is their common prefix length, summed over the trees in which they are paired.
    """
    neighbour_window = Window.partitionBy("leaf").orderBy("path", "node")
    neighbour_window = neighbour_window.rowsBetween(1, forest.leaf_size - 1)
    entry = struct("node", "size", "path")
    pairs = (
        assign_leaves(entries, forest)
        .select(
            entry.alias("own"), collect_list(entry).over(neighbour_window).alias("next")
        )
        .select("own", explode("next").alias("next"))
    )
    path_xor_hex = ltrim(F.hex(col("own.path").bitwiseXOR(col("next.path"))), lit("0"))
    prefix_length = ROOT_DEPTH + PATH_DEPTH - ceil(length(path_xor_hex) / 2)
    high = greatest("own", "next")
    low = least("own", "next")
    return pairs.groupBy(
        high["node"].alias("node"),
        low["node"].alias("other"),
        high["size"].alias("size"),
        low["size"].alias("other_size"),
    ).agg(F.sum(prefix_length).alias("affinity"))
