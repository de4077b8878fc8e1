"""Exact similarity search in hot buckets: LSH forest roots with too many nodes for one leaf.

Comparing neighbours within a leaf connects most of a large near-duplicate cluster, but can miss a
member that is similar to only a few others. When a hot bucket still has multiple connected
components, they are compared with each other in tiles of bounded size. Each tile emits one edge per
merged component rather than every matching pair.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from changeloom.llm.arrays import flatten_list_array
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import ScratchSpace

# Target block size in shingles. Each node adds a fixed overhead, which bounds the nodes per block.
_BLOCK_WEIGHT = 1 << 19
_NODE_WEIGHT = 512
_COLUMN_BATCH_SIZE = 2048


def _intersection_sizes(
    shingle_sets: pa.ChunkedArray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray
):
    """Return the matrix of intersection sizes between the ``low`` and ``high`` sets."""
    _, columns, counts = np.unique(
        flatten_list_array(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[columns] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    batch_ids, columns = np.divmod(
        np.cumsum(counts > 1)[columns[is_shared]] - 1, _COLUMN_BATCH_SIZE
    )
    intersections = np.zeros((len(low), len(high)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sizes), columns[in_batch].max() + 1), np.float32)
        incidence[rows[in_batch], columns[in_batch]] = 1
        intersections += (incidence[low] @ incidence[high].T).astype(np.int64)
    return intersections


def _label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` vertices with the smallest vertex id in its connected component."""
    labels = np.arange(count)
    while (unmerged := labels[src] != labels[dst]).any():
        endpoints = labels[src[unmerged]], labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(*endpoints), np.minimum(*endpoints))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    low, high = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    intersections = _intersection_sizes(tile["shingles"], sizes, low, high)
    unions = sizes[low, None] + sizes[high] - intersections
    left, right = np.nonzero(
        intersections * threshold.denominator >= unions * threshold.numerator
    )
    components = tile["component"].combine_chunks().dictionary_encode()
    component_ids = components.dictionary
    codes = components.indices.to_numpy()
    labels = _label_components(len(component_ids), codes[low[left]], codes[high[right]])
    merged = np.flatnonzero(labels != np.arange(len(component_ids)))
    return pa.table(
        {
            "component": component_ids.take(merged),
            "other_component": component_ids.take(labels[merged]),
        }
    )


def _assign_regions(members: DataFrame) -> DataFrame:
    """Return the nodes of each root that has multiple components, labelled with a ``region``.

    A large cluster has a root in every tree, each with mostly the same nodes. Roots with the same
    minimum node hash share a region, so their nodes are compared a few times, not once per tree.
    """
    component_hash = xxhash64("component")
    roots = members.groupBy("root").agg(
        F.min(xxhash64("node")).alias("region"),
        (F.min(component_hash) < F.max(component_hash)).alias("split"),
    )
    split_members = skew_join(members, roots.filter("split"), ["root"])
    return split_members.select("region", "node", "size", "component").distinct()


def _filter_candidates(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep nodes that share enough shingles with other components to possibly reach ``threshold``.

    This runs in linear time and prunes hot buckets caused only by a shared passage.
    """
    nodes = skew_join(
        members.select("node", "component", "size").distinct(), shingle_sets, ["node"]
    )
    node_shingles = nodes.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    component_hash = xxhash64("component")
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min(component_hash) < F.max(component_hash)).alias("spread")
    )
    shared_shingles = skew_join(
        node_shingles.drop("component"),
        shingle_flags.filter("spread"),
        ["shingle"],
        "left_semi",
    )
    meets_threshold = (
        col("count") * threshold.denominator >= col("size") * threshold.numerator
    )
    return (
        shared_shingles.groupBy("node", "size")
        .count()
        .filter(meets_threshold)
        .select("node")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its tiles. A tile pairs a ``low`` and a ``high`` block of a region.

    The largest component in a region is its core and takes the last blocks. Core blocks do not need
    to be compared with each other.
    """
    weight = F.sum(col("size") + _NODE_WEIGHT).alias("weight")
    regions = (
        members.groupBy("region", "component")
        .agg(weight)
        .groupBy("region")
        .agg(
            F.max(struct("weight", "component")).alias("core"),
            F.sum("weight").alias("total"),
        )
        .filter(col("total") > col("core.weight"))
    )
    num_other_blocks = ceil((col("total") - col("core.weight")) / _BLOCK_WEIGHT)
    num_core_blocks = ceil(col("core.weight") / _BLOCK_WEIGHT)
    in_core = col("component") == col("core.component")
    node_hash = xxhash64("node")
    block = when(
        in_core, num_other_blocks + pmod(node_hash, num_core_blocks)
    ).otherwise(pmod(node_hash, num_other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_core, num_other_blocks).otherwise(num_other_blocks + num_core_blocks)
        - 1,
    )
    return (
        skew_join(members, regions, ["region"])
        .withColumn("block", block)
        .select(
            "region", "node", "component", "block", explode(paired_blocks).alias("to")
        )
        .withColumns({"low": least("block", "to"), "high": greatest("block", "to")})
    )


def find_hot_bucket_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return enough edges to connect all components that have similar nodes under the same root.

    ``members`` has one ``root, node, size, component`` row per hot bucket entry, and
    ``shingle_sets`` has the ``shingles`` of each node.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold)

    members = scratch.keep(_assign_regions(members))
    members = scratch.keep(
        skew_join(
            members, _filter_candidates(members, shingle_sets, threshold), ["node"]
        )
    )
    tiles = skew_join(_assign_tiles(members), shingle_sets, ["node"]).groupBy(
        "region", "low", "high"
    )
    return tiles.applyInArrow(find_edges, "component binary, other_component binary")
