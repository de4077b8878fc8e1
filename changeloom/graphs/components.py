"""Connected components and the editor collaboration groups derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from changeloom.operators.timeline import human_page_edits
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import ScratchSpace, materialize
from changeloom.schema import PAGE_KEY


def _leaders(links: DataFrame, seed: int, scratch: ScratchSpace) -> DataFrame:
    """Choose each node's leader: its lowest-hash neighbour, or that neighbour's choice if lower.

    The second hop contracts a hub and all its spokes into one node, regardless of the hub's hash.
    """
    priority = struct(xxhash64(lit(seed), "neighbour").alias("number"), "neighbour")
    choices = scratch.keep(links.groupBy("node").agg(F.min(priority).alias("choice")))
    first_hop = choices.withColumn("chosen", col("choice.neighbour"))
    both_hops = skew_join(first_hop, choices.toDF("chosen", "onward"), ["chosen"])
    leader = least("choice", "onward")["neighbour"]
    leaders = scratch.keep(both_hops.select("node", leader.alias("leader")))
    scratch.release(choices)
    return leaders


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return edges between different leaders. Each pass relabels one endpoint and swaps the two."""
    for _ in range(2):
        links = skew_join(links, leaders, ["node"]).select("neighbour", "leader")
        links = links.toDF("node", "neighbour")
    return links.filter(col("node") != col("neighbour")).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Assign a ``component`` to each non-isolated ``node`` of the two-column edge list ``pairs``.

    The label is one of the component's nodes. Uses randomized contraction, following Bögeholz
    et al., "In-database connected component analysis" (2020). Each iteration removes a constant
    fraction of the nodes in expectation, so even a long chain takes only O(log n) iterations.
    """
    symmetric = stack(lit(2), "one", "other", "other", "one").alias("node", "neighbour")
    edges = (
        pairs.toDF("one", "other").filter(col("one") != col("other")).select(symmetric)
    )
    with ScratchSpace(pairs.sparkSession) as scratch:
        edges, edge_count = scratch.keep_measuring(edges, count("*"))
        mappings = []
        while edge_count:
            mappings.append(_leaders(edges, len(mappings) + 1, scratch))
            prev_edges = edges
            edges, edge_count = scratch.keep_measuring(
                _contract_edges(edges, mappings[-1]), count("*")
            )
            scratch.release(prev_edges)

        labels = mappings.pop() if mappings else edges
        for mapping in reversed(mappings):
            joined = skew_join(
                mapping, labels.toDF("leader", "onward"), ["leader"], "left"
            )
            labels = joined.select("node", coalesce("onward", "leader"))
        return materialize(labels.toDF("node", "component"))


def with_component(df: DataFrame, labels: DataFrame, node: str, name: str) -> DataFrame:
    """Add the component label of ``node`` as column ``name``; isolated nodes use their own ID."""
    labelled = skew_join(df, labels.toDF(node, "_label"), [node], "left")
    return labelled.withColumn(name, coalesce("_label", node)).drop("_label")


def connected_groups(
    memberships: DataFrame, node: str, place: Sequence[str]
) -> DataFrame:
    """Assign a ``component`` to each ``node``, connecting nodes that share the ``place`` key.

    Nodes with the same key are linked to a single hub rather than pairwise, so even a hot key
    needs only one edge per node.
    """
    with ScratchSpace(memberships.sparkSession) as scratch:
        members = scratch.keep(memberships.select(node, *place).distinct())
        hubs = members.groupBy(*place).agg(
            F.min(node).alias("hub"), count("*").alias("size")
        )
        spokes = skew_join(members, hubs.filter(col("size") > 1), place)
        labels = connected_components(spokes.select(node, "hub").distinct())
        nodes = members.select(node).distinct()
        return materialize(with_component(nodes, labels, node, "component"))


def collaboration_groups(events: DataFrame) -> DataFrame:
    """Group editors who are transitively connected by editing the same page on the same day.

    A group is named after its first member in code-point order.
    """
    labelled = connected_groups(
        human_page_edits(events), "user", [*PAGE_KEY, "event_day"]
    )
    groups = labelled.groupBy("component").agg(
        F.min("user").alias("group_name"), count("*").alias("group_size")
    )
    return skew_join(labelled, groups, ["component"]).select(
        col("user").alias("user_name"), "group_name", "group_size"
    )
