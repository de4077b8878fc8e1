"""Weighted PageRank over editors' page-to-page transitions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    xxhash64,
    zeroifnull,
)

from changeloom.functions.times import MINUTE, to_micros, micros_between
from changeloom.operators.timeline import human_page_edits
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import ScratchSpace, cached, materialize
from changeloom.plans.ordered import filter_by_predecessors
from changeloom.schema import PAGE_KEY

# Salt each page's outgoing edges into bands of about this size to spread hubs across tasks.
_BAND_LINKS = 100_000
_SOURCE_JOIN_KEYS = ["page_id", "band"]


def page_transitions(events: DataFrame, within: timedelta = 30 * MINUTE) -> DataFrame:
    """Count, as ``weight``, how often a user's next edit after ``from_*`` was on another page."""
    prev = col("previous_1")
    page_changed = (prev["domain"] != col("domain")) | (prev["title"] != col("title"))
    transitions = filter_by_predecessors(
        human_page_edits(events).select("user", "event_time", *PAGE_KEY).distinct(),
        page_changed
        & (micros_between(prev["event_time"], "event_time") <= to_micros(within)),
        keys=["user"],
        order=["event_time", *PAGE_KEY],
    )
    source_cols = [prev[name].alias(f"from_{name}") for name in PAGE_KEY]
    return transitions.groupBy(*source_cols, *PAGE_KEY).agg(count("*").alias("weight"))


def _build_vertices(transitions: DataFrame) -> DataFrame:
    """Build one row per page with its ``page_id``, weighted in- and out-degree and band count."""
    weight = col("weight")
    null = lit(None).cast("long")
    nodes = stack(
        lit(2), "from_domain", "from_title", weight, null, *PAGE_KEY, null, weight
    )
    return (
        transitions.select(nodes.alias(*PAGE_KEY, "departures", "arrivals"))
        .groupBy(*PAGE_KEY)
        .agg(
            F.sum("departures").alias("departures"),
            zeroifnull(F.sum("arrivals")).alias("arrivals"),
            (floor(count("departures") / _BAND_LINKS) + 1).alias("bands"),
        )
        .withColumn("page_id", monotonically_increasing_id())
    )


def _build_edges(transitions: DataFrame, pages: DataFrame, damping: float) -> DataFrame:
    """Build edges with the damped ``share`` of its score that each source sends to each target.

    Pages without incoming edges get a zero-weight self-loop so their rows survive every iteration.
    """
    sources = pages.withColumnsRenamed({name: f"from_{name}" for name in PAGE_KEY})
    targets = pages.select(*PAGE_KEY, "page_id", "bands").toDF(
        *PAGE_KEY, "target_id", "target_bands"
    )
    source_only_pages = pages.filter(col("arrivals") == 0)
    return (
        skew_join(
            skew_join(transitions, sources, ["from_domain", "from_title"]),
            targets,
            PAGE_KEY,
        )
        .select(
            "page_id",
            pmod(xxhash64("target_id"), "bands").alias("band"),
            "target_id",
            "target_bands",
            (damping * col("weight") / col("departures")).alias("share"),
        )
        .union(
            source_only_pages.select("page_id", lit(0), "page_id", "bands", lit(0.0))
        )
    )


@contextmanager
def _cache_edges(links: DataFrame) -> Iterator[DataFrame]:
    """Materialize, repartition, sort and cache ``links`` for reuse in each iteration's join."""
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with ScratchSpace(links.sparkSession) as scratch:
        edges = (
            scratch.keep(links)
            .repartition(num_partitions, *_SOURCE_JOIN_KEYS)
            .sortWithinPartitions(*_SOURCE_JOIN_KEYS)
        )
        with cached(edges.hint("merge")) as cached_edges:
            yield cached_edges


def _propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Sum the score contributions that each page receives along ``links`` as ``inflow``."""
    salted_scores = scores.withColumn(
        "band", explode(sequence(lit(0), col("bands") - 1))
    )
    return (
        links.join(salted_scores, _SOURCE_JOIN_KEYS)
        .groupBy(col("target_id").alias("page_id"), col("target_bands").alias("bands"))
        .agg(F.sum(col("share") * col("score")).alias("inflow"))
    )


def page_attention_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over ``page_transitions``, with each page's incoming weight.

    Each score is a uniform base term plus the damped inflow. Scores sum to 1, so the base term,
    which covers teleportation and dangling nodes, is derived from the total inflow. Edges are
    partitioned once; after that only scores are shuffled.
    """
    with ScratchSpace(events.sparkSession) as scratch:
        transitions = scratch.keep(page_transitions(events))
        pages, page_count = scratch.keep_measuring(
            _build_vertices(transitions), count("*")
        )
        initial_score = lit(1 / max(page_count, 1)).alias("score")
        scores = inflows = pages.select("page_id", "bands", initial_score)
        with _cache_edges(_build_edges(transitions, pages, damping)) as edges:
            for _ in range(iterations if page_count else 0):
                prev_inflows = inflows
                inflows, total = scratch.keep_measuring(
                    _propagate_scores(scores, edges), F.sum("inflow")
                )
                scratch.release(prev_inflows)
                scores = inflows.withColumn(
                    "score", col("inflow") + (1 - total) / page_count
                )
        return materialize(
            pages.join(scores, "page_id").select(*PAGE_KEY, "arrivals", "score")
        )
