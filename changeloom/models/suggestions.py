"""Recommendations of pages that an editor is likely to edit next."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from changeloom.functions.events import user_name
from changeloom.functions.times import timestamp_literal
from changeloom.operators.timeline import human_page_edits
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import ScratchSpace, materialize
from changeloom.plans.ordered import (
    number_block,
    top_n_per_group,
    with_running_aggregate,
)
from changeloom.schema import PAGE_KEY

# Number of label propagation steps. The communities from every step contribute to the score.
_PROPAGATION_STEPS = 3
# Weights of popularity on the editor's own wikis and on all wikis, relative to a community.
_OWN_WIKI_WEIGHT = 1.0
_ALL_WIKIS_WEIGHT = 0.01
_RANKS_PER_ROW = 1024
_CANDIDATES_PER_TASK = 2_000_000
# Scores are summed as fixed-point integers so that ties do not depend on summation order.
_SCORE_SCALE = 10**15
_VOTE_SCALE = 10**6


def _rank_pages_by_popularity(user_pages: DataFrame) -> DataFrame:
    """Count ``editors`` per page and assign increasing ``page`` IDs, most popular first."""
    return (
        user_pages.groupBy(*PAGE_KEY)
        .agg(count("*").alias("editors"))
        .orderBy(desc("editors"), *PAGE_KEY)
        .withColumn("page", monotonically_increasing_id())
    )


def _select_top_community(votes: DataFrame, node_col: str) -> DataFrame:
    """Select the highest-weighted ``community`` per ``node_col``, breaking ties by lowest ID."""
    points = F.sum((col("weight") * _VOTE_SCALE).cast("long")).alias("points")
    totals = votes.groupBy(node_col, "community").agg(points)
    top_community = F.min(struct(-col("points"), "community"))["community"]
    return totals.groupBy(node_col).agg(top_community.alias("community"))


def _with_communities(
    pages: DataFrame, interactions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each page's ``communities``, one per label propagation step on the user-page graph.

    Each user takes the top-voted label of their pages, then each page takes that of its users.
    Votes from high-degree pages and users are downweighted so that hubs do not dominate.
    """
    labelled = pages.withColumns({"community": col("page"), "communities": array()})
    for _ in range(_PROPAGATION_STEPS):
        page_votes = skew_join(
            interactions, labelled.select("page", "editors", "community"), ["page"]
        )
        page_weight = (col("editors") - 1) / col("editors") ** 1.5
        user_labels = _select_top_community(
            page_votes.withColumn("weight", page_weight), "user"
        )
        user_votes = skew_join(interactions, user_labels, ["user"]).withColumn(
            "weight", 1 / sqrt("pages")
        )
        relabelled = labelled.drop("community").join(
            _select_top_community(user_votes, "page"), "page"
        )
        label_history = concat("communities", array("community"))
        labelled, previous = (
            scratch.keep(relabelled.withColumn("communities", label_history)),
            labelled,
        )
        scratch.release(previous)
    return labelled


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row by its page's ``scope``: each community, its wiki, and "" for all wikis."""
    communities = transform(
        "communities", lambda label, step: concat_ws("/", step, label)
    )
    wikis = array(concat(lit("@"), "domain"), lit(""))
    return df.withColumn("scope", explode(concat(communities, wikis)))


def _rank_pages_per_scope(pages: DataFrame) -> DataFrame:
    """Rank each scope's pages by popularity, in ``offered`` chunks starting at ``first_rank``."""
    scoped_pages = _explode_scopes(pages).select("scope", "page", "editors")
    block = number_block("page")
    ranked = with_running_aggregate(
        scoped_pages, "rank", "sum", lit(1), keys=["scope"], block=block, order=["page"]
    )
    first_rank = (col("rank") - (col("rank") - 1) % _RANKS_PER_ROW).alias("first_rank")
    candidates = sort_array(collect_list(struct("page", "editors"))).alias("offered")
    return ranked.groupBy("scope", first_rank).agg(
        candidates, F.sum("editors").alias("editors")
    )


def _generate_candidates(
    history: DataFrame, rankings: DataFrame, size: int
) -> DataFrame:
    """Return candidate arrays of the most popular pages in each scope that a user has edited in.

    A user with n pages in a scope gets its top n + ``size`` pages. This guarantees ``size`` unseen
    pages whenever that many exist, and keeps the candidate count linear in the number of edits.
    """
    scope_sizes = rankings.groupBy("scope").agg(F.sum("editors").alias("scope_size"))
    last_rank = col("count") + size
    weight = when(col("scope") == "", _ALL_WIKIS_WEIGHT)
    weight = weight.when(col("scope").startswith("@"), _OWN_WIKI_WEIGHT).otherwise(1.0)
    first_ranks = explode(sequence(lit(1), last_rank, lit(_RANKS_PER_ROW)))
    user_scopes = _explode_scopes(history).groupBy("user", "pages", "scope").count()
    user_scopes = user_scopes.withColumn("first_rank", first_ranks)
    candidates = F.slice("offered", 1, (last_rank - col("first_rank") + 1).cast("int"))
    return (
        skew_join(
            user_scopes,
            skew_join(rankings, scope_sizes, ["scope"]),
            ["scope", "first_rank"],
        )
        .withColumns({"offered": candidates, "weight": weight})
        .select("user", "pages", "offered", "weight", "count", "scope_size")
    )


def _scores(
    history: DataFrame, candidates: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute ``points`` for each user's candidate pages, excluding those in their ``history``.

    Candidates are shuffled by user as arrays, then exploded and summed within each partition. To
    avoid skew, the candidates of users with very many pages are also partitioned by page.
    """
    seen = history.select(
        "user", "pages", array(struct("page", "editors")).alias("offered")
    )
    is_heavy_user = col("pages") > _RANKS_PER_ROW
    singletons = transform("offered", lambda candidate: array(candidate))
    probability = col("count") / col("pages") * col("editors") / col("scope_size")
    points = F.sum((col("weight") * probability * _SCORE_SCALE).cast("long")).alias(
        "points"
    )
    return (
        candidates.unionByName(seen, allowMissingColumns=True)
        .withColumn(
            "offered",
            explode(when(is_heavy_user, singletons).otherwise(array("offered"))),
        )
        .withColumn("share", when(is_heavy_user, col("offered")[0]["page"]))
        .repartition(num_partitions, "user", "share")
        .select("*", inline("offered"))
        .groupBy("user", "share", "page")
        .agg(points, bool_or(isnull("weight")).alias("taken"))
        .filter(~col("taken"))
        .select("user", "page", "points")
    )


def recommend_pages(edits: DataFrame, size: int = 10, min_pages: int = 3) -> DataFrame:
    """Recommend the top ``size`` unseen pages to each user with at least ``min_pages`` pages.

    ``edits`` must have ``user``, ``domain`` and ``title`` columns. Pages are scored by popularity
    in the communities and wikis of the pages that the user has edited. Every user-page pair
    contributes, and the cost is linear in the number of pairs.
    """
    with ScratchSpace(edits.sparkSession) as scratch:
        user_pages = scratch.keep(edits.select("user", *PAGE_KEY).distinct())
        pages = scratch.keep(_rank_pages_by_popularity(user_pages))
        users = user_pages.groupBy("user").agg(count("*").alias("pages"))
        indexed = skew_join(user_pages, pages, PAGE_KEY).select("user", "page")
        interactions, num_pairs = scratch.keep_measuring(
            skew_join(indexed, users, ["user"]), count("*")
        )
        pages = _with_communities(pages, interactions, scratch)
        history = interactions.filter(col("pages") >= min_pages)
        history = scratch.keep(
            skew_join(history, pages.drop("title", "community"), ["page"])
        )
        candidates = _generate_candidates(
            history, scratch.keep(_rank_pages_per_scope(pages)), size
        )
        max_candidates = (num_pairs or 0) * (_PROPAGATION_STEPS + 2) * (size + 1)
        parallelism = edits.sparkSession.sparkContext.defaultParallelism
        scores = _scores(
            history,
            candidates,
            max(math.ceil(max_candidates / _CANDIDATES_PER_TASK), parallelism),
        )
        top_pages = top_n_per_group(scores, ["user"], [desc("points"), "page"], size)
        return materialize(
            skew_join(top_pages, pages, ["page"]).select(
                user_name(), "place", *PAGE_KEY
            )
        )


def page_recommendations(
    events: DataFrame, cutoff: datetime, size: int = 10
) -> DataFrame:
    """Recommend pages to each active editor based on human edits before ``cutoff``."""
    edits = human_page_edits(events).filter(
        col("event_time") < timestamp_literal(cutoff)
    )
    return recommend_pages(edits, size)
