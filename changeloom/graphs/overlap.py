"""Exact set similarity between wikis, between pages and between accounts.

Pages and accounts are matched by prefix filtering (Chaudhuri et al., 2006; Xiao et al., 2008).
If two sets share k elements, the rarest of those is not among the k - 1 most frequent elements
of either set. The most frequent elements, which would produce a near-Cartesian product, can
therefore be skipped during candidate generation and looked up only to verify candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from changeloom.functions.events import domain, has_domain, has_page, is_human_edit
from changeloom.plans.joins import skew_join, tiled_join
from changeloom.plans.lineage import materialize
from changeloom.plans.ordered import top_n_per_group, with_running_aggregate
from changeloom.schema import PAGE_KEY


def _distinct_page_editors(events: DataFrame) -> DataFrame:
    """Return the distinct (page, human editor) pairs."""
    return (
        events.filter(is_human_edit() & has_page())
        .select(domain(), "title", "user")
        .distinct()
    )


def _filter_by_group_size(
    df: DataFrame, keys: list[str], size_col: str, min_size: int
) -> DataFrame:
    """Keep groups with at least ``min_size`` rows, adding the group size as ``size_col``."""
    sizes = df.groupBy(*keys).agg(count("*").alias(size_col))
    return skew_join(df, sizes.filter(col(size_col) >= min_size), keys)


def domain_editor_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared human editor count and Jaccard similarity of overlapping wiki pairs.

    Editors are pre-aggregated by their set of wikis, so pairs are generated once per distinct set
    rather than per editor. The size of a set is bounded by the number of wikis.
    """
    wiki_sets = materialize(
        events.filter(is_human_edit() & has_domain())
        .groupBy("user")
        .agg(sort_array(collect_set("meta.domain")).alias("wikis"))
        .groupBy("wikis")
        .agg(count("*").alias("people"))
    )
    exploded = wiki_sets.select("*", posexplode("wikis").alias("index", "domain_a"))
    editor_counts = exploded.groupBy("domain_a").agg(F.sum("people").alias("editors_a"))
    remaining_wikis = F.slice("wikis", col("index") + 2, size("wikis"))
    overlap = col("shared_editors")
    return (
        exploded.withColumn("domain_b", explode(remaining_wikis))
        .groupBy("domain_a", "domain_b")
        .agg(F.sum("people").alias("shared_editors"))
        .join(editor_counts, "domain_a")
        .join(editor_counts.toDF("domain_b", "editors_b"), "domain_b")
        .select("domain_a", "domain_b", "editors_a", "editors_b", overlap)
        .withColumn(
            "jaccard", overlap / (col("editors_a") + col("editors_b") - overlap)
        )
    )


def coedited_pages(events: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find all page pairs within a wiki that share at least ``min_shared`` editors (minimum 2).

    Editors are ordered by page count. Each page's top ``min_shared - 1`` editors form its suffix,
    and candidates come from joining on the rest, its prefix. Every shared editor is either counted
    by that join or belongs to the suffix of the page with the lower suffix boundary, so only that
    suffix needs to be verified.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    edges = materialize(
        _filter_by_group_size(
            _distinct_page_editors(events), list(PAGE_KEY), "editors", min_shared
        )
    )
    ranked = _filter_by_group_size(edges, ["domain", "user"], "reach", 2)
    sort_key = struct("reach", "user")
    suffixes = (
        top_n_per_group(ranked, PAGE_KEY, [desc("reach"), desc("user")], min_shared - 1)
        .groupBy(*PAGE_KEY)
        .agg(collect_list("user").alias("busiest"), F.min(sort_key).alias("boundary"))
    )
    prefixes = materialize(
        skew_join(ranked, suffixes, PAGE_KEY).filter(sort_key < col("boundary"))
    )

    lower = prefixes.withColumnsRenamed(
        {
            "title": "lower_title",
            "editors": "lower_editors",
            "boundary": "lower_boundary",
        }
    )
    upper = prefixes.drop("busiest")
    pairs = (
        tiled_join(lower, upper, ["domain", "user"], "reach", ("lower_title", "title"))
        .filter(
            (col("lower_boundary") < col("boundary"))
            | (
                (col("lower_boundary") == col("boundary"))
                & (col("lower_title") < col("title"))
            )
        )
        .groupBy(*PAGE_KEY, "editors", "lower_title", "lower_editors", "busiest")
        .agg(count("*").alias("shared_editors"))
    )
    overlap = col("shared_editors")
    editor_lookup = edges.select(*PAGE_KEY, "user", lit(1).alias("found"))
    for remaining_probes in reversed(range(min_shared - 1)):
        probes = pairs.withColumn("user", get("busiest", remaining_probes))
        pairs = (
            skew_join(probes, editor_lookup, [*PAGE_KEY, "user"], "left")
            .withColumn("shared_editors", overlap + zeroifnull("found"))
            .filter(overlap + remaining_probes >= min_shared)
            .drop("user", "found")
        )
    return pairs.select(
        "domain",
        least("lower_title", "title").alias("title_a"),
        greatest("lower_title", "title").alias("title_b"),
        overlap,
        (overlap / sqrt(col("lower_editors").cast("double") * col("editors"))).alias(
            "cosine"
        ),
    )


def similar_accounts(
    events: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_pages: int = 5
) -> DataFrame:
    """Find possible aliases: all editor pairs whose sets of edited pages meet ``min_jaccard``.

    Each editor's pages are ranked by descending popularity. At the last page two editors share,
    the smaller of the two ranks is an upper bound on their overlap, so a page generates a candidate
    pair only if that bound meets the threshold. Candidates are then verified with an exact count.
    """
    num, denom = min_jaccard.as_integer_ratio()
    eligible = _filter_by_group_size(
        _distinct_page_editors(events), ["user"], "pages", min_pages
    )
    coedited = materialize(
        _filter_by_group_size(materialize(eligible), list(PAGE_KEY), "editors", 2)
    )
    # Any fixed page order gives the same pairs; a coarse one yields a few evenly sized blocks.
    block_key = struct(-floor(log2("editors")), pmod(xxhash64(*PAGE_KEY), lit(1024)))
    ranked = materialize(
        with_running_aggregate(
            coedited,
            "number",
            "sum",
            lit(1),
            keys=["user"],
            block=block_key,
            order=PAGE_KEY,
        ).filter(col("number") * denom >= col("pages") * num)
    )

    smaller = ranked.filter(col("number") * (denom + num) >= 2 * col("pages") * num)
    larger = ranked.withColumnsRenamed(
        {"user": "other", "pages": "other_pages", "number": "other_number"}
    )
    pages = col("pages")
    other_pages = col("other_pages")
    candidates = (
        tiled_join(smaller, larger, PAGE_KEY, "editors", ("user", "other"))
        .filter(
            (pages < other_pages)
            | ((pages == other_pages) & (col("user") < col("other")))
        )
        .filter(
            least("number", "other_number") * (denom + num)
            >= (pages + other_pages) * num
        )
        .select("user", "other", (pages + other_pages).alias("both_sizes"))
        .distinct()
    )
    edges = coedited.select("user", *PAGE_KEY)
    user_pages = skew_join(candidates, edges, ["user"])
    overlap = col("shared_pages")
    union_size = col("both_sizes") - overlap
    return (
        skew_join(
            user_pages,
            edges.toDF("other", *PAGE_KEY),
            ["other", *PAGE_KEY],
            "left_semi",
        )
        .groupBy("user", "other", "both_sizes")
        .agg(count("*").alias("shared_pages"))
        .filter(overlap * denom >= union_size * num)
        .select(
            least("user", "other").alias("user_a"),
            greatest("user", "other").alias("user_b"),
            overlap,
            (overlap / union_size).alias("jaccard"),
        )
    )
