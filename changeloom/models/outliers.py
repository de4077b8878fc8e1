"""Anomaly scoring that prioritizes editor accounts for manual review.

Each feature is scored by its empirical upper-tail probability, as in Li et al., "ECOD: Unsupervised
Outlier Detection Using Empirical Cumulative Distribution Functions" (2022). This needs no labels
or weights, and feature scores are easy to interpret: 3 means one account in a thousand.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    log10,
    log2,
    map_from_entries,
    sqrt,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from changeloom.functions.events import event_id, is_human_edit, user_name
from changeloom.functions.times import HOUR, MINUTE, time_bucket_index
from changeloom.operators.timeline import with_event_time
from changeloom.plans.lineage import materialize

_COMMENT_FLAGS = ("blank", "repeat", "link", "shout")
FEATURE_GROUPS = {
    "pace": ("peak_per_minute",),
    "reach": ("peak_pages_per_hour", "peak_domains_per_hour"),
    "summaries": tuple(f"{flag}_share" for flag in _COMMENT_FLAGS),
}
_FEATURES = [feature for features in FEATURE_GROUPS.values() for feature in features]

# A comment flag's rate is scored only beyond this many standard errors above the baseline.
_STANDARD_ERRORS = 3


def _extract_edit_features(events: DataFrame) -> DataFrame:
    """Return deduplicated human edits with page and comment hashes and comment style flags."""
    comment = trim(coalesce("comment", lit("")))
    return (
        with_event_time(events.filter(is_human_edit()))
        .select(
            *(user_name(), event_id(), "event_time", "domain"),
            when(col("title").isNotNull(), xxhash64("domain", "title")).alias("page"),
            when(comment != "", xxhash64(comment)).alias("wording"),
            comment.rlike(r"(?i)https?://|www\.").alias("link"),
            comment.rlike(r"\p{Lu}{6}|[!?]{3}").alias("shout"),
        )
        .distinct()
        .drop("meta_id")
    )


def build_editor_features(events: DataFrame) -> DataFrame:
    """Compute pace, reach and edit summary features for each account not flagged as a bot.

    Pace and reach are peaks and summary features are rates, so sustained, steady editing does not
    inflate any of them.
    """
    edits = materialize(_extract_edit_features(events))
    timed_edits = edits.filter(col("event_time").isNotNull())
    pace = (
        timed_edits.groupBy("user_name", time_bucket_index("event_time", MINUTE))
        .count()
        .groupBy("user_name")
        .agg(F.max("count").alias("peak_per_minute"))
    )
    reach = (
        timed_edits.groupBy(
            "user_name", time_bucket_index("event_time", HOUR).alias("hour"), "domain"
        )
        .agg(count_distinct("page").alias("pages"))
        .groupBy("user_name", "hour")
        .agg(F.sum("pages").alias("pages"), count("domain").alias("domains"))
        .groupBy("user_name")
        .agg(
            *(
                F.max(name).alias(f"peak_{name}_per_hour")
                for name in ("pages", "domains")
            )
        )
    )
    comment_stats = edits.groupBy("user_name").agg(
        count("*").alias("edit_count"),
        (count_if(isnull("wording")) / count("*")).alias("blank_share"),
        ((count("wording") - count_distinct("wording")) / count("*")).alias(
            "repeat_share"
        ),
        *(
            (count_if(name) / count("*")).alias(f"{name}_share")
            for name in ("link", "shout")
        ),
    )
    # Peaks are at least 1, since an edit with a null timestamp or page still took place.
    peaks = {
        name: greatest(name, lit(1))
        for name in (*FEATURE_GROUPS["pace"], *FEATURE_GROUPS["reach"])
    }
    features = comment_stats.join(pace, "user_name", "left").join(
        reach, "user_name", "left"
    )
    return features.withColumns(peaks)


def _compute_baseline_rates(features: DataFrame) -> dict[str, float]:
    """Return the rate of each comment flag across all edits."""
    edit_count = col("edit_count")
    weighted_means = (
        zeroifnull(F.sum(col(name) * edit_count) / F.sum(edit_count)).alias(name)
        for name in FEATURE_GROUPS["summaries"]
    )
    return features.agg(*weighted_means).first().asDict()


def _bucketize_feature(feature: str, baseline_rates: Mapping[str, float]) -> Column:
    """Discretize a feature into at most a few hundred buckets.

    Peaks use a log scale with four buckets per doubling. Rates use percentage points above the
    baseline, after allowing for sampling error and the effect of a single edit.
    """
    if feature not in baseline_rates:
        return ceil(log2(col(feature) + 1) * 4).alias(feature)
    baseline = baseline_rates[feature]
    n = col("edit_count")
    threshold = (
        baseline + _STANDARD_ERRORS * sqrt(baseline * (1 - baseline) / n) + 1 / n
    )
    return ceil(greatest(col(feature) - threshold, lit(0)) * 100).alias(feature)


def _build_rarity_map(buckets: DataFrame) -> Column:
    """Build a nested map from feature and bucket to -log10 of the upper-tail probability."""
    by_feature = Window.partitionBy("trait")
    tail_count = F.sum("count").over(by_feature.orderBy(desc("level")))
    return (
        buckets.unpivot([], _FEATURES, "trait", "level")
        .groupBy("trait", "level")
        .count()
        .withColumn("rarity", log10(F.sum("count").over(by_feature) / tail_count))
        .groupBy("trait")
        .agg(map_from_entries(collect_list(struct("level", "rarity"))).alias("levels"))
        .agg(map_from_entries(collect_list(struct("trait", "levels"))))
        .scalar()
    )


def unusual_editor_scores(events: DataFrame) -> DataFrame:
    """Return features, anomaly ``score`` and ``main_reason`` for accounts not flagged as bots.

    Feature scores are summed, so several spam signals outrank a single one. The main reason is the
    feature group that contributes the most.
    """
    features = materialize(build_editor_features(events))
    baseline_rates = _compute_baseline_rates(features)
    buckets = {name: _bucketize_feature(name, baseline_rates) for name in _FEATURES}

    def lookup_rarity(name: str) -> Column:
        return col("rarities")[name][buckets[name]]

    scores = {
        f"{group}_score": sum(map(lookup_rarity, names))
        for group, names in FEATURE_GROUPS.items()
    }
    reasons = (
        struct(col(f"{group}_score").alias("score"), lit(group).alias("aspect"))
        for group in FEATURE_GROUPS
    )
    return (
        features.withColumn(
            "rarities", _build_rarity_map(features.select(*buckets.values()))
        )
        .withColumns(scores)
        .select(
            "user_name",
            sum(map(col, scores)).alias("score"),
            greatest(*reasons)["aspect"].alias("main_reason"),
            *scores,
            "edit_count",
            *_FEATURES,
        )
    )
