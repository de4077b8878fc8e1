"""Trend reports that compare daily activity with a trailing seven-day baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    unix_date,
    zeroifnull,
)

from changeloom.functions.events import is_human_edit
from changeloom.functions.text import distinct_terms
from changeloom.operators.timeline import human_page_edits, with_valid_event_time
from changeloom.plans.ordered import top_n_per_group
from changeloom.schema import PAGE_KEY

PRIOR_DAYS = 7


def _rank_trending(
    daily_counts: DataFrame,
    keys: Sequence[str],
    metric_col: str,
    min_count: int,
    size: int,
) -> DataFrame:
    """Return each day's top keys by the ratio of ``metric_col`` to its mean over the prior days.

    Add-one smoothing of the numerator and denominator keeps a small increase from a zero baseline
    from outranking a significant trend.
    """
    metric = col(metric_col)
    prior_col = f"prior_{metric_col}"
    window = Window.partitionBy(*keys).orderBy(unix_date("event_day"))
    scored = (
        daily_counts.withColumn(
            prior_col,
            zeroifnull(F.sum(metric).over(window.rangeBetween(-PRIOR_DAYS, -1))),
        )
        .filter(metric >= min_count)
        .withColumn("score", PRIOR_DAYS * (metric + 1) / (col(prior_col) + PRIOR_DAYS))
    )
    ranked = top_n_per_group(
        scored, ["event_day"], [desc("score"), metric.desc(), *keys], size
    )
    return ranked.select("event_day", "place", *keys, metric_col, prior_col, "score")


def trending_pages(
    events: DataFrame, min_editors: int = 3, size: int = 20
) -> DataFrame:
    """Return each day's top pages across all wikis by growth in distinct human editors."""
    daily_counts = (
        human_page_edits(events)
        .groupBy("event_day", *PAGE_KEY)
        .agg(count_distinct("user").alias("editors"))
    )
    return _rank_trending(daily_counts, PAGE_KEY, "editors", min_editors, size)


def trending_comment_terms(
    events: DataFrame, min_mentions: int = 5, size: int = 20
) -> DataFrame:
    """Return each day's top terms by growth in mentions in human edit summaries."""
    daily_counts = (
        with_valid_event_time(events.filter(is_human_edit()))
        .withColumn("term", explode(distinct_terms("comment")))
        .groupBy("event_day", "term")
        .agg(count("*").alias("mentions"))
    )
    return _rank_trending(daily_counts, ["term"], "mentions", min_mentions, size)
