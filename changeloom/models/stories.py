"""News story detection from concurrent edit bursts on the same topic across wikis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    log,
    lower,
    sequence,
    sort_array,
    struct,
    translate,
    when,
)

from changeloom.functions.text import distinct_terms
from changeloom.functions.times import HOUR, time_bucket_index
from changeloom.graphs.components import connected_groups
from changeloom.operators.timeline import human_page_edits
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import materialize
from changeloom.plans.ordered import top_n_per_group
from changeloom.schema import PAGE_KEY

# A burst is a two-hour window in which a page has at least _MIN_BURST_EDITORS distinct editors and
# at least _BURST_FACTOR times its mean over the surrounding week.
_MIN_BURST_EDITORS = 2
_BURST_FACTOR = 8
_HALF_WEEK_HOURS = 84

# A term is a topic cue if at least _MIN_CUE_SHARE of a burst's editors (two or more) use it, and
# that share is at least _MIN_CUE_LIFT times its frequency across all edit summaries.
_MIN_CUE_SHARE = 0.3
_MIN_CUE_LIFT = 50

# Minimum lift of a key term within its story, relative to all edit summaries.
_MIN_KEY_TERM_LIFT = 4


def _find_burst_edits(edits: DataFrame) -> DataFrame:
    """Return edits made during bursts, each with a ``burst`` struct of page key and start hour."""
    hour = col("hour")
    by_hour = Window.partitionBy(*PAGE_KEY).orderBy("hour")
    week_window = by_hour.rangeBetween(-_HALF_WEEK_HOURS, _HALF_WEEK_HOURS)
    baseline = F.sum("editors").over(week_window) / (2 * _HALF_WEEK_HOURS + 1)
    start_hour = when(coalesce(hour - lag(hour).over(by_hour) > 2, lit(True)), hour)
    is_last = coalesce(lead(hour).over(by_hour) > hour + 1, lit(True))
    burst_hours = (
        edits.withColumn("hour", explode(array(hour - 1, hour)))
        .groupBy(*PAGE_KEY, "hour")
        .agg(count_distinct("user").alias("editors"))
        .withColumn(
            "needed", greatest(_BURST_FACTOR * baseline, lit(_MIN_BURST_EDITORS))
        )
        .filter(col("editors") >= col("needed"))
        .withColumns({"begins": start_hour, "until": hour + is_last.cast("int")})
        .withColumn(
            "burst", struct(*PAGE_KEY, F.max("begins").over(by_hour).alias("hour"))
        )
        .select(*PAGE_KEY, "burst", explode(sequence(hour, "until")).alias("hour"))
    )
    return skew_join(edits, burst_hours, [*PAGE_KEY, "hour"])


def _compute_term_frequencies(edits: DataFrame) -> DataFrame:
    """Compute relative document frequency (``usual_share``) for terms in two or more summaries."""
    terms = edits.select(explode(distinct_terms("comment")).alias("term"))
    counts = terms.groupBy("term").count()
    share = col("count") / edits.agg(count("*")).scalar()
    return counts.filter(col("count") > 1).select("term", share.alias("usual_share"))


def _find_shared_terms(
    edits: DataFrame, group_col: str, term_freqs: DataFrame
) -> DataFrame:
    """Return the ``share`` and ``lift`` of each term used by multiple editors in a group."""
    group_sizes = edits.groupBy(group_col).agg(count_distinct("user").alias("editors"))
    terms = (
        edits.withColumn("term", explode(distinct_terms("comment")))
        .groupBy(group_col, "term")
        .agg(count_distinct("user").alias("users"))
        .filter(col("users") > 1)
    )
    share = col("users") / col("editors")
    return skew_join(
        skew_join(terms, group_sizes, [group_col]), term_freqs, ["term"]
    ).select(
        group_col,
        "term",
        share.alias("share"),
        (share / col("usual_share")).alias("lift"),
    )


def _extract_topic_cues(burst_edits: DataFrame, term_freqs: DataFrame) -> DataFrame:
    """Return topic cues per burst and hour: the normalized page title and distinctive terms."""
    hours = burst_edits.select("burst", "hour").distinct()
    cue_terms = _find_shared_terms(burst_edits, "burst", term_freqs).filter(
        (col("share") >= _MIN_CUE_SHARE) & (col("lift") >= _MIN_CUE_LIFT)
    )
    title_cues = hours.withColumn("cue", lower(translate("burst.title", "_", " ")))
    term_cues = skew_join(hours, cue_terms, ["burst"]).select(
        "burst", "hour", col("term").alias("cue")
    )
    return title_cues.unionByName(term_cues)


def _extract_key_terms(
    story_edits: DataFrame, term_freqs: DataFrame, max_terms: int
) -> DataFrame:
    candidates = _find_shared_terms(story_edits, "component", term_freqs).filter(
        col("lift") >= _MIN_KEY_TERM_LIFT
    )
    order = [desc(col("share") * log("lift")), "term"]
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return (
        top_n_per_group(candidates, ["component"], order, max_terms)
        .groupBy("component")
        .agg(array_join(sorted_terms, ", ").alias("key_terms"))
    )


def detect_stories(
    events: DataFrame, min_domains: int = 2, min_editors: int = 5, key_terms: int = 5
) -> DataFrame:
    """Return one row per story with its most edited page, time range, counts and key terms.

    Two bursts are linked if they overlap in time and share a title or an otherwise rare term, such
    as a name spelled the same way across languages. A story is a connected component of bursts
    that spans at least ``min_domains`` wikis and ``min_editors`` editors.
    """
    edits = human_page_edits(events).select(
        *PAGE_KEY,
        "user",
        "event_time",
        "comment",
        time_bucket_index("event_time", HOUR).alias("hour"),
    )
    burst_edits = materialize(_find_burst_edits(edits))
    term_freqs = materialize(_compute_term_frequencies(edits))
    components = connected_groups(
        _extract_topic_cues(burst_edits, term_freqs), "burst", ["cue", "hour"]
    )
    story_edits = materialize(
        skew_join(burst_edits, components, ["burst"]).drop("burst")
    )

    story_stats = story_edits.groupBy("component").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        count_distinct("domain").alias("domains"),
        count_distinct("user").alias("editors"),
        count("*").alias("edit_count"),
    )
    top_page = F.min(struct(-col("count"), *PAGE_KEY))
    top_pages = (
        story_edits.groupBy("component", *PAGE_KEY)
        .count()
        .groupBy("component")
        .agg(
            *(top_page[name].alias(f"lead_{name}") for name in PAGE_KEY),
            count("*").alias("pages"),
        )
    )
    return (
        story_stats.filter(
            (col("domains") >= min_domains) & (col("editors") >= min_editors)
        )
        .join(top_pages, "component")
        .join(
            _extract_key_terms(story_edits, term_freqs, key_terms), "component", "left"
        )
        .fillna("", ["key_terms"])
        .select(
            *("lead_domain", "lead_title", "start_time", "end_time"),
            *("pages", "domains", "editors", "edit_count", "key_terms"),
        )
    )
