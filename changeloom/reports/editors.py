"""Reports on human and bot editors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    nvl2,
    sequence,
    stack,
    when,
    zeroifnull,
)

from changeloom.functions.events import (
    domain,
    event_id,
    has_domain,
    has_page,
    is_edit,
    is_human_edit,
    user_name,
)
from changeloom.functions.text import is_revert
from changeloom.functions.times import MINUTE
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.intervals import (
    earliest_peak,
    count_trailing_distinct,
    with_session_start,
)
from changeloom.plans.ordered import filter_by_predecessors
from changeloom.schema import PAGE_KEY


def rolling_active_editors(events: DataFrame) -> DataFrame:
    """Return exact counts of daily active, 7-day active and new human editors per wiki.

    Each day with an edit keeps a user active for seven days or until their next such day. These
    intervals never overlap, so they can be counted without a second deduplication.
    """
    user_window = Window.partitionBy("domain", "user").orderBy("event_day")
    days_to_next = datediff(lead("event_day").over(user_window), "event_day")
    is_edit_day = col("offset") == 0
    return (
        with_valid_event_time(events.filter(is_human_edit() & has_domain()))
        .select("domain", "user", "event_day")
        .distinct()
        .withColumns(
            {
                "is_first": lag("event_day").over(user_window).isNull(),
                "stretch": least(days_to_next, lit(7)),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), col("stretch") - 1)))
        .groupBy("domain", date_add("event_day", "offset").alias("event_day"))
        .agg(
            count_if(is_edit_day).alias("daily_editors"),
            count("*").alias("weekly_editors"),
            count_if(is_edit_day & col("is_first")).alias("new_editors"),
        )
        .filter(col("daily_editors") > 0)
    )


def editor_sessions(events: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's edits across wikis. Inactivity longer than ``gap`` ends a session."""
    edits = with_valid_event_time(events.filter(is_edit() & col("user").isNotNull()))
    return (
        with_session_start(edits, ["user"], gap)
        .groupBy(user_name(), "session_start", "domain")
        .agg(
            F.max("event_time").alias("session_end"),
            count("*").alias("edit_count"),
            count_distinct("title").alias("titles"),
        )
        .groupBy("user_name", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("edit_count").alias("edit_count"),
            F.sum(nvl2("domain", "titles", lit(0))).alias("pages"),
            count("domain").alias("domains"),
        )
    )


def editor_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention of human editors, grouped into cohorts by first edit date."""
    cohort_window = Window.partitionBy("cohort_day")
    return (
        with_valid_event_time(events.filter(is_human_edit()))
        .select("user", "event_day")
        .distinct()
        .withColumn("cohort_day", F.min("event_day").over(Window.partitionBy("user")))
        .groupBy("cohort_day", datediff("event_day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("active_editors"))
        .withColumn("cohort_size", F.max("active_editors").over(cohort_window))
        .withColumn("retention", col("active_editors") / col("cohort_size"))
    )


def edit_concentration(events: DataFrame) -> DataFrame:
    """Compute each wiki's Gini coefficient, top editor share and editors needed for half its edits.

    To avoid sorting individual editors, those with equal edit counts are grouped into tiers; T
    edits yield fewer than sqrt(2T) tiers. A tier's Gini weight is the number of editors below it
    minus the number above it.
    """
    edits_per_user = col("level")
    tier_size = col("members")
    tiers = (
        events.filter(is_edit() & has_domain() & col("user").isNotNull())
        .groupBy(domain(), "user")
        .agg(count("*").alias("level"))
        .groupBy("domain", "level")
        .agg(count("*").alias("members"))
    )
    domain_window = Window.partitionBy("domain")
    higher_tiers = domain_window.orderBy(edits_per_user.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_editors = col("editors")
    total_edits = col("edit_count")
    editors_above = col("above")
    editors_below = total_editors - editors_above - tier_size
    editors_needed = ceil((total_edits - 2 * col("edits_above")) / (2 * edits_per_user))
    gini_numerator = F.sum(
        (editors_below - editors_above).cast("double") * tier_size * edits_per_user
    )
    return (
        tiers.withColumns(
            {
                "editors": F.sum(tier_size).over(domain_window),
                "edit_count": F.sum(edits_per_user * tier_size).over(domain_window),
                "above": zeroifnull(F.sum(tier_size).over(higher_tiers)),
                "edits_above": zeroifnull(
                    F.sum(edits_per_user * tier_size).over(higher_tiers)
                ),
            }
        )
        .groupBy("domain", "editors", "edit_count")
        .agg(
            (gini_numerator / (total_editors.cast("double") * total_edits)).alias(
                "gini"
            ),
            (F.max(edits_per_user) / total_edits).alias("top_share"),
            F.sum(greatest(least(editors_needed, tier_size), lit(0))).alias(
                "editors_for_half"
            ),
        )
    )


def unflagged_fast_editors(
    events: DataFrame, min_rate: int = 8, span: timedelta = MINUTE
) -> DataFrame:
    """Find users without the bot flag who made at least ``min_rate`` edits within any ``span``.

    Edits are deduplicated, so redelivered events do not inflate the rate.
    """
    edits = with_valid_event_time(events.filter(is_human_edit())).select(
        "user", "event_time", event_id(), col("event_time").alias("edited_at")
    )
    meets_min_rate = col("present") >= min_rate
    return (
        count_trailing_distinct(edits, ["user"], ["edited_at", "meta_id"], span)
        .groupBy(user_name())
        .agg(
            F.max("present").alias("peak_rate"),
            earliest_peak().alias("peak_time"),
            F.sum(when(meets_min_rate, col("entering"))).alias("fast_edits"),
            F.sum("entering").alias("edit_count"),
        )
        .filter(col("peak_rate") >= min_rate)
    )


def undone_edits(events: DataFrame) -> DataFrame:
    """Count each user's edits that were reverted by others, and the reverts they made.

    An edit is reverted if the page's next edit is by another user and its summary indicates a
    revert. Bots are included, and redelivered edits are deduplicated.
    """
    edits = (
        with_valid_event_time(
            events.filter(is_edit() & has_page() & col("user").isNotNull())
        )
        .groupBy(*PAGE_KEY, "event_time", "user")
        .agg(bool_or(is_revert(col("comment"))).alias("says_undo"))
    )
    reverts_other_user = col("says_undo") & (col("previous_1.user") != col("user"))
    reverts = filter_by_predecessors(
        edits, reverts_other_user, keys=PAGE_KEY, order=["event_time", "user"]
    )
    revert_metrics = stack(
        lit(2), "user", lit("undos_made"), "previous_1.user", lit("undone_edits")
    )
    metric_names = ["edit_count", "undos_made", "undone_edits"]
    return (
        edits.select(user_name(), lit("edit_count").alias("part"))
        .union(reverts.select(revert_metrics))
        .groupBy("user_name")
        .agg(*(count_if(col("part") == name).alias(name) for name in metric_names))
        .withColumn("undone_share", col("undone_edits") / col("edit_count"))
    )
