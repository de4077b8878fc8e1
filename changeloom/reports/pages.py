"""Page-level reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    get,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from changeloom.functions.events import has_page, is_article, is_edit, is_human_edit
from changeloom.functions.times import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    whole_units_between,
)
from changeloom.operators.timeline import human_page_edits, with_valid_event_time
from changeloom.plans.intervals import earliest_peak, count_trailing_distinct
from changeloom.plans.joins import skew_join
from changeloom.plans.ordered import filter_by_predecessors, top_n_per_group
from changeloom.schema import PAGE_KEY


def top_pages_daily(events: DataFrame, size: int = 10) -> DataFrame:
    """Return the most edited articles per wiki and day, breaking ties by most editors, then title."""
    counts = (
        with_valid_event_time(events.filter(is_edit() & is_article() & has_page()))
        .groupBy("event_day", *PAGE_KEY)
        .agg(count("*").alias("edit_count"), count_distinct("user").alias("editors"))
    )
    order_by = [desc("edit_count"), desc("editors"), "title"]
    return top_n_per_group(counts, ["event_day", "domain"], order_by, size).select(
        "event_day", "domain", "place", "title", "edit_count", "editors"
    )


def cross_site_titles(events: DataFrame, min_domains: int = 3) -> DataFrame:
    """Find article titles with human edits on at least ``min_domains`` wikis in one day.

    The result includes the wiki where the title was edited first and ``spread_time``, when it
    reached ``min_domains`` wikis. The collected list is bounded at one entry per wiki.
    """
    group_keys = ["event_day", "title"]
    is_domain_row = col("domain").isNotNull()
    first_edit = when(is_domain_row, struct("first_time", "domain"))
    return (
        human_page_edits(events.filter(is_article()))
        .groupingSets(
            [[*group_keys, "domain"], [*group_keys, "user"]],
            *group_keys,
            "domain",
            "user",
        )
        .agg(count("*").alias("edit_count"), F.min("event_time").alias("first_time"))
        .groupBy(*group_keys)
        .agg(
            count("domain").alias("domains"),
            count("user").alias("editors"),
            F.sum(when(is_domain_row, col("edit_count"))).alias("edit_count"),
            sort_array(collect_list(first_edit)).alias("arrivals"),
        )
        .filter(col("domains") >= min_domains)
        .withColumns(
            {
                "first_time": get("arrivals", 0)["first_time"],
                "first_domain": get("arrivals", 0)["domain"],
                "spread_time": get("arrivals", min_domains - 1)["first_time"],
            }
        )
        .drop("arrivals")
    )


def page_bursts(
    events: DataFrame, min_editors: int = 5, span: timedelta = HOUR
) -> DataFrame:
    """Find pages with at least ``min_editors`` distinct human editors in a sliding ``span``.

    Such bursts are a signal of breaking news.
    """
    return (
        count_trailing_distinct(human_page_edits(events), PAGE_KEY, ["user"], span)
        .filter(col("present") >= min_editors)
        .groupBy(*PAGE_KEY)
        .agg(
            F.max("present").alias("peak_editors"),
            earliest_peak().alias("peak_time"),
            F.min("event_time").alias("first_alert_time"),
        )
    )


def edit_wars(
    events: DataFrame, min_comebacks: int = 3, within: timedelta = DAY
) -> DataFrame:
    """Find pairs of human editors who repeatedly alternate edits on a page.

    A comeback is the last of three consecutive edits by A, B and A that span at most ``within``.
    Redelivered edits are deduplicated.
    """
    user = col("user")
    previous_user = col("previous_1.user")
    comebacks = filter_by_predecessors(
        human_page_edits(events).select(*PAGE_KEY, "event_time", "user").distinct(),
        (user != previous_user)
        & (user == col("previous_2.user"))
        & (micros_between("previous_2.event_time", "event_time") <= to_micros(within)),
        keys=PAGE_KEY,
        order=["event_time", "user"],
        depth=2,
    )
    user_pair = [
        least(user, previous_user).alias("user_a"),
        greatest(user, previous_user).alias("user_b"),
    ]
    return (
        comebacks.groupBy(*PAGE_KEY, *user_pair)
        .agg(
            count("*").alias("comebacks"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .filter(col("comebacks") >= min_comebacks)
    )


def new_page_first_response(events: DataFrame) -> DataFrame:
    """Return each new page's first human editor other than its creator, and the response time."""
    is_creation = (col("type") == "new") & col("user").isNotNull()
    time_and_user = struct("event_time", "user")
    creations = (
        with_valid_event_time(events.filter(is_creation & has_page()))
        .groupBy(*PAGE_KEY)
        .agg(
            F.min("event_time").alias("created_at"),
            F.min(time_and_user)["user"].alias("creator"),
        )
    )
    is_response = (
        is_human_edit()
        & (col("event_time") > col("created_at"))
        & (col("user") != col("creator"))
    )
    first_response = F.min(when(is_response, time_and_user))
    # Include creation events so that the join does not drop pages with no edits.
    changes = with_valid_event_time(
        events.filter((is_creation | is_human_edit()) & has_page())
    )
    return (
        skew_join(changes, creations, PAGE_KEY)
        .groupBy(*PAGE_KEY, "created_at", "creator")
        .agg(
            first_response["user"].alias("responder"),
            first_response["event_time"].alias("responded_at"),
        )
        .withColumn(
            "wait_seconds", whole_units_between("created_at", "responded_at", SECOND)
        )
    )
