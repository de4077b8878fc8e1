"""Wiki-level reports.

Each report aggregates the events first, so a window partition holds at most one row per wiki, or
one row per hour for a single wiki, regardless of event volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sqrt,
    stack,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from changeloom.functions.events import domain, has_domain, is_edit, is_human_edit
from changeloom.functions.text import is_ip_address
from changeloom.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    time_bucket_start,
    utc_hour_of_day,
    week_start,
)
from changeloom.operators.rollup import located_hourly_counts
from changeloom.operators.timeline import with_valid_event_time, with_event_time
from changeloom.plans.lineage import materialize, materialize_with_metric

_CUBE_ROWS_PER_TASK = 50_000


def _domain_hour_window():
    return Window.partitionBy("domain").orderBy(time_bucket_index("event_hour", HOUR))


def dense_hourly_series(events: DataFrame) -> DataFrame:
    """Return zero-filled hourly edit counts per wiki for every day on which any wiki has an edit.

    Adds a 24-hour moving average and a running total. An outlier date adds only that one day.
    The list of days sent to every task is bounded by the number of calendar days.
    """
    hourly_counts = materialize(located_hourly_counts(events))
    active_days = hourly_counts.agg(
        collect_set(time_bucket_index("event_hour", DAY))
    ).scalar()
    start_hour = col("day") * 24
    hourly_grid = (
        hourly_counts.select("domain")
        .distinct()
        .withColumn("days", active_days)
        .select("domain", explode("days").alias("day"))
        .select("domain", explode(sequence(start_hour, start_hour + 23)).alias("hour"))
        .select("domain", time_bucket_start(col("hour"), HOUR).alias("event_hour"))
    )
    window = _domain_hour_window()
    edit_sum = F.sum("edit_count")
    return (
        hourly_grid.join(hourly_counts, ["domain", "event_hour"], "left")
        .fillna(0, ["edit_count"])
        .withColumns(
            {
                "moving_average": edit_sum.over(window.rangeBetween(-23, 0)) / 24,
                "running_total": edit_sum.over(window),
            }
        )
    )


def top_domains_hourly(events: DataFrame, size: int = 5) -> DataFrame:
    """Return each hour's top ``size`` wikis by edits, with their share and previous-hour rank."""
    hour_window = Window.partitionBy("event_hour")
    hour_index = time_bucket_index("event_hour", HOUR)
    previous = lag(struct(hour_index.alias("hour_no"), "place")).over(
        _domain_hour_window()
    )
    return (
        located_hourly_counts(events)
        .select(
            "event_hour",
            row_number()
            .over(hour_window.orderBy(desc("edit_count"), "domain"))
            .alias("place"),
            "domain",
            "edit_count",
            (col("edit_count") / F.sum("edit_count").over(hour_window)).alias("share"),
        )
        .withColumn(
            "previous_place",
            when(previous["hour_no"] == hour_index - 1, previous["place"]),
        )
        .filter(col("place") <= size)
    )


def domain_spikes(
    events: DataFrame, min_edits: int = 5, min_z_score: float = 3.0
) -> DataFrame:
    """Detect hourly edit spikes by z-score against each wiki's preceding 24 hours.

    Hours without edits count as 0. The score is computed from integer-valued sums with one final
    division, so rounding cannot push a value that is exactly at the threshold over it.
    """
    num_hours = 24
    baseline_window = _domain_hour_window().rangeBetween(-num_hours, -1)
    count = col("edit_count").cast("double")
    total = zeroifnull(F.sum(count).over(baseline_window))
    sum_squares = zeroifnull(F.sum(count * count).over(baseline_window))
    scaled_stddev = sqrt(greatest(num_hours * sum_squares - total * total, lit(0)))
    return (
        located_hourly_counts(events)
        .select(
            "domain",
            "event_hour",
            "edit_count",
            (total / num_hours).alias("baseline_mean"),
            (scaled_stddev / num_hours).alias("baseline_sd"),
            (
                (num_hours * count - total) / greatest(scaled_stddev, lit(num_hours))
            ).alias("z_score"),
        )
        .filter((col("edit_count") >= min_edits) & (col("z_score") > min_z_score))
    )


def domain_weekly_growth(events: DataFrame) -> DataFrame:
    """Compute week-over-week edit growth per wiki, including the week its edits drop to zero."""
    week = col("week")
    count = col("count")
    zero = lit(0).cast("long")
    stacked_weeks = stack(lit(2), week, count, zero, date_add(week, 7), zero, count)
    edit_count = col("edit_count")
    previous_count = col("previous_count")
    return (
        with_valid_event_time(events.filter(is_edit() & has_domain()))
        .groupBy("domain", week_start("event_day").alias("week"))
        .count()
        .select(
            "domain", stacked_weeks.alias("week_start", "edit_count", "previous_count")
        )
        .groupBy("domain", "week_start")
        .agg(
            F.sum(edit_count).alias("edit_count"),
            F.sum(previous_count).alias("previous_count"),
        )
        .withColumn("growth", try_divide(edit_count - previous_count, previous_count))
        .withColumn(
            "share",
            try_divide(
                edit_count, F.sum(edit_count).over(Window.partitionBy("week_start"))
            ),
        )
        .filter(col("share").isNotNull())
    )


def activity_cube(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users for every subset of domain, type, namespace and bot.

    ``rolled_up`` is a bitmask of the omitted dimensions: 8, 4, 2 and 1 in that order. Events are
    pre-aggregated by user and dimensions, then repartitioned by user before being exploded into
    the 16 grouping sets. Spark's built-in ``cube`` would shuffle all 16 copies. The partition
    count scales with the pre-aggregated row count, which bounds the exploded rows per task.
    """
    dimension_bits = {"domain": 8, "type": 4, "namespace": 2, "bot": 1}
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in dimension_bits.items()
    }
    user_counts = (
        events.withColumn("domain", domain()).groupBy(*dimension_bits, "user").count()
    )
    user_counts, row_count = materialize_with_metric(user_counts, F.count("*"))
    num_tasks = math.ceil((row_count or 0) / _CUBE_ROWS_PER_TASK)
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    # If the rows fit in one task no bound is needed, so let Spark choose the partition count.
    repartition_args = (
        (max(num_tasks, parallelism), "user") if num_tasks > 1 else ("user",)
    )
    return (
        user_counts.repartition(*repartition_args)
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(dimension_bits.values()))))
        )
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *dimension_bits, "user")
        .agg(F.sum("count").alias("count"))
        .groupBy("rolled_up", *dimension_bits)
        .agg(F.sum("count").alias("event_count"), F.count("user").alias("users"))
    )


def weekly_rhythm(events: DataFrame) -> DataFrame:
    """Return zero-filled human edit counts per wiki, UTC weekday (1 is Monday) and hour."""
    hour_of_week = weekday("event_day") * 24 + utc_hour_of_day("event_time")
    edit_count = zeroifnull(try_element_at("cells", col("cell")))
    return (
        with_valid_event_time(events.filter(is_human_edit() & has_domain()))
        .groupBy("domain", hour_of_week.alias("cell"))
        .count()
        .groupBy("domain")
        .agg(
            map_from_entries(collect_list(struct("cell", "count"))).alias("cells"),
            F.sum("count").alias("total"),
        )
        .withColumn("cell", explode(sequence(lit(0), lit(7 * 24 - 1))))
        .select(
            "domain",
            (floor(col("cell") / 24) + 1).cast("int").alias("weekday"),
            (col("cell") % 24).alias("hour_of_day"),
            edit_count.alias("edit_count"),
            (edit_count / col("total")).alias("share"),
        )
    )


def bot_share_daily(events: DataFrame) -> DataFrame:
    """Count daily edits per wiki by author type: bot, unknown, IP address or account."""
    author_type = (
        when(col("bot"), "bot")
        .when(isnull("bot") | isnull("user"), "unknown")
        .when(is_ip_address(col("user")), "address")
        .otherwise("account")
    )
    return (
        with_event_time(events.filter(is_edit()))
        .withColumn("author", author_type)
        .groupBy("event_day", "domain")
        .agg(
            *(
                count_if(col("author") == kind).alias(f"{kind}_edits")
                for kind in ("bot", "unknown", "address", "account")
            ),
            (count_if("bot") / F.count("*")).alias("bot_share"),
        )
    )


def text_growth_daily(events: DataFrame) -> DataFrame:
    """Compute daily edit counts and net byte change per wiki. Requires the size columns.

    Rows written before those columns were added count toward ``edit_count``, not ``sized_edits``.
    """
    byte_delta = col("length.new").cast("decimal(20, 0)") - col("length.old")
    return (
        with_event_time(events.filter(is_edit()))
        .groupBy("event_day", "domain")
        .agg(
            F.count("*").alias("edit_count"),
            count_if("minor").alias("minor_edits"),
            F.count(byte_delta).alias("sized_edits"),
            F.sum(byte_delta).try_cast("long").alias("net_bytes"),
        )
    )
