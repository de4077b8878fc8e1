"""Week-ahead forecasts of hourly edit counts per wiki."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from changeloom.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    time_bucket_index,
    time_bucket_start,
)
from changeloom.operators.rollup import located_hourly_counts
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import materialize

HOURS_PER_WEEK = 7 * 24

# Weights are fixed-point integers so that the median does not depend on summation order.
_FIXED_POINT_SCALE = 10**6


def _compute_day_weights(
    history: DataFrame, start: datetime, half_weight_days: int
) -> DataFrame:
    """Weight each day by its number of active hours across all wikis, decayed by age.

    This downweights outlier dates and outages, and keeps spikes from inflating a day's weight much.
    """
    age_days = time_bucket_index(timestamp_literal(start), DAY) - col("day")
    weight = count("*") * ceil(
        _FIXED_POINT_SCALE / (1 + (age_days / half_weight_days) ** 2)
    )
    return history.groupBy("day").agg(weight.alias("weight"))


def forecast_week(
    counts: DataFrame, start: datetime, half_weight_days: int = 28
) -> DataFrame:
    """Return a ``forecast`` for the 168 hours from ``start``, for every domain seen before then.

    ``counts`` has ``domain``, ``event_hour`` and ``edit_count``; hours at or after ``start`` are
    ignored. The forecast is the weighted median count at that hour of day, plus or minus one hour,
    over all earlier days, treating missing hours as zero. The median is robust to spikes and
    minimises absolute error.
    """
    history = counts.filter(col("event_hour") < timestamp_literal(start))
    history = history.withColumn("day", time_bucket_index("event_hour", DAY))
    day_weights = _compute_day_weights(history, start, half_weight_days)
    hour_index = time_bucket_index("event_hour", HOUR)
    group_keys = ["domain", "hour_of_day"]
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*group_keys).orderBy(desc("edit_count"))
    )
    medians = (
        skew_join(history, day_weights, ["day"])
        .withColumn("near_hour", explode(sequence(hour_index - 1, hour_index + 1)))
        .withColumn("hour_of_day", pmod("near_hour", lit(24)))
        .withColumn("at_least", cumulative_weight)
        .filter(2 * col("at_least") >= 3 * day_weights.agg(F.sum("weight")).scalar())
        .groupBy(*group_keys)
        .agg(F.max("edit_count").cast("double").alias("forecast"))
    )
    start_hour = time_bucket_index(timestamp_literal(start), HOUR)
    return (
        history.select("domain")
        .distinct()
        .withColumn(
            "hour_no", explode(sequence(start_hour, start_hour + HOURS_PER_WEEK - 1))
        )
        .withColumn("hour_of_day", pmod("hour_no", lit(24)))
        .join(medians, ["domain", "hour_of_day"], "left")
        .select(
            "domain",
            time_bucket_start(col("hour_no"), HOUR).alias("event_hour"),
            zeroifnull("forecast").alias("forecast"),
        )
    )


def edit_volume_forecast(
    events: DataFrame, cutoff: datetime, half_weight_days: int = 28
) -> DataFrame:
    """Forecast each wiki's hourly edit counts for the week starting at ``cutoff``."""
    return forecast_week(
        materialize(located_hourly_counts(events)), cutoff, half_weight_days
    )


def with_actuals(forecasts: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each forecast to its ``actual_count`` and the prior-week baseline ``naive_count``."""
    join_keys = ["domain", "event_hour"]
    week_later = time_bucket_start(
        time_bucket_index("event_hour", HOUR) + HOURS_PER_WEEK, HOUR
    )
    actuals = counts.select(*join_keys, col("edit_count").alias("actual_count"))
    baseline = counts.select("domain", week_later, "edit_count").toDF(
        *join_keys, "naive_count"
    )
    return (
        forecasts.join(actuals, join_keys, "left")
        .join(baseline, join_keys, "left")
        .fillna(0, ["actual_count", "naive_count"])
        .select(*join_keys, "actual_count", "naive_count", "forecast")
    )
