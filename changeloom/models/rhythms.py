"""K-means clustering of wikis by the hourly distribution of their human edits."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    floor,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from changeloom.functions.events import has_domain, is_human_edit
from changeloom.functions.times import utc_hour_of_day
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.lineage import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 1e-12

Centroids = dict[int, list[float]]


def build_daily_profiles(events: DataFrame, min_edits: int) -> DataFrame:
    """Compute each wiki's share of human edits per UTC hour and its peak hour (earliest if tied)."""
    hourly_counts = transform(
        lit(list(_HOURS)), lambda hour: zeroifnull(try_element_at("by_hour", hour))
    )
    peak_hour = array_position("profile", array_max("profile")) - 1
    return (
        with_valid_event_time(events.filter(is_human_edit() & has_domain()))
        .groupBy("domain", utc_hour_of_day("event_time").alias("hour"))
        .count()
        .groupBy("domain")
        .agg(
            F.sum("count").alias("edit_count"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .filter(col("edit_count") >= min_edits)
        .withColumn(
            "profile", transform(hourly_counts, lambda count: count / col("edit_count"))
        )
        .select(
            "domain", "edit_count", peak_hour.cast("int").alias("peak_hour"), "profile"
        )
    )


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _compute_centroids(assignments: DataFrame) -> Centroids:
    shares = assignments.select("cluster", posexplode("profile").alias("hour", "share"))
    centroids: Centroids = {}
    for cluster, _, share in sorted(
        shares.groupBy("cluster", "hour").avg("share").collect()
    ):
        centroids.setdefault(cluster, []).append(share)
    return centroids


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    def to_candidate(entry: Column) -> Column:
        cluster = entry["key"].cast("int").alias("cluster")
        return struct(_euclidean_distance(entry["value"]).alias("distance"), cluster)

    entries = map_entries(
        from_json(lit(json.dumps(centroids)), "map<string, array<double>>")
    )
    nearest = profiles.withColumn(
        "nearest", array_min(transform(entries, to_candidate))
    )
    return nearest.select(*profiles.columns, "nearest.cluster", "nearest.distance")


def domain_rhythm_clusters(
    events: DataFrame, clusters: int = 4, min_edits: int = 20
) -> DataFrame:
    """Run k-means on daily profiles and return each wiki's ``cluster`` and centroid ``distance``.

    Clusters are initialized from equal-width bins of the peak hour, so the result needs no random
    seed and its inertia is no worse than that of the initial binning. Each iteration collects only
    the centroids to the driver.
    """
    profiles = materialize(build_daily_profiles(events, min_edits))
    initial_cluster = floor(col("peak_hour") * clusters / len(_HOURS)).cast("int")
    assignments = profiles.withColumns(
        {"cluster": initial_cluster, "distance": lit(0.0)}
    )
    previous: Centroids = {}
    for _ in range(_MAX_ITERATIONS):
        if not _centroids_changed(
            centroids := _compute_centroids(assignments), previous
        ):
            return assignments.drop("profile")
        assignments = _assign_clusters(profiles, centroids)
        previous = centroids
    raise RuntimeError(f"The clusters have not settled after {_MAX_ITERATIONS} steps.")


def _centroids_changed(current: Centroids, previous: Centroids) -> bool:
    return any(
        cluster not in previous
        or math.dist(centroid, previous[cluster]) > _CONVERGENCE_TOLERANCE
        for cluster, centroid in current.items()
    )
