"""Test that shuffles stay balanced when one user, page, wiki or event ID has half the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    least,
    lit,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    timestamp_seconds,
    when,
    xxhash64,
)

from changeloom.audits import delivery, fields
from changeloom.graphs.attention import page_transitions
from changeloom.jobs.maintenance import find_exposed_events
from changeloom.jobs.unify import smallest_copies
from changeloom.reports import domains, editors, pages, trends
from changeloom.schema import EVENT_SCHEMA
from tests.support import settings

TASKS = 16
MAX_TASK_SHARE = 3 / TASKS


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    def make_skewed_column(name, num_cold_keys):
        bucket = pmod(xxhash64(lit(name), "id"), lit(2 * num_cold_keys))
        return least(bucket, lit(num_cold_keys)).cast("string").alias(name)

    event_time = (
        timestamp_seconds(1_741_000_000 + 50 * col("id")).cast("string").alias("dt")
    )
    events = spark.range(30_000, numPartitions=2).select(
        struct(
            make_skewed_column("id", 10**9),
            event_time,
            lit("a.example").alias("domain"),
        ).alias("meta"),
        (1000 * col("id")).alias("id"),
        make_skewed_column("title", 5000),
        make_skewed_column("user", 5000),
    )
    constants = {"type": "edit", "namespace": 0, "bot": False, "wiki": "awiki"}
    events = events.withColumns({name: lit(value) for name, value in constants.items()})
    path = str(tmp_path_factory.mktemp("lopsided") / "events")
    events.to(EVENT_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def shuffle_sizes(node):
    """Yield partition sizes in bytes for each shuffle at or below an executed plan node."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type.endswith("QueryStageExec"):
        yield from shuffle_sizes(node.plan())
    for index in range(node.children().size()):
        yield from shuffle_sizes(node.children().apply(index))


def largest_task_share(df):
    """Return the largest shuffle partition's size as a fraction of the query's largest shuffle."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(TASKS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(df.sparkSession, shuffle_conf):
        assert df.toArrow().num_rows
    shuffles = list(
        shuffle_sizes(df._jdf.queryExecution().executedPlan().executedPlan())
    )
    return max(map(max, shuffles)) / max(map(sum, shuffles))


@pytest.mark.parametrize("key", ["user", "title", "meta.id"])
def test_naive_window_exceeds_skew_threshold(lopsided, key):
    numbered = lopsided.withColumn(
        "n", row_number().over(Window.partitionBy(key).orderBy("id"))
    )
    assert largest_task_share(numbered) > MAX_TASK_SHARE


def exposed_events_with_a_hidden_user(events):
    return find_exposed_events(
        events.withColumn("user", when(col("id") % 7 > 0, col("user")))
    )


@pytest.mark.parametrize(
    "analysis",
    [
        delivery.change_id_gaps,
        delivery.duplicate_inflation,
        pytest.param(
            lambda events: delivery.conflicting_copies(events, events), id="conflicts"
        ),
        pytest.param(
            lambda events: delivery.reconcile_routes(events, events), id="reconcile"
        ),
        exposed_events_with_a_hidden_user,
        fields.field_profile,
        smallest_copies,
        domains.activity_cube,
        pages.top_pages_daily,
        pages.page_bursts,
        pytest.param(
            lambda events: pages.edit_wars(events, min_comebacks=1), id="edit_wars"
        ),
        trends.trending_pages,
        editors.rolling_active_editors,
        editors.edit_concentration,
        editors.undone_edits,
        pytest.param(
            lambda events: editors.unflagged_fast_editors(events, 2), id="fast_editors"
        ),
        page_transitions,
    ],
)
def test_hot_keys_do_not_skew_shuffle(lopsided, analysis):
    assert largest_task_share(analysis(lopsided)) < MAX_TASK_SHARE


def test_hot_key_within_ten_minute_burst_does_not_skew_shuffle(lopsided):
    event_time = timestamp_seconds(pmod(F.hash("id"), lit(600))).cast("string")
    burst_df = lopsided.withColumn("meta", col("meta").withField("dt", event_time))
    assert largest_task_share(page_transitions(burst_df)) < MAX_TASK_SHARE
    assert largest_task_share(pages.page_bursts(burst_df)) < MAX_TASK_SHARE


def with_meta_dt(events, event_time):
    return events.withColumn("meta", col("meta").withField("dt", event_time))


def test_hot_key_with_identical_date_only_timestamps_does_not_skew_shuffle(lopsided):
    id_str = col("id").cast("string")
    midnight_df = with_meta_dt(lopsided, lit("2025-03-03")).withColumn(
        "comment", lit("undo")
    )
    unique_users_df = midnight_df.withColumn(
        "user", concat(lit("The same prefix "), id_str)
    )
    edit_pair_df = with_meta_dt(unique_users_df.limit(2), lit("2025-03-04")).withColumn(
        "title", lit("War")
    )
    edit_war_df = unique_users_df.union(edit_pair_df).union(
        with_meta_dt(edit_pair_df, lit("2025-03-04 00:01:00"))
    )
    assert largest_task_share(editors.undone_edits(unique_users_df)) < MAX_TASK_SHARE
    assert (
        largest_task_share(pages.edit_wars(edit_war_df, min_comebacks=1))
        < MAX_TASK_SHARE
    )
    assert (
        largest_task_share(page_transitions(midnight_df.withColumn("title", id_str)))
        < MAX_TASK_SHARE
    )


def test_hot_key_with_distinct_millisecond_timestamps_does_not_skew_shuffle(lopsided):
    id_str = col("id").cast("string")
    burst_df = with_meta_dt(lopsided, timestamp_micros("id").cast("string"))
    assert (
        largest_task_share(pages.page_bursts(burst_df.withColumn("user", id_str)))
        < MAX_TASK_SHARE
    )
    assert largest_task_share(editors.unflagged_fast_editors(burst_df)) < MAX_TASK_SHARE
