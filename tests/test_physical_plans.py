"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql.functions import col

from changeloom.catalogue import all_queries
from changeloom.jobs.backfill import select_files
from changeloom.operators import queries
from changeloom.operators.parse import parse_events
from changeloom.operators.rollup import located_hourly_counts
from changeloom.reports import domains
from changeloom.reports.queries import activity_cube
from changeloom.sources.dataset import Dataset
from tests.support import event, make_events_df, get_executed_plan

DECLARATIVE_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.split(".")[1] in ("operators", "audits", "reports")
}


def test_summary_reads_three_fields_and_shuffles_partial_counts_once(spark, sample_dir):
    plan = get_executed_plan(queries.hourly_edit_counts(spark, sample_dir))
    assert "EqualTo(type,edit)" in plan
    assert (
        "ReadSchema: struct<meta:struct<dt:string,domain:string>,type:string>" in plan
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


def test_parsing_does_not_shuffle(spark, large_dir):
    assert "Exchange" not in get_executed_plan(queries.parse_changes(spark, large_dir))


def test_file_selection_pushes_filters_down_to_scan(spark, sample_dir):
    files = Dataset(spark, sample_dir).archive_files()
    plan = get_executed_plan(
        select_files(files, files.drop("content").orderBy("file_id").limit(1))
    )
    (scan,) = (line for line in plan.splitlines() if "content:string" in line)
    pushed_filters = scan.split("PushedFilters")[1]
    assert (
        "LessThanOrEqual(file_id" in pushed_filters
        and "GreaterThanOrEqual(landed_at" in pushed_filters
    )


def test_filters_do_not_reparse_payloads_or_timestamps(spark, sample_dir):
    events = parse_events(Dataset(spark, sample_dir).topic_records())
    plan = get_executed_plan(located_hourly_counts(events))
    assert plan.count("from_json(StructField") == 1
    assert len([line for line in plan.splitlines() if "as timestamp" in line]) == 1


def test_cube_is_reaggregated_before_shuffle(spark, awkward_dir):
    plan_above_generate = get_executed_plan(activity_cube(spark, awkward_dir)).split(
        "Generate"
    )[0]
    (shuffle,) = (
        line for line in plan_above_generate.splitlines() if "Exchange" in line
    )
    assert "user#" not in shuffle


def test_cube_partition_count_scales_with_user_count(spark):
    users = spark.range(400_000).select(col("id").cast("string").alias("user"))
    cube = domains.activity_cube(
        users.crossJoin(make_events_df(spark, [event()]).drop("user"))
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(user#\d+, (\d+)\)", get_executed_plan(cube)
    )
    assert 400_000 / int(num_partitions) <= 50_000
    assert [(row.event_count, row.users) for row in cube.collect()] == [
        (400_000, 400_000)
    ] * 16


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_no_python_udfs_cartesian_products_or_nested_loop_joins(
    spark, awkward_dir, name
):
    plan = (
        DECLARATIVE_QUERIES[name](spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)
