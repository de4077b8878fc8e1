"""Entry points that build, persist and query sketches from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.sketches.distinct import daily_sketches, roll_up_sketches
from changeloom.sketches.heavy import heavy_pages, run_heavy_pages
from changeloom.sketches.lags import lag_quantiles
from changeloom.sketches.seen import build_seen_filter, screen_records
from changeloom.sources.dataset import Dataset
from changeloom.sources.workspace import Workspace
from changeloom.streaming.runner import UNTIL_DRAINED


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct editors and pages per wiki."""
    sketch_table = Workspace(spark).table("daily_sketches")
    sketch_table.replace(daily_sketches(Dataset(spark, data_dir).stream_changes()))
    return roll_up_sketches(sketch_table.read())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail ingestion lag per wiki."""
    return lag_quantiles(Dataset(spark, data_dir).topic_records())


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages estimated to account for at least 0.1% of the edits on the topic."""
    topic = Dataset(spark, data_dir).topic()
    workspace = Workspace(spark)
    run_heavy_pages(topic, workspace, "counters", workspace.checkpoints, UNTIL_DRAINED)
    return heavy_pages(workspace.read("counters"))


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Bloom filter to flag topic records whose event may already be in the raw table."""
    dataset = Dataset(spark, data_dir)
    filter_table = Workspace(spark).table("seen_ids")
    filter_table.replace(build_seen_filter(dataset.stream_changes()))
    return screen_records(dataset.topic_records(), filter_table.read())
