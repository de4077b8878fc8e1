"""Queries that run each streaming job on a dataset's topic and return the final table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators.parse import flatten_meta
from changeloom.sources.dataset import Dataset
from changeloom.sources.workspace import Workspace
from changeloom.streaming import counters, novelty, pages
from changeloom.streaming.runner import UNTIL_DRAINED


def _run_until_drained(
    run_job: Callable[..., None], dataset: Dataset, **kwargs: object
) -> DataFrame:
    workspace = Workspace(dataset.spark)
    run_job(
        topic=dataset.topic(),
        database=workspace,
        target_table="live",
        checkpoint_base=workspace.checkpoints,
        cadence=UNTIL_DRAINED,
        **kwargs,
    )
    return workspace.read("live")


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edit counts by hour and domain."""
    return _run_until_drained(counters.run_hourly_summary, Dataset(spark, data_dir))


def stream_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that reach five edits in a one-hour sliding window."""
    return _run_until_drained(counters.run_hot_pages, Dataset(spark, data_dir))


def stream_editor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active human editors of each wiki."""
    return _run_until_drained(counters.run_editor_leaderboard, Dataset(spark, data_dir))


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with activity far above the raw table's baseline for that wiki and hour of day."""
    dataset = Dataset(spark, data_dir)
    return _run_until_drained(
        counters.run_surge_alerts, dataset, history=dataset.stream_changes()
    )


def stream_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events that are not already in the raw table."""
    dataset = Dataset(spark, data_dir)
    history = dataset.stream_changes()
    deduplicated = _run_until_drained(
        novelty.run_dedup_ingest, dataset, history=history, side_table="unidentified"
    )
    return flatten_meta(deduplicated)


def stream_new_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first edit of each human editor with no history on that wiki in the raw table."""
    dataset = Dataset(spark, data_dir)
    return _run_until_drained(
        novelty.run_new_editors, dataset, history=dataset.stream_changes()
    )


def page_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each page in the raw table or on the topic."""
    dataset = Dataset(spark, data_dir)
    return _run_until_drained(
        pages.run_page_state, dataset, history=dataset.stream_changes()
    )


def stream_page_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit sessions (episodes) of each page."""
    return _run_until_drained(pages.run_page_episodes, Dataset(spark, data_dir))


def stream_new_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page creations joined to the edits made in the page's first hour."""
    return _run_until_drained(pages.run_new_page_edits, Dataset(spark, data_dir))
