"""Queries that fit each model on the raw table of a dataset directory.

Predictive models train only on events before ``split_at``, leaving later events as a holdout set
for evaluation.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeloom.functions.times import timestamp_literal, utc_date
from changeloom.models import (
    bots,
    forecast,
    outliers,
    rhythms,
    stories,
    suggestions,
    undo_risk,
)
from changeloom.operators.rollup import located_hourly_counts
from changeloom.plans.lineage import materialize
from changeloom.sources.dataset import Dataset
from changeloom.sources.workspace import Workspace
from changeloom.streaming.runner import UNTIL_DRAINED

SPLIT_AT = datetime(2025, 3, 17, tzinfo=UTC)


def bot_classifier(
    spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Score each user-day from ``split_at`` onward for bot-like behavior."""
    examples = materialize(
        bots.build_daily_features(Dataset(spark, data_dir).stream_changes())
    )
    is_training = col("event_day") < utc_date(timestamp_literal(split_at))
    model_path = f"{Workspace(spark).folder}/bot_model"
    bots.fit_bot_model(examples.filter(is_training), model_path)
    return bots.score_bots(examples.filter(~is_training), model_path)


def edit_volume_forecast(
    spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Return each wiki's forecast and actual edit counts for the week starting at ``split_at``."""
    counts = materialize(
        located_hourly_counts(Dataset(spark, data_dir).stream_changes())
    )
    table = Workspace(spark).table("forecasts")
    table.replace(forecast.forecast_week(counts, split_at))
    return forecast.with_actuals(table.read(), counts)


def page_recommendations(
    spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Recommend ten pages to each active editor as of ``split_at``."""
    events = Dataset(spark, data_dir).stream_changes()
    table = Workspace(spark).table("suggestions")
    table.replace(suggestions.page_recommendations(events, split_at))
    return table.read()


def domain_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wikis into four clusters by the hourly distribution of their human edits."""
    return rhythms.domain_rhythm_clusters(Dataset(spark, data_dir).stream_changes())


def story_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect news stories that caused edit bursts on multiple wikis."""
    return stories.detect_stories(Dataset(spark, data_dir).stream_changes())


def unusual_editor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for review by anomalies in their pace, reach and edit summaries."""
    return outliers.unusual_editor_scores(Dataset(spark, data_dir).stream_changes())


def stream_undo_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the undo risk of each edit on the topic with a model trained on the full raw table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    model_path = f"{workspace.folder}/undo_model"
    undo_risk.train_undo_model(dataset.stream_changes(), model_path)
    undo_risk.run_undo_risk(
        dataset.topic(),
        model_path,
        workspace,
        "risks",
        workspace.checkpoints,
        UNTIL_DRAINED,
    )
    return workspace.read("risks")
