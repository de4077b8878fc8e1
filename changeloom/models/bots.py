"""Bot detection based on a single day of user activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    log,
    log1p,
    regexp_count,
)

from changeloom.functions.events import is_article, is_edit, user_name
from changeloom.functions.times import (
    HOUR,
    MINUTE,
    timestamp_literal,
    micros_between,
    time_bucket_index,
    utc_date,
)
from changeloom.lifecycle import job
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.lineage import materialize
from changeloom.sources.storage import StoragePath

DEFAULT_BOT_SCORE = 0.5


def _feature_aggregates() -> list[Column]:
    """Return the feature aggregates for a user and day. None uses the user name or the bot flag."""
    event_count = count("*")
    comment = coalesce("comment", lit(""))

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / event_count

    def distinct_ratio(column: Column | str) -> Column:
        return approx_count_distinct(column, rsd=0.1) / event_count

    log_event_count = log(event_count)
    timing_features = [
        log1p(
            micros_between(F.min("event_time"), F.max("event_time")) / 1e6 / event_count
        ),
        distinct_ratio(time_bucket_index("event_time", MINUTE)),
        distinct_ratio(time_bucket_index("event_time", HOUR)),
    ]
    activity_features = [
        fraction_where(is_edit()),
        fraction_where(col("type") == "categorize"),
        fraction_where(is_article()),
        distinct_ratio("title"),
        distinct_ratio("domain"),
    ]
    comment_features = [
        distinct_ratio(comment),
        avg(log1p(length(comment))),
        avg(log1p(regexp_count(comment, lit(r"\S+")))),
        fraction_where(comment == ""),
        fraction_where(comment.startswith("/*")),
        fraction_where(comment.contains("[[")),
        fraction_where(comment.rlike(r"^\p{L}++: ")),
        fraction_where(comment.rlike(r"[0-9]")),
    ]
    return [log_event_count, *timing_features, *activity_features, *comment_features]


def build_daily_features(events: DataFrame) -> DataFrame:
    """Build one example per user and day: ``event_count``, the ``is_bot`` label and ``features``.

    Every feature is a fixed-size aggregate, so even the busiest bot shuffles one row per task.
    """
    labelled_events = events.filter(col("user").isNotNull() & col("bot").isNotNull())
    return (
        with_valid_event_time(labelled_events)
        .groupBy(user_name(), "event_day")
        .agg(
            count("*").alias("event_count"),
            (2 * count_if("bot") > count("*")).alias("is_bot"),
            array(*_feature_aggregates()).alias("features"),
        )
    )


def _with_feature_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("features")))


def fit_bot_model(examples: DataFrame, model_path: str, seed: int = 0) -> None:
    """Fit a random forest and save it to a new path. Nothing is saved if ``examples`` is empty."""
    if examples.isEmpty():
        return
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = col("is_bot").cast("double").alias("label", metadata=label_metadata)
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=7, minInstancesPerNode=5, seed=seed
    )
    classifier.fit(_with_feature_vectors(examples).select("features", label)).save(
        model_path
    )


def score_bots(examples: DataFrame, model_path: str) -> DataFrame:
    """Replace ``features`` with the saved model's ``bot_score``, or 0.5 if no model exists."""
    passthrough_cols = examples.drop("features").columns
    if not StoragePath(examples.sparkSession, model_path).exists():
        return examples.select(
            *passthrough_cols, lit(DEFAULT_BOT_SCORE).alias("bot_score")
        )
    predictions = RandomForestClassificationModel.load(model_path).transform(
        _with_feature_vectors(examples)
    )
    return predictions.select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias("bot_score")
    )


@job
def train_bot_model(events: DataFrame, model_path: str, cutoff: datetime) -> None:
    """Train the bot classifier on the days before ``cutoff`` and save it."""
    examples = build_daily_features(events).filter(
        col("event_day") < utc_date(timestamp_literal(cutoff))
    )
    fit_bot_model(materialize(examples), model_path)


def bot_scores(events: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's bot probability for each user and day."""
    return score_bots(build_daily_features(events), model_path)
