"""Undo probability model, trained on the raw table and used to score streaming edits."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    floor,
    get,
    lit,
    log2,
    size,
    when,
)

from changeloom.functions.events import has_page, is_edit
from changeloom.functions.text import distinct_terms, is_ip_address
from changeloom.lifecycle import job
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import ScratchSpace
from changeloom.plans.ordered import filter_by_predecessors
from changeloom.schema import PAGE_KEY, POSITION_KEY
from changeloom.sources.database import Database
from changeloom.sources.storage import StoragePath
from changeloom.sources.topics import Topic
from changeloom.streaming.live import LiveTable
from changeloom.streaming.runner import EVERY_MINUTE, TriggerPolicy

_NUM_FEATURES = 1 << 18
_MAX_ITERATIONS = 40


def _filter_page_edits(events: DataFrame) -> DataFrame:
    return with_valid_event_time(events.filter(is_edit() & has_page()))


def _feature_tokens() -> Column:
    """Encode an edit's features as ``name=value`` tokens, using only the event's own fields."""
    terms = distinct_terms(coalesce("comment", lit("")))
    features = {
        "user": F.col("user"),
        "address": is_ip_address(F.col("user")),
        "bot": F.col("bot"),
        "namespace": F.col("namespace"),
        "page": concat_ws(" ", *PAGE_KEY),
        "opening": get(terms, 0),
        "terms": floor(log2(size(terms) + 1)),
    }
    tokens = (
        concat_ws("=", lit(name), col.cast("string")) for name, col in features.items()
    )
    return array(*tokens).alias("traits")


def with_undo_label(edits: DataFrame) -> DataFrame:
    """Add the boolean ``undone`` label to each edit.

    It is true if, at the page's next edit timestamp, another user's comment starts with "undo".
    The min and max undoing user per timestamp suffice to check whether any is a different user.
    """
    undo_user = when(F.col("comment").rlike(r"(?i)\Aundo"), F.col("user"))
    per_timestamp = edits.groupBy(*PAGE_KEY, "event_time").agg(
        F.min(undo_user).alias("first_undoer"), F.max(undo_user).alias("last_undoer")
    )
    undos = filter_by_predecessors(
        per_timestamp,
        F.col("first_undoer").isNotNull(),
        keys=PAGE_KEY,
        order=["event_time"],
    ).select(*PAGE_KEY, "previous_1.event_time", "first_undoer", "last_undoer")
    is_other_user = (F.col("first_undoer") != F.col("user")) | (
        F.col("last_undoer") != F.col("user")
    )
    joined = skew_join(edits, undos, [*PAGE_KEY, "event_time"], "left")
    return joined.select(*edits.columns, is_other_user.eqNullSafe(True).alias("undone"))


@job
def train_undo_model(events: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on all edits in ``events`` and save it to a new path.

    If no edit was undone, there are no positive examples and no model is saved.
    """
    label = F.col("undone").cast("double").alias("label")
    examples = (
        with_undo_label(_filter_page_edits(events))
        .groupBy(_feature_tokens(), label)
        .count()
    )
    with ScratchSpace(events.sparkSession) as scratch:
        examples = scratch.keep(examples)
        num_edits, any_undone = examples.agg(F.sum("count"), F.max("label")).first()
        if any_undone:
            hashing_tf = HashingTF(
                inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES
            )
            regression = LogisticRegression(
                weightCol="count",
                regParam=1 / num_edits,
                standardization=False,
                maxIter=_MAX_ITERATIONS,
            )
            model = Pipeline(stages=[hashing_tf, regression]).fit(examples)
            StoragePath(events.sparkSession, model_path).create_folder(model.save)


def with_risk_score(edits: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``risk`` score to batch or streaming edits, or 0 if no model exists."""
    if not StoragePath(edits.sparkSession, model_path).exists():
        return edits.withColumn("risk", lit(0.0))
    scored = PipelineModel.load(model_path).transform(
        edits.select("*", _feature_tokens())
    )
    return scored.select(
        *edits.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


@job
def run_undo_risk(
    topic: Topic,
    model_path: str,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
) -> None:
    """Append a risk score exactly once per edit on the topic, so patrollers can triage by risk."""
    live_table = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    fields = "meta", "type", "namespace", "title", "comment", "user", "bot"
    scored = with_risk_score(
        _filter_page_edits(live_table.events(*fields, keep=POSITION_KEY)), model_path
    )
    scores = scored.select(*POSITION_KEY, *PAGE_KEY, "risk")
    database.stream_table(target_table).append_stream(
        scores, live_table.checkpoint, cadence
    )
