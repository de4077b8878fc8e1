"""Jobs that orchestrate multiple pipeline stages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from changeloom.functions.times import HOUR
from changeloom.jobs.ingest import run_ingest, running_ingest
from changeloom.jobs.relay import run_relay
from changeloom.jobs.rollup import run_rollup
from changeloom.lifecycle import job
from changeloom.sources.database import Database
from changeloom.sources.topics import Settings, Topic
from changeloom.streaming.runner import EVERY_MINUTE, UNTIL_DRAINED, get_checkpoint_path


@job
def run_feed_to_summary(
    captures: DataFrame,
    topic: Topic,
    database: Database,
    raw_table: str,
    summary_table: str,
    checkpoint_base: str,
    producer_settings: Settings | None = None,
) -> None:
    """Relay the new captures, ingest the new records and rebuild the summary, in that order.

    Each stage reads the previous stage's persisted output, so a rerun is safe after any failure.
    """
    relay_checkpoint = get_checkpoint_path(checkpoint_base, f"topic-{topic.name}")
    run_relay(captures, topic, relay_checkpoint, producer_settings, UNTIL_DRAINED)
    run_ingest(topic, database, raw_table, checkpoint_base, UNTIL_DRAINED)
    run_rollup(database, raw_table, summary_table)


@job
def run_continuously(
    topic: Topic,
    database: Database,
    raw_table: str,
    summary_table: str,
    checkpoint_base: str,
    interval_seconds: float = float(EVERY_MINUTE.interval_seconds),
    rollup_every: timedelta = HOUR,
) -> None:
    """Ingest continuously and periodically rebuild the summary from the raw table.

    The job ends when the streaming query is stopped, or on the first ingest or rollup error.
    """
    with running_ingest(
        topic, database, raw_table, checkpoint_base, interval_seconds
    ) as query:
        while not query.awaitTermination(rollup_every.total_seconds()):
            run_rollup(database, raw_table, summary_table)
