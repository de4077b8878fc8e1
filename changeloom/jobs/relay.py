"""Relay feed messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeloom.lifecycle import job
from changeloom.operators.frames import assemble_bodies, extract_message_values
from changeloom.sources.topics import Settings, Topic
from changeloom.streaming.runner import EVERY_MINUTE, TriggerPolicy


@job
def run_relay(
    captures: DataFrame,
    topic: Topic,
    checkpoint: str,
    producer_settings: Settings | None = None,
    cadence: TriggerPolicy = EVERY_MINUTE,
) -> None:
    """Publish each message in a capture stream, unchanged, as a record with no key.

    Messages are not validated or deduplicated, so the topic mirrors the feed.
    A restart resumes from the first capture that was not fully published.
    """

    def extract_messages(batch: DataFrame) -> DataFrame:
        return extract_message_values(assemble_bodies(batch))

    topic.publish_stream(
        captures, extract_messages, checkpoint, cadence, producer_settings
    )
