"""Helpers for running streaming queries: triggers, checkpoints and progress logging."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from changeloom.sources.storage import StoragePath

_log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10

# Streams never drop late events, so state is stored on disk instead of on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerPolicy:
    """Triggers a micro-batch every ``interval_seconds``, indefinitely or until the input is drained."""

    interval_seconds: float = 60
    until_drained: bool = False

    def trigger(self) -> dict[str, object]:
        if self.until_drained and not self.interval_seconds:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval_seconds} seconds"}


EVERY_MINUTE = TriggerPolicy()
UNTIL_DRAINED = TriggerPolicy(interval_seconds=0, until_drained=True)


def get_checkpoint_path(checkpoint_base: str, target: str) -> str:
    """Return the checkpoint path for the single stream that writes to the table or topic ``target``."""
    return f"{str(checkpoint_base).rstrip('/')}/{target}"


def start_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    cadence: TriggerPolicy,
    table: str | None = None,
) -> StreamingQuery:
    """Start ``writer``, or resume it from ``checkpoint_path``.

    Uses the RocksDB state store unless the session configures a provider. The session config is
    restored afterwards.
    """
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(
        **cadence.trigger()
    )
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        return writer.toTable(table) if table else writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def process_available(query: StreamingQuery) -> None:
    """Block until a running ``query`` has committed all data currently available in its source.

    Waits twice, because a trigger that polled the source before this call may end the first wait.
    """
    for _ in range(2):
        query.processAllAvailable()


def await_termination(query: StreamingQuery, cadence: TriggerPolicy) -> None:
    """Block until ``query`` fails, is stopped or, with ``cadence.until_drained``, drains its input."""
    try:
        if cadence.until_drained and cadence.interval_seconds:
            query.processAllAvailable()
        else:
            _await_with_progress(query, cadence)
    finally:
        query.stop()


def _await_with_progress(query: StreamingQuery, cadence: TriggerPolicy) -> None:
    last_logged_batch_id, terminated = None, False
    while not terminated:
        terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
        progress = query.lastProgress
        if (
            progress
            and progress.numInputRows
            and progress.batchId != last_logged_batch_id
        ):
            last_logged_batch_id = progress.batchId
            log_batch_progress(progress, cadence)


def log_batch_progress(
    progress: StreamingQueryProgress, cadence: TriggerPolicy
) -> None:
    """Log a batch's row count, duration and state size; warn if it exceeded the trigger interval."""
    seconds = progress.batchDuration / 1000
    state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
    _log.info(
        "batch %d read %d rows in %.1f s; %d rows of state",
        *(progress.batchId, progress.numInputRows, seconds, state_rows),
    )
    if 0 < cadence.interval_seconds < seconds:
        _log.warning(
            "batch %d overran its %g s interval",
            progress.batchId,
            cadence.interval_seconds,
        )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    cadence: TriggerPolicy,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, load_key)`` for each micro-batch.

    ``load_key`` is an idempotency key: a batch replayed after a crash gets the same one. It
    includes the query id, so keys from a new checkpoint never collide with those from an old one.
    """
    metadata_path = StoragePath(stream.sparkSession, checkpoint_path) / "metadata"

    def process_with_load_key(batch: DataFrame, batch_id: int) -> None:
        process_batch(
            batch, f"{json.loads(metadata_path.read_text())['id']}-{batch_id}"
        )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_with_load_key
    )
    return start_writer(stream.sparkSession, writer, checkpoint_path, cadence)


def is_first_batch(load_key: str) -> bool:
    """Return whether a key from ``start_foreach_batch`` identifies a checkpoint's first batch."""
    return load_key.endswith("-0")
