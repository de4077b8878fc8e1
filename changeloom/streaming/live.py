"""Source, checkpoint and sink handling shared by all live tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from changeloom.functions.times import DAY
from changeloom.operators.parse import parse_events
from changeloom.plans.lineage import cached
from changeloom.schema import project_event_schema
from changeloom.sources.database import Database
from changeloom.sources.parquet import read_parquet, stream_parquet
from changeloom.sources.storage import StoragePath
from changeloom.sources.topics import Topic
from changeloom.streaming.runner import (
    TriggerPolicy,
    await_termination,
    get_checkpoint_path,
    start_foreach_batch,
)

ROWS_PER_FILE = 250_000
# How long old versions are retained for readers when a stream overwrites its table in every batch.
VERSION_RETENTION = DAY


def partition_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys`` into as few partitions as its row count requires.

    Otherwise, every shuffle partition would write a small file in every batch. ``df`` should be
    cached, because this triggers a count.
    """
    return df.repartition(max(math.ceil(df.count() / ROWS_PER_FILE), 1), *keys)


@dataclass(frozen=True)
class LiveTable:
    """A streaming query from a topic to the table ``name``, with a dedicated checkpoint."""

    topic: Topic
    database: Database
    name: str
    checkpoint_base: str
    cadence: TriggerPolicy

    @property
    def checkpoint(self) -> str:
        return get_checkpoint_path(
            self.checkpoint_base, f"{self.database.name}.{self.name}"
        )

    def events(self, *fields: str, keep: Sequence[str] = ()) -> DataFrame:
        """Stream the given event fields from the topic, along with the ``keep`` record columns."""
        return parse_events(
            self.topic.subscribe(self.checkpoint), keep, project_event_schema(*fields)
        )

    def frozen(self, suffix: str, df: DataFrame) -> DataFrame:
        """Return a snapshot of ``df`` taken on the first run and stored in ``<name>_<suffix>``."""
        table = self.database.file_table(f"{self.name}_{suffix}")
        if not table.exists():
            table.replace(df)
        return table.read()

    def seeds(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the first run's snapshot of ``df`` as a static and a streaming DataFrame.

        The streaming DataFrame seeds the state store in the first batch.
        """
        spark = df.sparkSession
        seed_dir = StoragePath(spark, self.checkpoint) / "seeds"
        if not seed_dir.exists():
            seed_dir.create_folder(df.write.parquet)
        reader_args = spark, seed_dir.path, df.schema
        return read_parquet(*reader_args), stream_parquet(*reader_args)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> None:
        """Run ``stream``, calling ``handler(batch, load_key)`` for each micro-batch."""
        await_termination(
            start_foreach_batch(
                stream, handler, self.checkpoint, self.cadence, output_mode
            ),
            self.cadence,
        )

    def upsert_changes(self, aggregated_df: DataFrame, keys: Sequence[str]) -> None:
        """Run a streaming aggregation and upsert the rows updated by each batch."""
        table = self.database.keyed_table(self.name, aggregated_df.schema, keys)

        def upsert_batch(updates: DataFrame, _: str) -> None:
            with cached(updates):
                if updates.count():
                    table.upsert(partition_for_write(updates, keys))

        self.for_each_batch(aggregated_df, upsert_batch, "update")
