"""A common interface for topics backed by a Kafka cluster or a directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from changeloom.plans.joins import broadcast_if_small
from changeloom.plans.ordered import ROW_BITS
from changeloom.schema import RECORD_SCHEMA
from changeloom.sources.loads import validate_load_key, generate_load_key
from changeloom.sources.parquet import read_parquet, stream_parquet
from changeloom.sources.storage import StoragePath, NumberedEntries
from changeloom.streaming.runner import (
    TriggerPolicy,
    await_termination,
    start_foreach_batch,
)

Settings = Mapping[str, object]
StartingOffsets = Literal["earliest", "latest"]

KAFKA_SCHEME = "kafka://"

# Kafka producer defaults: wait for all replicas, and batch up to 64 KiB for up to 5 ms.
PRODUCER_DEFAULTS = {"acks": "all", "linger.ms": 5, "batch.size": 65536}


def build_producer_options(settings: Settings | None = None) -> dict[str, str]:
    """Build Kafka writer options from the producer defaults, overridden by ``settings``.

    Underscores in setting names are replaced with dots.
    """
    overrides = {
        name.replace("_", "."): value for name, value in (settings or {}).items()
    }
    return {
        f"kafka.{name}": str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in (PRODUCER_DEFAULTS | overrides).items()
    }


class Topic(ABC):
    """A partitioned log of keyless records, read with the columns of ``RECORD_SCHEMA``.

    ``options``, such as authentication and rate limits, are passed through to Spark's reader.
    """

    def __init__(
        self, spark: SparkSession, source: str, name: str, options: Settings | None
    ):
        if not source or not name:
            raise ValueError("A topic needs a source and a name.")
        self.spark = spark
        self.source = source
        self.name = name
        self.options = dict(options or {})

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the topic's current records as a batch."""

    @abstractmethod
    def subscribe(
        self, checkpoint: str, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Stream the records. ``starting_offsets`` applies only when ``checkpoint`` is new."""

    @abstractmethod
    def publish(
        self,
        df: DataFrame,
        settings: Settings | None = None,
        load_key: str | None = None,
    ) -> None:
        """Publish the binary column ``value``. Implementations may skip a repeated ``load_key``."""

    def publish_stream(
        self,
        stream: DataFrame,
        to_values: Callable[[DataFrame], DataFrame],
        checkpoint: str,
        cadence: TriggerPolicy,
        settings: Settings | None = None,
    ) -> None:
        """Publish ``to_values(batch)`` for each micro-batch. Blocks until the query terminates."""

        def publish_batch(batch: DataFrame, load_key: str) -> None:
            self.publish(to_values(batch), settings, load_key)

        await_termination(
            start_foreach_batch(stream, publish_batch, checkpoint, cadence), cadence
        )


class KafkaTopic(Topic):
    """A Kafka topic with at-least-once publishing. ``source`` lists the bootstrap servers."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        name: str,
        options: Settings | None = None,
    ):
        super().__init__(spark, source, name, options)
        self.options["kafka.bootstrap.servers"] = source

    def read(self) -> DataFrame:
        return self._records(self.spark.read, "earliest")

    def subscribe(
        self, checkpoint: str, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        return self._records(self.spark.readStream, starting_offsets)

    def publish(
        self,
        df: DataFrame,
        settings: Settings | None = None,
        load_key: str | None = None,
    ) -> None:
        options = build_producer_options(settings) | self.options | {"topic": self.name}
        df.select("value").write.mode("append").format("kafka").options(
            **options
        ).save()

    def _records(self, reader, starting_offsets: StartingOffsets) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        } | self.options
        return reader.load(format="kafka", **options).select(
            col("offset").alias("record_offset"),
            col("partition").cast("long").alias("partition_id"),
            "topic",
            col("timestamp").alias("record_time"),
            col("key").alias("record_key"),
            "value",
        )


class FolderTopic(Topic):
    """A topic stored as Parquet files under ``<source>/<name>``, with exactly-once publishing.

    Each published batch is a directory named after its load key and committed with a single
    rename. Each write task maps to a partition, and each batch reserves a new offset range, so
    offsets are increasing but not contiguous.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        name: str,
        options: Settings | None = None,
    ):
        super().__init__(spark, source, name, options)
        self.options["recursiveFileLookup"] = True
        self._folder = StoragePath(spark, source) / name
        self._ranges = NumberedEntries(self._folder / "_ranges")

    @property
    def path(self) -> str:
        return self._folder.path

    def create(self) -> None:
        """Create an empty topic if it does not exist."""
        self._folder.make_folder()

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, RECORD_SCHEMA, self.options)

    def subscribe(
        self, checkpoint: str, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        records = stream_parquet(self.spark, self.path, RECORD_SCHEMA, self.options)
        checkpoint_dir = StoragePath(self.spark, checkpoint)
        skip_offsets_dir = checkpoint_dir / "skipped"
        if not skip_offsets_dir.exists():
            if starting_offsets == "earliest" or (checkpoint_dir / "metadata").exists():
                return records
            max_offsets = (
                self.read()
                .groupBy("partition_id")
                .agg(F.max("record_offset").alias("skip_to"))
            )
            skip_offsets_dir.create_folder(max_offsets.write.parquet)
        max_offsets = broadcast_if_small(self.spark.read.parquet(skip_offsets_dir.path))
        return (
            records.join(max_offsets, "partition_id", "left")
            .filter(col("skip_to").isNull() | (col("record_offset") > col("skip_to")))
            .select(*RECORD_SCHEMA.names)
        )

    def publish(
        self,
        df: DataFrame,
        settings: Settings | None = None,
        load_key: str | None = None,
    ) -> None:
        batch_dir = self._folder / validate_load_key(load_key or generate_load_key())
        if batch_dir.exists():
            return
        last_range = self._ranges.last()
        self._ranges.entry(last_range + 1).touch()
        row_index = monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
        records = df.select(
            (row_index + (last_range << ROW_BITS)).alias("record_offset"),
            spark_partition_id().alias("partition_id"),
            lit(self.name).alias("topic"),
            current_timestamp().alias("record_time"),
            "value",
        ).to(RECORD_SCHEMA)
        batch_dir.create_folder(
            records.write.options(**build_producer_options(settings)).parquet
        )

    def publish_stream(self, *args, **kwargs) -> None:
        self.create()
        super().publish_stream(*args, **kwargs)


def open_topic(
    spark: SparkSession, source: str, name: str, options: Settings | None = None
) -> Topic:
    """Open the topic ``name`` at ``source``, either ``kafka://host:port,...`` or a directory."""
    if source and source.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, source.removeprefix(KAFKA_SCHEME), name, options)
    return FolderTopic(spark, source, name, options)
