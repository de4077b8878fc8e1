"""A dataset directory with a Parquet copy of each stage of the feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeloom.schema import EVENT_SCHEMA, RECORD_SCHEMA
from changeloom.sources.files import read_archive, read_captures, stream_captures
from changeloom.sources.parquet import read_parquet
from changeloom.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Read-only access to tables at ``<folder>/<table>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the named table."""
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def stream_changes(self) -> DataFrame:
        """Read the events ingested from the topic."""
        return self._read("stream_changes", EVENT_SCHEMA)

    def batch_changes(self) -> DataFrame:
        """Read the events batch-loaded from files."""
        return self._read("batch_changes", EVENT_SCHEMA)

    def topic(self) -> FolderTopic:
        """Return the retained topic records as a file-backed topic that jobs can subscribe to."""
        return FolderTopic(self.spark, self.folder, "topic_records.parquet")

    def topic_records(self) -> DataFrame:
        """Read the records retained on the topic."""
        return self._read("topic_records", RECORD_SCHEMA)

    def feed_captures(self) -> DataFrame:
        """Read the captured Server-Sent Events text, one row per connection."""
        return read_captures(self.spark, self.path("feed_captures"))

    def capture_stream(self) -> DataFrame:
        """Read the feed captures as a streaming DataFrame."""
        return stream_captures(self.spark, self.path("feed_captures"), "bundle")

    def archive_files(self) -> DataFrame:
        """Read the raw JSON files pending ingestion, one row per file."""
        return read_archive(self.spark, self.path("archive_files"))

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, self.path(table_name), schema)
