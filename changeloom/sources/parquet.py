"""Batch and streaming readers for a Parquet directory or a single Parquet file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from changeloom.sources.storage import StoragePath


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read ``path`` with an explicit schema, skipping schema inference."""
    return spark.read.schema(schema).options(**(options or {})).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, options: Mapping[str, object] | None
) -> DataStreamReader:
    """Create a stream reader with ``options`` that picks up files regardless of their age.

    By default Spark silently skips files that are a week older than the newest it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d").options(**(options or {}))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stream Parquet data from ``path``, either a directory to monitor or a single file."""
    source = StoragePath(spark, path)
    if source.is_file():
        # The file stream source requires a directory or a glob, so match the file with a glob.
        path = f"{source.path.removesuffix(source.name)}{{{source.name}}}"
    return create_file_stream_reader(spark, options).schema(schema).parquet(path)
