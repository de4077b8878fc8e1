"""Readers for feed captures and raw JSON files.

Both support two layouts. In ``text``, a directory contains the files themselves. In ``bundle``, a
Parquet table stores one file per row, as is common for archives of many small files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from changeloom.operators.lines import WHOLE_FILE_SUFFIX, split_payloads
from changeloom.schema import ARCHIVE_SCHEMA, CAPTURE_SCHEMA
from changeloom.sources.parquet import (
    create_file_stream_reader,
    read_parquet,
    stream_parquet,
)

Layout = Literal["text", "bundle"]

_LISTING_TASKS = 64
_OPEN_COST_BYTES = 128 << 10


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read many small files per task.

    Configs already set on the session take precedence. By default a stream lists each file of a
    batch in a separate task, up to 10,000 tasks, and reads at most 32 files per task regardless of
    their size. A streaming query must terminate inside this context, because its source rereads
    the session config for each batch.
    """
    listing_tasks = max(_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stream_captures(
    spark: SparkSession,
    path: str,
    layout: Layout = "text",
    line_end: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Server-Sent Events captures. Apply ``assemble_bodies`` per batch for complete frames.

    A large text file is split across tasks. If all files are known to use the same ``line_end``,
    records are delimited by two consecutive line endings, which avoids a shuffle. Otherwise files
    are read line by line, with each line's source ``file`` and ``split``. Files must be complete
    when they land.
    """
    if layout == "bundle":
        return stream_parquet(spark, path, CAPTURE_SCHEMA, options)
    reader = create_file_stream_reader(spark, options).option(
        "recursiveFileLookup", True
    )
    if line_end:
        return reader.text(path, lineSep=line_end * 2).toDF("body")
    lines = reader.text(path).select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return lines.toDF("file", "split", "line")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read a bundle of captures: ``capture_id``, ``opened_at`` and ``body``."""
    return read_parquet(spark, path, CAPTURE_SCHEMA)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a bundle of raw JSON files: ``file_id``, ``path``, ``landed_at`` and ``content``."""
    return read_parquet(spark, path, ARCHIVE_SCHEMA)


def read_payloads(spark: SparkSession, path: str, layout: Layout = "text") -> DataFrame:
    """Read raw JSON files as one ``value`` per payload.

    A ``.json`` file contains one payload, any other file one per line, and an empty file none.
    The files are read as text, because Spark's JSON reader would skip blank lines and explode
    arrays, which is inconsistent with streaming ingestion. Spark treats files whose names start
    with ``_`` or ``.`` as in progress and skips them.
    """
    if layout == "bundle":
        return split_payloads(read_archive(spark, path)).select("value")
    return _load_text_payloads(spark.read, path)


def stream_payloads(
    spark: SparkSession, path: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Stream payloads from text files landing in ``path``, split as in ``read_payloads``."""
    return _load_text_payloads(create_file_stream_reader(spark, options), path)


def _load_text_payloads(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    is_whole_file = col("_metadata.file_name").endswith(WHOLE_FILE_SUFFIX)
    lines = reader.text(path, wholetext=False, recursiveFileLookup=True).filter(
        ~is_whole_file
    )
    documents = reader.text(
        path,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{WHOLE_FILE_SUFFIX}",
    )
    return lines.unionByName(documents.filter(col("value") != ""))
