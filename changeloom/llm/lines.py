"""Remove boilerplate lines that many documents share, such as menus and footers.

Line hash counts are kept in LSM-style sorted runs on shared storage. Each new batch is sort-merge
anti-joined against the lines that are already common in each run, and the remaining lines are
written as a level 0 run. When a level is full, its runs are compacted into one at the next level.
All runs use the same bucketing, so only the new batch is shuffled.
"""

from __future__ import annotations

import functools
import json
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
)

from changeloom.llm.bucketed import bucket_count, read_buckets, write_buckets
from changeloom.llm.rows import document_key, key_documents, text_udf, with_fields
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import ScratchSpace, materialize
from changeloom.sources.storage import StoragePath, TempFolder

_RUN_SCHEMA = "line binary, documents bigint"


def _hash_lines(texts: pa.Array) -> pa.Array:
    def hash_text_lines(text: bytes | None) -> list[bytes | None]:
        lines = map(bytes.strip, (text or b"").lower().split(b"\n"))
        return [xxhash.xxh3_128_digest(line) if line else None for line in lines]

    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([hash_text_lines(text) for text in encoded], pa.list_(pa.binary()))


def line_hashes(documents: DataFrame) -> DataFrame:
    """Return each document's ``key`` and ``lines``: a 128-bit hash per line, or null if blank.

    Text is split on line feeds. ASCII case and leading or trailing ASCII whitespace are ignored.
    """
    lines = text_udf(_hash_lines, "array<binary>")("text")
    return documents.select(document_key(), lines.alias("lines"))


@dataclass(frozen=True)
class _Run:
    """Line counts for the batches in ``[start, stop)``. The batch count determines the level."""

    start: int
    stop: int
    folder: StoragePath


class LineIndex:
    """Incremental index of the lines that occur in at least ``min_documents`` documents.

    The index is stored in ``folder`` and can be reopened by a later job with the same settings.
    Each level holds fewer than ``fan_in`` runs. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int = 10, fan_in: int = 4
    ):
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1, and fan_in at least 2.")
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._fan_in = fan_in
        self._common = col("documents") >= min_documents
        settings = {"min_documents": min_documents, "fan_in": fan_in}
        settings_path = self._folder / "settings.json"
        if not settings_path.exists():
            settings_path.create_text(
                json.dumps(settings | {"buckets": bucket_count(spark)})
            )
        stored_settings = json.loads(settings_path.read_text())
        self._buckets = stored_settings.pop("buckets")
        if stored_settings != settings:
            raise ValueError(f"The index in {folder} was made with {stored_settings}.")
        self._runs = self._stored_runs()

    def _stored_runs(self) -> list[_Run]:
        """List the committed runs, oldest first, excluding those superseded by compaction."""
        folders = (self._folder / name for name in self._folder.names("run-*"))
        committed = (folder for folder in folders if (folder / "_SUCCESS").exists())
        all_runs = (
            _Run(*map(int, folder.name.split("-")[1:3]), folder) for folder in committed
        )
        active_runs: list[_Run] = []
        for run in sorted(all_runs, key=lambda run: (run.start, -run.stop)):
            if not active_runs or run.start == active_runs[-1].stop:
                active_runs.append(run)
        return active_runs

    def run_sizes(self) -> list[int]:
        """Return the number of batches in each run, oldest first."""
        return [run.stop - run.start for run in self._runs]

    def _read(self, run: _Run) -> DataFrame:
        """Read a run's line counts.

        The filter drops nothing, but forces a columnar-to-row conversion. The Spark 4.1 planner
        assumes that a union preserves bucketing, which only holds for row-based execution.
        """
        counts = read_buckets(
            self._spark, run.folder.path, _RUN_SCHEMA, "line", self._buckets
        )
        return counts.filter(col("documents") > 0)

    def _write(self, counts: DataFrame, start: int, stop: int) -> _Run:
        folder = TempFolder(self._folder, f"run-{start}-{stop}-")
        write_buckets(counts, folder.path, "line", self._buckets)
        return _Run(start, stop, folder)

    def _summed(self, runs: list[_Run]) -> DataFrame:
        run_counts = [self._read(run) for run in runs] or [
            self._spark.createDataFrame([], _RUN_SCHEMA)
        ]
        counts = functools.reduce(DataFrame.union, run_counts)
        return counts.groupBy("line").agg(F.sum("documents").alias("documents"))

    def _compact(self) -> None:
        """Compact every full level, including any left uncompacted by a crash."""
        while len(tail_sizes := self.run_sizes()[-self._fan_in :]) == self._fan_in:
            if tail_sizes[0] > tail_sizes[-1]:
                break
            input_runs = self._runs[-self._fan_in :]
            merged = self._write(
                self._summed(input_runs), input_runs[0].start, input_runs[-1].stop
            )
            self._runs[-self._fan_in :] = [merged]
            for run in input_runs:
                if isinstance(run.folder, TempFolder):
                    run.folder.remove()

    def add(self, hashed_docs: DataFrame, batch_id: int) -> None:
        """Index a batch of ``line_hashes``. Batch ids count up from 0; replays are ignored."""
        next_batch_id = sum(self.run_sizes())
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {next_batch_id} must be added before batch {batch_id}."
            )
        self._compact()
        if batch_id == next_batch_id:
            lines = explode(array_distinct(array_compact("lines"))).alias("line")
            counts = (
                hashed_docs.select(lines)
                .groupBy("line")
                .agg(count("*").alias("documents"))
            )
            for run in self._runs:
                common_lines = self._read(run).filter(self._common).hint("merge")
                counts = counts.join(common_lines, "line", "left_anti")
            self._runs.append(self._write(counts, batch_id, batch_id + 1))
            self._compact()

    def common_positions(self, hashed_docs: DataFrame) -> DataFrame:
        """Return the ``positions`` of common lines for each document ``key`` that has any."""
        lines = hashed_docs.select(
            "key", posexplode("lines").alias("position", "line")
        ).dropna()
        common_lines = self._summed(self._runs).filter(self._common).select("line")
        matched_lines = skew_join(lines, common_lines, ["line"], "left_semi")
        return matched_lines.groupBy("key").agg(
            collect_set("position").alias("positions")
        )


def remove_lines(documents: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, omitting the lines at ``common_positions``.

    The positions grow with the corpus, so they are never broadcast, however well they compress.
    """
    split_docs = (
        key_documents(documents)
        .join(positions.hint("merge"), "key", "left")
        .withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
    )
    dropped_positions = coalesce("positions", array())
    line_count = size("lines")
    kept_positions = array_except(sequence(lit(0), line_count - 1), dropped_positions)
    results = struct(
        line_count.cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
        array_join(transform(kept_positions, lambda i: get("lines", i)), "\n").alias(
            "kept_text"
        ),
    )
    return with_fields(split_docs, results, "row")


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, batches: int = 5
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``: the text without its common lines.

    A line that occurs in at least ``min_documents`` rows is common and is removed from all of them.
    The corpus is hashed once and loaded into a new ``LineIndex`` in ``batches`` batches. The batch
    count bounds the size of each shuffle and does not affect the result.

    Null or empty text counts as one empty line. Blank lines are always kept, and there is no length
    limit. Duplicate rows and rows with a null id are all counted. Empty input returns no rows.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1.")
    with ScratchSpace(documents.sparkSession) as scratch:
        index = LineIndex(documents.sparkSession, scratch.folder().path, min_documents)
        batched_docs = line_hashes(documents).withColumn(
            "batch", pmod("key.hash", lit(batches))
        )
        hashed_docs = scratch.keep(batched_docs, partition_by="batch")
        for batch_id in range(batches):
            index.add(hashed_docs.filter(col("batch") == batch_id), batch_id)
        return remove_lines(documents, materialize(index.common_positions(hashed_docs)))
