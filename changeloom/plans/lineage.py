"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from changeloom.sources.storage import StoragePath, TempFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, as a URI with its file system.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeloom-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/") if urlsplit(path).scheme else StoragePath(spark, path).uri()


@functools.lru_cache(maxsize=8)
def _get_scratch_dir(spark: SparkSession, shared: str) -> str:
    folder = TempFolder(StoragePath(spark, shared), "changeloom-scratch-")
    folder.remove_at_exit()
    return folder.path


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in this context completes.

    Otherwise shuffle files accumulate on executor disks until JVM garbage collection runs.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ScratchSpace:
    """Temporary storage for materialized DataFrames, deleted on exit from a ``with`` block.

    Unlike a plain checkpoint, a Parquet copy has accurate size statistics. Size estimates
    propagated through iterative joins grow without bound and eventually stall the optimizer.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = TempFolder(
            StoragePath(spark, _get_scratch_dir(spark, get_checkpoint_dir(spark)))
        )
        self._copies: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._root.remove()

    def folder(self) -> TempFolder:
        """Return a new, empty folder that is deleted along with this scratch space."""
        return TempFolder(self._root)

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads it back."""
        folder = self.folder()
        with freeing_shuffles(self._spark):
            rows.write.parquet(folder.path, "append", partition_by, compression="zstd")
        materialized = self._spark.read.schema(rows.schema).parquet(folder.path)
        self._copies[materialized] = folder
        return materialized

    def keep_measuring(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Call ``keep`` and also return an aggregate ``metric`` observed in the same pass."""
        observation = Observation()
        materialized = self.keep(rows.observe(observation, metric.alias("measure")))
        return materialized, observation.get["measure"]

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of any ``dfs`` materialized here. They must not be read afterwards."""
        for df in dfs:
            if folder := self._copies.pop(df, None):
                folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files last until the application exits."""
    return ScratchSpace(rows.sparkSession).keep(rows)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return an aggregate ``metric`` observed in the same pass."""
    return ScratchSpace(rows.sparkSession).keep_measuring(rows, metric)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within this context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
