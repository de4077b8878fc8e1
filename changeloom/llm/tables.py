"""Readers for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from changeloom.sources.dataset import Dataset

# Ordinal grades derived from the labels, from worst to best.
TOXIC, JUNK, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(Dataset(spark, data_dir).path(name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``grade`` for each ``doc_id`` in ``labels``, or null if a required flag is missing.

    Toxic text gets the lowest grade regardless of ``quality``, which otherwise decides between
    junk and clean.
    """
    non_toxic_grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, CLEAN)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
