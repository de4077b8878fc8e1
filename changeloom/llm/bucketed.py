"""Read and write Parquet folders bucketed and sorted by a key, so joins do not shuffle them.

Spark stores bucketing metadata in the catalog, so each folder is temporarily registered as an
external table while it is written or its scan is planned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from changeloom.plans.lineage import freeing_shuffles

# Parquet v2 delta-encodes the sorted keys.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def bucket_count(spark: SparkSession, min_buckets: int = 1) -> int:
    """Return the larger of ``min_buckets`` and the shuffle partition count, up to Spark's limit."""
    num_buckets = max(min_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one sorted file per bucket to ``path``, which must be a new or empty folder."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temp_table_name(df.sparkSession) as table_name, freeing_shuffles(
        df.sparkSession
    ):
        writer.saveAsTable(table_name, "parquet", path=path, **_PARQUET_WRITE_OPTIONS)


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by ``write_buckets`` with the same ``key`` and ``num_buckets``."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key}) "
            f"SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
