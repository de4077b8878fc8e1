"""Skew-tolerant joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64
_TILE_ROWS = 1024


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, with a lookup that has few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly
    from a shuffle and nothing downstream relies on their partitioning. A lookup that was just
    grouped by ``keys``, or an aggregation right after the join, prevents this. Adding a hash of
    the keys to the join key restores skew handling and gives the sort a cheap leading column.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def skew_join_salting_nulls(
    df: DataFrame, lookup: DataFrame, key: str, salt: Column
) -> DataFrame:
    """Run a left ``skew_join``, distributing rows with a null ``key`` by a hash of ``salt``."""
    salted = df.withColumn("_apart", when(isnull(key), xxhash64(salt)).otherwise(0))
    lookup = lookup.withColumn("_apart", lit(0).cast("long"))
    return skew_join(salted, lookup, [key, "_apart"], "left").drop("_apart")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: str,
    ids: tuple[str, str],
) -> DataFrame:
    """Run a salted inner join for keys that have many rows on both sides.

    Such keys are cheap to shuffle but expensive to join, so AQE does not detect the skew. Both
    sides must have the ``size`` column, an upper bound on the key's rows per side. Rows are hashed
    by ``ids`` into buckets of about ``_TILE_ROWS``, and each pair of buckets gets its own join key.
    """
    num_buckets = ceil(col(size) / _TILE_ROWS)
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    left_bucket, right_bucket = (pmod(xxhash64(name), num_buckets) for name in ids)
    return (
        left.withColumn("_left_band", left_bucket)
        .withColumn("_right_band", all_buckets)
        .join(
            right.withColumn("_right_band", right_bucket)
            .withColumn("_left_band", all_buckets)
            .hint("merge"),
            [*keys, size, "_left_band", "_right_band"],
        )
        .drop("_left_band", "_right_band")
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed in-memory size of each row, in bytes."""
    row_text = concat_ws("", *(df[name].cast("string") for name in df.columns))
    return octet_length(row_text) + _ROW_OVERHEAD_BYTES


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Scan ``df`` to estimate its size, and add a broadcast hint if it fits ``limit_bytes``."""
    size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return broadcast(df) if size_bytes <= limit_bytes else df
