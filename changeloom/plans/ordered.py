"""Ordered window operations on groups that may be too large for one task.

A window function sends each group to a single task. These helpers first split a group into blocks,
which are contiguous ranges of its sort order such as an hour or a range of offsets. Rows are sorted
within each block, and only a few rows per block are needed to propagate results across boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

_NUMBER_BLOCK_BITS = 16
# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
ROW_BITS = 33


def number_block(number: Column | str) -> Column:
    """Return the index of the block of 65,536 consecutive integers that contains ``number``."""
    return shiftright(number, _NUMBER_BLOCK_BITS)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so a skewed
    group contributes at most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_RUNNING_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_name: Literal["sum", "min", "max"],
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value`` per group, including the current row.

    Rows are ordered by ``block``, then ``order``. ``keys`` must not be null. ``df`` is read
    twice, so materialize it if it is expensive to compute.
    """
    agg_fn, merge_fn = _RUNNING_AGGREGATES[agg_name]
    blocks = df.withColumn("_block", block)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_window = Window.partitionBy(*keys).orderBy("_block")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        blocks.groupBy(*keys, "_block")
        .agg(agg_fn(value).alias("_total"))
        .select(*keys, "_block", agg_fn("_total").over(prefix_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    return (
        blocks.withColumn(output_col, agg_fn(value).over(block_window))
        .join(prefix_aggregates, [*keys, "_block"], "left")
        .withColumn(output_col, merge_fn(col(output_col), col("_carried")))
        .drop("_block", "_carried")
    )


def _with_range_ids(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_range``, an ID for a contiguous range of rows sorted by ``order``.

    A sorted partition of n rows gets about cbrt(n) ranges: enough to balance under hash
    partitioning, and few enough for all their boundary rows to be processed together.
    """
    sorted_df = df.orderBy(*order).withColumn("_range", monotonically_increasing_id())
    row_index = col("_range").bitwiseAND((1 << ROW_BITS) - 1)
    return sorted_df.withColumn(
        "_range", col("_range") - row_index + floor(cbrt(row_index))
    )


def filter_by_predecessors(
    df: DataFrame,
    condition: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column] | None = None,
    depth: int = 1,
) -> DataFrame:
    """Filter rows by a ``condition`` that can reference the preceding rows in their group.

    The condition and the result have structs ``previous_1`` to ``previous_<depth>`` holding the
    ``order`` columns of the preceding rows, or null if there is no such row. ``order`` must be
    unique within a group. ``blocks`` go from finest to coarsest, each nested in the next, and must
    be non-null and non-decreasing in ``order``. If omitted, blocks come from a distributed sort,
    which costs an extra shuffle but can also split rows that differ only in a tiebreaker.

    Interior rows are resolved within their block. Only the ``depth`` boundary rows at each end are
    regrouped by the next coarser block, and finally by the whole group, to find predecessors for
    the first rows of each block. Resolved rows stay in their finest block during later passes.
    """
    lag_offsets = {f"previous_{offset}": offset for offset in range(1, depth + 1)}
    sort_key = struct(*order)
    is_boundary = col("_at_cut")
    window = Window.partitionBy(*keys, "_at_cut", "_block").orderBy(*order)
    lag_cols = {
        name: coalesce(name, F.lag(sort_key, n).over(window))
        for name, n in lag_offsets.items()
    }
    lag = F.lag(is_boundary, depth).over(window)
    lead = F.lead(is_boundary, depth).over(window)

    if blocks is None:
        df = _with_range_ids(df, [*keys, *order])
        blocks = [col("_range")]
    df = df.withColumns(dict.fromkeys(lag_offsets, lit(None)) | {"_at_cut": lit(True)})
    for block in [*blocks, lit(None)]:
        df = (
            df.withColumn("_block", when(is_boundary, block).otherwise(blocks[0]))
            .withColumns(
                lag_cols | {"_at_cut": is_boundary & (lag.isNull() | lead.isNull())}
            )
            .filter(is_boundary | condition)
        )
    return df.filter(condition).drop("_block", "_at_cut", "_range")
