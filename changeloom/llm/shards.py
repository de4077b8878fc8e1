"""Sharded sums by hash, for cardinalities too high to justify one Spark row per key.

A *shard* is a range of 64-bit hashes. Each task pre-aggregates its values by hash and emits one row
of arrays per shard, so no hash becomes a hot key however often it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from changeloom.llm.arrays import changes, flatten_list_array, to_list_array


def assign_shards(hashes: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of ascending ``hashes`` and the shard boundary offsets."""
    shard_ids = ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)
    starts = np.flatnonzero(changes(shard_ids))
    return shard_ids[starts], np.append(starts, len(hashes))


def partition_by_shard(
    hashes: np.ndarray, num_shards: int, **values: np.ndarray
) -> pa.Table:
    """Partition ascending ``hashes`` and their ``values`` into one row of arrays per shard."""
    shard_ids, offsets = assign_shards(hashes, num_shards)
    arrays = {
        name: to_list_array(column, offsets)
        for name, column in {"hash": hashes, **values}.items()
    }
    return pa.table({"shard": shard_ids, **arrays})


def sum_by_hash(
    rows: pa.Table, value_cols: Sequence[str]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes and per-hash sums of one shard's ``partition_by_shard`` rows."""
    hashes, group_ids = np.unique(
        flatten_list_array(rows["hash"]).view(np.uint64), return_inverse=True
    )
    return hashes, [
        np.bincount(group_ids, flatten_list_array(rows[name]), len(hashes))
        for name in value_cols
    ]
