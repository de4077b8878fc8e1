"""NumPy and Arrow helpers for processing batches of rows on executors."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` consecutive ``hashes`` at each index in ``starts``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset:][starts]
    return mix64(combined)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into the slices between consecutive ``offsets``."""
    return [values[start:stop] for start, stop in itertools.pairwise(offsets.tolist())]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[changes(values)]


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values`` by binary search, or -1 if absent."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] >= stops[:-1]
    return starts[is_new_interval], stops[np.roll(is_new_interval, -1)]


def _to_arrow(values) -> pa.Array:
    """Convert to an Arrow array, reinterpreting uint64 as int64 as Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return values if isinstance(values, pa.Array) else pa.array(values)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an array column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _to_arrow(values))


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct column from the given fields."""
    return pa.StructArray.from_arrays(
        [_to_arrow(values) for values in fields.values()], list(fields)
    )


def flatten_list_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy()


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, split into rows at ``offsets``.

    Spark copies binary values in bulk, whereas it converts arrays element by element.
    """
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``pack_binary`` column into its flattened values and row offsets."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), dtype)
    return values, sizes_to_offsets([len(row) for row in rows]) // values.itemsize
