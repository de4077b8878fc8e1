"""Compact windows: represent all subsequences of a text that share a min-hash as one record.

In the Cartesian tree of a text's token hashes, each node is the minimum of an interval. Every
contiguous subsequence of that interval that contains the node has the node's hash as its min-hash.
Only nodes whose interval spans at least ``width`` tokens matter, and a text of n tokens has about
2n / width of them. Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from changeloom.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    to_list_array,
    mix64,
    to_struct_array,
)

WINDOWS_SCHEMA = "array<struct<signature: long, centre: int, start: int, stop: int>>"


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute a sliding minimum or maximum over ``width`` values by doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return each node's subtree bound: the index of the nearest smaller value in ``direction``."""
    ancestors = np.arange(len(values)) + direction
    pending = np.flatnonzero(values)
    while len(pending := pending[values[ancestors[pending]] >= values[pending]]):
        ancestors[pending] = ancestors[ancestors[pending]]
    return ancestors


def _find_minimum_runs(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each run of equal sliding-window minima."""
    minima = _sliding_reduce(np.minimum, hashes, width)
    interior = hashes[width - 1 : len(hashes) - width + 1]
    nodes = (
        width
        - 1
        + np.flatnonzero(_sliding_reduce(np.maximum, minima, width) == interior)
    )
    is_run_start = changes(hashes[nodes])
    return nodes[is_run_start], nodes[np.roll(is_run_start, -1)]


def find_compact_windows(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's centre and the range where its ``width``-token subsequences start.

    ``hashes`` must have zeros between texts and ``width`` zeros of padding at each end. Consecutive
    nodes with equal hashes are merged into one window, so repetitive texts produce few windows.
    """
    first, last = _find_minimum_runs(hashes, width)
    values = hashes[first]
    nonzero = np.flatnonzero(values)
    left = last[_nearest_smaller(values, -1)[nonzero]] + 1
    right = first[_nearest_smaller(values, 1)[nonzero]]
    centres = first[nonzero]
    return (
        centres,
        np.maximum(left, centres - width + 1),
        np.minimum(last[nonzero], right - width) + 1,
    )


class CartesianTrees:
    """Cartesian trees over the token hashes of a batch of texts, for ``count`` hash functions."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, width: int, count: int):
        self._tokens = np.pad(np.insert(tokens | 1, offsets[1:], 0), width)
        self._width = width
        self._firsts = width + offsets + np.arange(len(offsets))
        self._multipliers = (
            mix64(GOLDEN_GAMMA * np.arange(1, count + 1, dtype=np.uint64)) | 1
        )

    def _orders(self) -> Iterator[tuple[np.uint64, np.ndarray]]:
        """Yield the multiplier and 32-bit token hashes for each tree.

        A signature is a token times a multiplier. Its low 32 bits are enough to order a tree.
        """
        low_bits = self._tokens.astype(np.uint32)
        return (
            (multiplier, low_bits * multiplier.astype(np.uint32))
            for multiplier in self._multipliers
        )

    def signatures(self) -> np.ndarray:
        """Return the signatures of all ``windows`` without computing their ranges."""
        centres = (
            (multiplier, _find_minimum_runs(hashes, self._width)[0])
            for multiplier, hashes in self._orders()
        )
        signatures = np.concatenate(
            [self._tokens[positions] * multiplier for multiplier, positions in centres]
        )
        return signatures[signatures > 0]

    def minimum_among(
        self, is_marked: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, per tree, whether the min-hash at each start comes from a marked token."""
        positions = np.flatnonzero(self._tokens)
        for _, hashes in self._orders():
            minima = _sliding_reduce(np.minimum, hashes, self._width)
            hashes[positions[~is_marked]] = np.iinfo(np.uint32).max
            yield (_sliding_reduce(np.minimum, hashes, self._width) == minima)[
                positions[starts]
            ]

    def windows(self) -> pa.Array:
        """Return the compact windows of each text as a ``WINDOWS_SCHEMA`` column.

        The token at ``centre`` determines the min-hash ``signature`` of the subsequences starting
        in ``[start, stop)``. Both bounds are relative to the centre.
        """
        tree_windows = []
        for multiplier, hashes in self._orders():
            centres, starts, stops = find_compact_windows(hashes, self._width)
            tree_windows.append(
                (self._tokens[centres] * multiplier, centres, starts, stops)
            )
        signatures, centres, starts, stops = map(np.concatenate, zip(*tree_windows))
        order = np.argsort(centres, kind="stable")
        list_offsets = np.searchsorted(centres[order], self._firsts)
        text_offsets = np.repeat(self._firsts[:-1], np.diff(list_offsets))
        windows = to_struct_array(
            signature=signatures[order],
            centre=(centres[order] - text_offsets).astype(np.int32),
            start=(starts - centres)[order].astype(np.int32),
            stop=(stops - centres)[order].astype(np.int32),
        )
        return to_list_array(windows, list_offsets)
