"""Vectorised operations on half-open intervals across groups, such as the documents in a batch.

A *point* packs a group id into the high 32 bits and a position within that group into the low 32
bits, so a single sorted array can hold all groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeloom.llm.arrays import (
    sizes_to_offsets,
    changes,
    to_list_array,
    offsets_to_group_ids,
    concat_ranges,
    to_struct_array,
)

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
Intervals = tuple[np.ndarray, np.ndarray]


def points(group_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Intervals:
    """Pack ``group_ids`` and group-relative start and stop positions into intervals."""
    return (group_ids << 32) + starts, (group_ids << 32) + stops


def from_spans(spans: pa.Array) -> Intervals:
    """Convert a ``SPANS_SCHEMA`` column to intervals, one group per row. Null rows are empty."""
    row_ids = offsets_to_group_ids(
        sizes_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    return points(
        row_ids, *(endpoints.to_numpy() for endpoints in spans.flatten().flatten())
    )


def to_spans(
    intervals: Intervals, row_ids: np.ndarray, count: int, **fields: np.ndarray
) -> pa.Array:
    """Convert intervals to ``count`` rows of ``SPANS_SCHEMA`` with additional ``fields``.

    ``row_ids`` gives the row of each interval and must be sorted.
    """
    start, stop = (endpoints.astype(np.int32) for endpoints in intervals)
    return to_list_array(
        to_struct_array(**fields, start=start, stop=stop),
        row_ids.searchsorted(np.arange(count + 1)),
    )


def covered(
    intervals: Intervals, depth: int, weights: np.ndarray | int = 1
) -> Intervals:
    """Return the sorted maximal ranges where the intervals' ``weights`` sum to at least ``depth``."""
    endpoints = np.concatenate(intervals)
    weights = np.broadcast_to(weights, len(intervals[0]))
    order = np.argsort(endpoints)
    endpoints = endpoints[order]
    coverage = np.cumsum(np.concatenate([weights, -weights])[order])
    is_run_end = np.roll(changes(endpoints), -1)
    boundaries = endpoints[is_run_end][
        np.diff(coverage[is_run_end] >= depth, prepend=False)
    ]
    return boundaries[0::2], boundaries[1::2]


def intersect_intervals(
    intervals: Intervals, spans: Intervals
) -> tuple[np.ndarray, Intervals]:
    """Intersect ``intervals`` with ``spans``, which must be sorted and disjoint.

    Return the source interval index and the endpoints of each intersection.
    """
    starts, stops = intervals
    first_span = spans[1].searchsorted(starts, "right")
    counts = spans[0].searchsorted(stops) - first_span
    interval_ids = offsets_to_group_ids(sizes_to_offsets(counts))
    span_ids = concat_ranges(first_span, counts)
    return interval_ids, (
        np.maximum(starts[interval_ids], spans[0][span_ids]),
        np.minimum(stops[interval_ids], spans[1][span_ids]),
    )


def first_covering_interval(intervals: Intervals, order: np.ndarray) -> np.ndarray:
    """For each covered point, return the index of the first interval in ``order`` that covers it."""
    (starts, stops), (span_starts, span_stops) = (
        endpoints[order] for endpoints in intervals
    ), covered(intervals, 1)
    offsets = sizes_to_offsets(span_stops - span_starts)
    span_ids = span_stops.searchsorted(starts, "right")
    positions = concat_ranges(
        offsets[span_ids] + starts - span_starts[span_ids], stops - starts
    )
    ranks = np.full(offsets[-1], len(order))
    np.minimum.at(
        ranks, positions, offsets_to_group_ids(sizes_to_offsets(stops - starts))
    )
    return order[ranks]
