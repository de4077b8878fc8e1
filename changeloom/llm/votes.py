"""Interval joins over compact windows, for batches with one row per document.

``records`` is a packed column of each document's windows with a recurring signature. A window
*matches* if its signature occurs in an earlier document, and each match counts as a vote for the
token sequences it covers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from changeloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    changes,
    distinct,
    offsets_to_group_ids,
    pack_binary,
    concat_ranges,
    hash_ngrams,
    to_struct_array,
    unpack_binary,
)
from changeloom.llm.intervals import (
    Intervals,
    covered,
    from_spans,
    first_covering_interval,
    points,
    to_spans,
    intersect_intervals,
)
from changeloom.llm.occurrences import OCCURRENCE_FIELDS, ORIGIN_FIELDS

# ``place`` is the position of a window's centre, or of a sequence's first token.
WINDOW_FIELDS = [*OCCURRENCE_FIELDS, ("start", "<i4"), ("stop", "<i4")]
SEQUENCE_FIELDS = [*OCCURRENCE_FIELDS, ("text", "<i8"), ("wanted", "?")]
_VOTES_AT_ONCE = 1 << 18


def _factorize(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id, in ``keys`` order, and a representative index per group."""
    order = np.lexsort(keys[::-1])
    is_group_start = np.logical_or.reduce([changes(key[order]) for key in keys])
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, order[is_group_start]


def _window_intervals(windows: np.ndarray, group_ids: np.ndarray) -> Intervals:
    return points(group_ids, windows["start"], windows["stop"])


def _matches(records: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching windows and their row indices."""
    windows, offsets = unpack_binary(records, WINDOW_FIELDS + ORIGIN_FIELDS)
    match_idx = np.flatnonzero(windows["source_id"] < windows["doc_id"])
    return windows.take(match_idx), offsets_to_group_ids(offsets)[match_idx]


def _pack_by_row(values: np.ndarray, row_ids: np.ndarray, num_rows: int) -> pa.Array:
    return pack_binary(values, row_ids.searchsorted(np.arange(num_rows + 1)))


def held(records: pa.Array, depth: int) -> pa.Array:
    """Return the sequence ranges covered by at least ``depth`` windows, matching or not."""
    windows, offsets = unpack_binary(records, WINDOW_FIELDS + ORIGIN_FIELDS)
    intervals = covered(
        _window_intervals(windows, offsets_to_group_ids(offsets)), depth
    )
    return to_spans(intervals, intervals[0] >> 32, len(records))


def matches_in(records: pa.Array, spans: pa.Array) -> pa.Array:
    """Clip matching windows to ``spans`` and pack them without their origin fields."""
    windows, row_ids = _matches(records)
    window_idx, overlaps = intersect_intervals(
        _window_intervals(windows, row_ids), covered(from_spans(spans), 1)
    )
    clipped = windows.take(window_idx)[[name for name, _ in WINDOW_FIELDS]].astype(
        WINDOW_FIELDS
    )
    clipped["start"], clipped["stop"] = (
        endpoints.astype(np.int32) for endpoints in overlaps
    )
    return _pack_by_row(clipped, row_ids[window_idx], len(records))


@dataclass(frozen=True)
class VoteCounter:
    """Count votes for sequences of ``width`` tokens (``words`` words), with one window per tree."""

    width: int
    words: int
    trees: int
    min_votes: int

    def candidates(self, records: pa.Array) -> pa.Array:
        """Return ranges where at least ``min_votes`` windows share a source and token ``shift``."""
        windows, row_ids = _matches(records)
        source_ids = windows["source_id"]
        shifts = windows["source_place"] - windows["place"]
        group_ids, representatives = _factorize(row_ids, source_ids, shifts)
        intervals = covered(_window_intervals(windows, group_ids), self.min_votes)
        window_idx = representatives[intervals[0] >> 32]
        fields = {"source_id": source_ids[window_idx], "shift": shifts[window_idx]}
        return to_spans(intervals, row_ids[window_idx], len(records), **fields)

    def _outside(
        self, records: pa.Array, passages: pa.Array, depth: int
    ) -> tuple[np.ndarray, Intervals]:
        """Return matches and their intervals for sequences not contained in any passage.

        Only sequences with at least ``depth`` matches are included.
        """
        windows, row_ids = _matches(records)
        intervals, (starts, stops) = _window_intervals(windows, row_ids), from_spans(
            passages
        )
        combined = np.append(intervals[0], starts), np.append(
            intervals[1], stops - self.words + 1
        )
        votes = np.repeat([1, -self.trees], [len(windows), len(starts)])
        window_idx, overlaps = intersect_intervals(
            intervals, covered(combined, depth, votes)
        )
        return windows.take(window_idx), overlaps

    def unsettled(self, records: pa.Array, passages: pa.Array) -> pa.Array:
        """Return matching signatures of sequences that reach ``min_votes`` outside any passage."""
        windows, (starts, _) = self._outside(records, passages, self.min_votes)
        return _pack_by_row(windows["signature"], starts >> 32, len(records))

    def left_over(self, records: pa.Array, passages: pa.Array) -> pa.Array:
        """Return the ranges of sequences that match in all trees but are not in any passage.

        ``wanted`` holds these ranges for an exact lookup, and ``rarest`` holds the least frequent
        signature of each sequence.
        """
        windows, intervals = self._outside(records, passages, self.trees)
        # Break frequency ties by signature so that all copies of a sequence select the same one.
        order = np.lexsort([windows["signature"].view(np.int64), windows["holders"]])
        rarest_idx = distinct(first_covering_interval(intervals, order))
        lookup_ranges = covered(intervals, 1)
        return to_struct_array(
            wanted=to_spans(lookup_ranges, lookup_ranges[0] >> 32, len(records)),
            rarest=_pack_by_row(
                windows["signature"][rarest_idx],
                intervals[0][rarest_idx] >> 32,
                len(records),
            ),
        )

    def stretches(
        self, tokens: pa.Array, keys: pa.Array, spans: pa.Array, lookup_spans: pa.Array
    ) -> np.ndarray:
        """Return a ``SEQUENCE_FIELDS`` record for each sequence in ``spans``.

        The signature is a hash of the sequence's tokens.
        """
        tokens, offsets = unpack_binary(tokens, np.uint32)
        valid_ranges = points(
            np.arange(len(keys)), 0, np.maximum(np.diff(offsets) - self.width + 1, 0)
        )
        _, (starts, stops) = intersect_intervals(from_spans(spans), valid_ranges)
        starts = concat_ranges(starts, stops - starts)
        row_ids = starts >> 32
        sequences = np.zeros(len(starts), SEQUENCE_FIELDS)
        sequences["place"] = starts.astype(np.int32)
        sequences["signature"] = hash_ngrams(
            tokens, offsets[row_ids] + sequences["place"], self.width
        )
        sequences["text"], sequences["doc_id"] = (
            field.to_numpy()[row_ids] for field in keys.flatten()
        )
        sequences["wanted"][
            intersect_intervals(
                (starts, starts + 1), covered(from_spans(lookup_spans), 1)
            )[0]
        ] = True
        return sequences

    def exact_repeats(self, records: pa.Array) -> pa.Array:
        """Return the word spans of ``wanted`` sequences that occur in an earlier document.

        Spans are grouped by ``text`` and source.
        """
        sequences, offsets = unpack_binary(records, SEQUENCE_FIELDS + ORIGIN_FIELDS)
        is_match = sequences["wanted"] & (sequences["source_id"] < sequences["doc_id"])
        sequences, row_ids = (
            sequences.compress(is_match),
            offsets_to_group_ids(offsets)[is_match],
        )
        group_ids, representatives = _factorize(
            row_ids, sequences["text"], sequences["source_id"]
        )
        intervals = covered(
            points(group_ids, sequences["place"], sequences["place"] + self.words), 1
        )
        sequence_idx = representatives[intervals[0] >> 32]
        fields = {name: sequences[name][sequence_idx] for name in ("text", "source_id")}
        return to_spans(intervals, row_ids[sequence_idx], len(records), **fields)

    def _together(
        self, windows: np.ndarray, pair_ids: np.ndarray, shifts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the ranges where a document pair reaches ``min_votes``, once per shift.

        Returns a representative window index, start and stop for each range.
        """
        starts, stops = _window_intervals(windows, pair_ids)
        range_starts, range_stops = covered((starts, stops), self.min_votes)
        lo = range_stops.searchsorted(starts, "right")
        hi = range_starts.searchsorted(stops)
        overlap_idx = np.flatnonzero(lo < hi)
        starts = np.maximum(starts[overlap_idx], range_starts[lo[overlap_idx]]).astype(
            np.int32
        )
        stops = np.minimum(stops[overlap_idx], range_stops[hi[overlap_idx] - 1]).astype(
            np.int32
        )
        group_ids, representatives = _factorize(
            pair_ids[overlap_idx], shifts[overlap_idx]
        )
        starts, stops = covered(points(group_ids, starts, stops), 1)
        return overlap_idx[representatives[starts >> 32]], starts, stops

    def agreed(self, doc_windows: pa.Array, records: pa.Array) -> pa.Array:
        """Return ranges where at least ``min_votes`` windows match a source's ``records``.

        Each row of ``doc_windows`` concatenates the clipped windows of several documents. Votes
        are summed across shifts, because every inserted or deleted word changes the shift.
        """
        (windows, offsets), (source_windows, source_offsets) = unpack_binary(
            doc_windows, WINDOW_FIELDS
        ), unpack_binary(records, WINDOW_FIELDS + ORIGIN_FIELDS)
        row_ids = offsets_to_group_ids(offsets)
        source_keys = (
            source_windows["signature"]
            + offsets_to_group_ids(source_offsets).view(np.uint64) * GOLDEN_GAMMA
        )
        probe_keys = windows["signature"] + row_ids.view(np.uint64) * GOLDEN_GAMMA
        order = np.argsort(source_keys)
        lo, hi = (
            source_keys[order].searchsorted(probe_keys, side)
            for side in ("left", "right")
        )

        # Repetitive texts cause high join fan-out, so process the document pairs in batches.
        match_counts = hi - lo
        is_pair_start = changes(row_ids) | changes(windows["doc_id"])
        pair_ids = np.cumsum(is_pair_start)
        splits = np.flatnonzero(is_pair_start)
        splits = splits[
            changes(sizes_to_offsets(match_counts)[splits] // _VOTES_AT_ONCE)
        ]
        results = []
        for batch in np.split(np.arange(len(windows)), splits[1:]):
            window_idx = np.repeat(batch, match_counts[batch])
            source_positions = source_windows["place"][
                order[concat_ranges(lo[batch], match_counts[batch])]
            ]
            shifts = source_positions - windows["place"][window_idx]
            match_idx, *intervals = self._together(
                windows.take(window_idx), pair_ids[window_idx], shifts
            )
            results.append((window_idx[match_idx], shifts[match_idx], *intervals))
        match_idx, shifts, *intervals = map(np.concatenate, zip(*results))
        return to_spans(
            intervals,
            row_ids[match_idx],
            len(doc_windows),
            doc_id=windows["doc_id"][match_idx],
            shift=shifts,
        )
