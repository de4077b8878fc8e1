"""Packed occurrences and their interval joins match naive reference implementations."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from changeloom.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, pack_binary
from changeloom.llm.intervals import (
    covered,
    first_covering_interval,
    intersect_intervals,
)
from changeloom.llm.occurrences import (
    OCCURRENCE_FIELDS,
    ORIGIN_FIELDS,
    RepeatedOccurrences,
)
from changeloom.llm.votes import WINDOW_FIELDS, VoteCounter
from changeloom.plans.lineage import ScratchSpace


def some_intervals(seed):
    rng = np.random.default_rng(seed)
    starts = rng.integers(0, 60, seed % 25)
    return starts, starts + rng.integers(1, 12, len(starts))


def expand_intervals(intervals):
    return [point for start, stop in zip(*intervals) for point in range(start, stop)]


@pytest.mark.parametrize("depth", [1, 3])
def test_covered_ranges_are_complete_and_maximal(depth):
    for intervals in map(some_intervals, range(50)):
        starts, stops = covered(intervals, depth)
        coverage = Counter(expand_intervals(intervals))
        assert expand_intervals((starts, stops)) == sorted(
            p for p in coverage if coverage[p] >= depth
        )
        assert (stops[:-1] < starts[1:]).all()


def test_interval_intersection_and_first_covering_interval():
    for seed in range(50):
        intervals, spans = some_intervals(seed), covered(some_intervals(seed + 9), 2)
        ranges, span_points = [range(*bounds) for bounds in zip(*intervals)], set(
            expand_intervals(spans)
        )
        indices, intersections = intersect_intervals(intervals, spans)
        actual = [
            (n, point)
            for n, *bounds in zip(indices, *intersections)
            for point in range(*bounds)
        ]
        assert actual == [
            (n, p)
            for n, points in enumerate(ranges)
            for p in points
            if p in span_points
        ]
        order = np.random.default_rng(seed).permutation(len(ranges))
        expected_indices = [
            next(n for n in order if p in ranges[n])
            for p in sorted(set().union(*ranges))
        ]
        assert first_covering_interval(intervals, order).tolist() == expected_indices


@pytest.mark.parametrize("at_once", [1, 1000])
def test_votes_are_counted_per_document_and_source_across_shifts(at_once):
    first = [(1, 5, 10, 0, 8), (2, 5, 20, 4, 12), (1, 6, 10, 0, 8)]
    second = [(2, 6, 20, 4, 12), (1, 7, 10, 0, 8), (3, 7, 20, 0, 8)]
    source = [(1, 0, 110, 0, 0, 0, 0, 0), (2, 0, 121, 0, 0, 0, 0, 0)]
    packed_windows = pack_binary(
        np.array(first + second, WINDOW_FIELDS), sizes_to_offsets([3, 3])
    )
    packed_sources = pack_binary(
        np.array(source * 2, WINDOW_FIELDS + ORIGIN_FIELDS), sizes_to_offsets([2, 2])
    )
    with mock.patch("changeloom.llm.votes._VOTES_AT_ONCE", at_once):
        actual = (
            VoteCounter(width=46, words=50, trees=6, min_votes=2)
            .agreed(packed_windows, packed_sources)
            .to_pylist()
        )
    assert actual == [
        [{"doc_id": 5, "shift": n, "start": 4, "stop": 8} for n in (100, 101)],
        [],
    ]


def test_repeated_signatures_track_their_origin_across_batches(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([0, rng.randrange(400)]), rng.randrange(-9, 40), n)
        for n in range(900)
    ]
    signatures = np.arange(400, dtype=np.uint64) * GOLDEN_GAMMA
    counts = Counter(index for index, *_ in rows)
    origins = {
        index: (position, doc_id)
        for index, doc_id, position in sorted(rows, reverse=True)
    }

    def extract_occurrences(indices, doc_ids, positions):
        hashes = signatures[indices.cast("int64").to_numpy()]
        return np.array(
            list(zip(hashes, doc_ids.to_pylist(), positions.to_pylist())),
            OCCURRENCE_FIELDS,
        )

    def get_expected_records(indices):
        repeated = (row for row in rows if row[0] in indices and counts[row[0]] > 1)
        return sorted(
            (int(signatures[n]), *location, *origins[n], counts[n])
            for n, *location in repeated
        )

    def collect_records(df):
        unpacked = [
            (n, np.frombuffer(blob, OCCURRENCE_FIELDS + ORIGIN_FIELDS))
            for n, blob in df.collect()
        ]
        assert len(dict(unpacked)) == len(unpacked)
        assert all((records["doc_id"] == doc_id).all() for doc_id, records in unpacked)
        return sorted(record for _, records in unpacked for record in records.tolist())

    input_df = spark.createDataFrame(
        [(str(n), *location) for n, *location in rows], ["text", "doc_id", "place"]
    )
    subset_df = spark.createDataFrame(
        [(signatures[:5].tobytes(),)] * 2, "signatures binary"
    )
    with ScratchSpace(spark) as scratch:
        occurrences = RepeatedOccurrences(
            input_df, extract_occurrences, OCCURRENCE_FIELDS, scratch, lot_bytes=4000
        )
        assert collect_records(occurrences.by_document()) == get_expected_records(
            range(400)
        )
        assert collect_records(
            occurrences.by_document(subset_df)
        ) == get_expected_records(range(5))
