"""Detect benchmark contamination in a corpus using Wu-Manber multi-pattern matching.

Patterns are windows of consecutive words from benchmark items, and matching works on words rather
than characters. The search inspects only the last few words of a potential match, and a shift table
gives the distance it can safely skip. When the shift is 0, the patterns in that suffix's bucket are
candidates and are verified word by word. The corpus is scanned in place, without a shuffle.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from changeloom.llm.arrays import (
    distinct,
    to_list_array,
    concat_ranges,
    hash_ngrams,
    to_struct_array,
    merge_intervals,
)
from changeloom.llm.rows import key_documents, text_udf, with_fields
from changeloom.llm.words import ASCII_NON_ALPHANUMERIC, Words
from changeloom.plans.lineage import materialize

_MATCHES_SCHEMA = (
    "n_words long, spans array<struct<start: long, stop: long>>, item_ids array<string>"
)
_BLOCK_WORDS = 3
_SLOTS_PER_PATTERN = 16
# Each batch is split into lanes of this many words, whose cursors advance in one vectorised step.
_LANE_WORDS = 128


def _windows_equal(
    words: Words,
    starts: np.ndarray,
    other_words: Words,
    other_starts: np.ndarray,
    length: int,
):
    """Check whether the windows at ``starts`` and ``other_starts`` are byte-for-byte equal."""
    is_equal = np.ones(len(starts), bool)
    for offset in range(length):
        is_equal &= np.asarray(
            pc.equal(
                words.spelled(starts + offset),
                other_words.spelled(other_starts + offset),
            )
        )
    return is_equal


class _PatternIndex:
    """Shift table and suffix buckets for windows of a single ``length``.

    Each length has its own index so that one short item does not reduce every shift. Equal windows
    are deduplicated into one pattern, whose items are ``items[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(
        self, words: Words, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        self.length = length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._low_bits = 64 - max(16, (_SLOTS_PER_PATTERN * len(starts)).bit_length())
        max_shift = length - self._block + 1
        self.shifts = np.full(
            1 << (64 - self._low_bits), max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._suffix(hashes, starts - shift)] = shift

        keys = self._bucket_key(hashes, starts)
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        is_duplicate = _windows_equal(words, starts[1:], words, starts[:-1], length)
        first_indices = np.flatnonzero(np.append(True, ~is_duplicate))
        self._keys = keys[first_indices]
        self.starts = starts[first_indices]
        self.items = words.text_of(starts)
        self.bounds = np.append(first_indices, len(starts))

    def _suffix(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the shift table slot for the last block of the window at each start."""
        return (
            hash_ngrams(hashes, starts + self.length - self._block, self._block)
            >> self._low_bits
        )

    def _bucket_key(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that sort each suffix bucket by prefix hash, keeping large buckets fast."""
        prefix = hash_ngrams(hashes, starts, self.length - self._block) >> (
            64 - self._low_bits
        )
        return self._suffix(hashes, starts) << self._low_bits | prefix

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate start positions in ``hashes`` and their pattern indices."""
        end = len(hashes) - self.length + 1
        cursors = np.arange(0, end, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, end)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._suffix(hashes, cursors)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        starts = np.concatenate(candidate_starts)
        keys = self._bucket_key(hashes, starts)
        first_indices = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - first_indices
        return np.repeat(starts, sizes), concat_ranges(first_indices, sizes)


class _BenchmarkMatcher:
    """Pattern indexes for a table of benchmark items, ready to be sent to executors."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].combine_chunks()
        self._words = words = Words(
            items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC
        )
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        self._patterns = []
        for length in distinct(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.bounds[item_indices], words.counts[item_indices] - length + 1
            )
            self._patterns.append(_PatternIndex(words, hashes, starts, length))

    def _occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield match starts, stops and encoded (text, item) pairs for each pattern length."""
        hashes = words.hashes()
        for index in self._patterns:
            starts, pattern_ids = index.candidates(hashes)
            is_match = words.text_of(starts) == words.text_of(starts + index.length - 1)
            is_match &= _windows_equal(
                words, starts, self._words, index.starts[pattern_ids], index.length
            )
            starts = starts[is_match]
            num_patterns = len(index.starts)
            text_indices, pattern_ids = np.divmod(
                distinct(words.text_of(starts) * num_patterns + pattern_ids[is_match]),
                num_patterns,
            )
            sizes = index.bounds[pattern_ids + 1] - index.bounds[pattern_ids]
            item_indices = index.items[concat_ranges(index.bounds[pattern_ids], sizes)]
            yield starts, starts + index.length, np.repeat(text_indices, sizes) * len(
                self._ids
            ) + item_indices

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ASCII_NON_ALPHANUMERIC)
        row_indices = np.arange(len(texts) + 1)
        empty_matches = [row_indices[:0]] * 3
        starts, stops, pairs = map(
            np.concatenate, zip(empty_matches, *self._occurrences(words))
        )
        starts, stops = merge_intervals(starts, stops)
        text_offsets = words.bounds[words.text_of(starts)]
        spans = to_struct_array(start=starts - text_offsets, stop=stops - text_offsets)
        text_indices, item_indices = np.divmod(distinct(pairs), max(len(self._ids), 1))
        return to_struct_array(
            n_words=words.counts,
            spans=to_list_array(spans, np.searchsorted(starts, words.bounds)),
            item_ids=to_list_array(
                self._ids.take(item_indices), np.searchsorted(text_indices, row_indices)
            ),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words, n_hit, spans, item_ids, contaminated`` to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are split on non-alphanumeric ASCII
    characters and compared ignoring ASCII case. A pattern is any ``window`` consecutive words of an
    item, or the whole item if it is shorter. ``spans`` holds the zero-based, half-open word ranges
    that match a pattern, and ``n_hit`` counts those words. ``item_ids`` is a sorted string array.

    The benchmark's size is computed up front, and it is sent to tasks in blocks of about
    ``block_bytes``. Each block costs one corpus scan and about twenty times its size in task memory.

    Null or empty texts and items have no words, and texts may be of any length. Rows are evaluated
    independently, including duplicates. Each item id is listed once; an item with a null id still
    matches but is not listed. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def match_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        matcher = _BenchmarkMatcher(block_items.toArrow(), window)
        return with_fields(
            key_documents(documents),
            text_udf(matcher.search, _MATCHES_SCHEMA)("row.text"),
        )

    matches = match_block(0)
    if num_blocks > 1:
        scans = (match_block(block_id).drop("row") for block_id in range(1, num_blocks))
        hits = (materialize(scan.filter(size("spans") > 0)) for scan in scans)
        matches = _merge_block_hits(matches, functools.reduce(DataFrame.union, hits))

    hit_positions = flatten(
        transform("spans", lambda span: sequence(span.start, span.stop - 1))
    )
    results = struct(
        "n_words",
        size(array_distinct(hit_positions)).cast("long").alias("n_hit"),
        sort_array("spans").alias("spans"),
        sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
        (size("spans") > 0).alias("contaminated"),
    )
    return with_fields(matches, results, "row")


def _merge_block_hits(matches: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge in the hits from the remaining blocks. Spans from different blocks may overlap."""
    columns = ("spans", "item_ids")
    hits_by_key = hits.groupBy("key").agg(
        *(flatten(collect_set(name)).alias(f"more_{name}") for name in columns)
    )
    return matches.join(hits_by_key, "key", "left").withColumns(
        {name: concat(name, coalesce(f"more_{name}", array())) for name in columns}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return uncontaminated rows unchanged. ``options`` are passed to ``find_contamination``."""
    packed = documents.select("doc_id", "text", struct("*").alias("original"))
    annotated = find_contamination(packed, benchmark, **options)
    return annotated.filter(~col("contaminated")).select("original.*")
