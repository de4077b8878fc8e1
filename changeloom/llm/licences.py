"""Detect licence texts and notices using the Dice coefficient of word bigram sets.

A notice is usually a small part of a document, so templates are compared with *passages*: spans of
sentences or lines whose first and last have at least half their bigrams in some template. A passage
with a bigrams, k of them in any template, can reach the threshold t only with a template whose size
is between a t / (2 - t) and 2 k / t - a. Templates are sorted by size so only that range is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from changeloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    changes,
    distinct,
    find,
    split_by_offsets,
)
from changeloom.llm.licence_templates import LicenceTemplate, standard_templates
from changeloom.llm.rows import text_udf, with_fields
from changeloom.llm.words import ASCII_NON_ALPHANUMERIC, Words

# Spelling variants that are normalised before matching.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}
_SEPARATORS = ASCII_NON_ALPHANUMERIC + bytes(range(128, 256))
_SENTENCE_END = re.compile(rb"[.!?\n](?:(?<=\n)|\s)")
_EPSILON = 1e-9
_MATCHES_SCHEMA = "array<struct<licence: string, category: string, dice: double, start: long, stop: long>>"
_MATCH_ARROW_TYPE = pa.struct(
    {"licence": pa.string(), "category": pa.string(), "dice": pa.float64()}
    | {"start": pa.int64(), "stop": pa.int64()}
)


def _bigrams(words: Words) -> np.ndarray:
    """Hash the bigram starting at each normalised word. The last hash of each text is invalid."""
    hashes = words.hashes()
    spellings = Words(pa.array(map(" ".join, _CANONICAL_SPELLINGS.items())))
    for variant, canonical in spellings.hashes().reshape(-1, 2):
        hashes[hashes == variant] = canonical
    return hashes * GOLDEN_GAMMA + np.roll(hashes, -1)


def _sentence_bounds(words: Words) -> np.ndarray:
    ends = np.fromiter(map(re.Match.start, _SENTENCE_END.finditer(words.raw)), np.int64)
    return distinct(np.searchsorted(words.starts, ends))


class _LicenceScanner:
    """Matches texts against size-sorted templates using a bigram-by-template incidence matrix."""

    def __init__(self, templates: Sequence[LicenceTemplate], min_dice: float):
        words = Words(
            pa.array([template.text for template in templates], pa.string()),
            _SEPARATORS,
        )
        bigram_sets = [
            distinct(bigrams[:-1])
            for bigrams in split_by_offsets(_bigrams(words), words.bounds)
        ]
        order = sorted(range(len(bigram_sets)), key=lambda i: len(bigram_sets[i]))
        self._names = [tuple(templates[i][:2]) for i in order]
        self._sizes = np.array([len(bigram_sets[i]) for i in order], np.int64)
        self._known = distinct(np.concatenate([np.zeros(0, np.uint64), *bigram_sets]))
        self._holds = np.zeros((len(self._known), len(order)), bool)
        for column, i in enumerate(order):
            self._holds[find(self._known, bigram_sets[i]), column] = True
        self._min_dice = min_dice - _EPSILON
        self._largest_passage = (
            self._sizes.max(initial=0) * (2 - self._min_dice) / self._min_dice
        )

    def _matches_from(
        self,
        start: int,
        stops: np.ndarray,
        vocab_ids: np.ndarray,
        prev_positions: np.ndarray,
    ):
        """Yield the best match, if any, for each passage from word ``start`` to one of ``stops``.

        ``vocab_ids`` holds each bigram's index in the template vocabulary, and ``prev_positions``
        the position of its previous occurrence in the text.
        """
        lookahead = int(self._largest_passage) + 1
        while (
            len(
                first_seen := np.flatnonzero(
                    prev_positions[start : start + lookahead] < start
                )
            )
            < lookahead
        ):
            if len(first_seen) > self._largest_passage or start + lookahead >= len(
                prev_positions
            ):
                break
            lookahead *= 4
        first_seen = start + first_seen
        stops = stops[: np.searchsorted(stops, start + lookahead + 1, "right")]
        hit_positions = first_seen[vocab_ids[first_seen] >= 0]
        sizes = np.searchsorted(first_seen, stops - 1)
        hits = np.searchsorted(hit_positions, stops - 1)
        lower = np.searchsorted(
            self._sizes, sizes * self._min_dice / (2 - self._min_dice)
        )
        upper = np.searchsorted(self._sizes, 2 * hits / self._min_dice - sizes, "right")
        for i in np.flatnonzero((lower < upper) & changes(hits)):
            candidates = slice(lower[i], upper[i])
            overlaps = self._holds[vocab_ids[hit_positions[: hits[i]]], candidates].sum(
                axis=0
            )
            dice = 2 * overlaps / (sizes[i] + self._sizes[candidates])
            if (best_dice := dice.max()) >= self._min_dice:
                label = min(
                    self._names[candidates.start + k]
                    for k in np.flatnonzero(dice == best_dice)
                )
                yield best_dice, overlaps[dice.argmax()], start, stops[i], label

    def _matches(
        self, bigrams: np.ndarray, vocab_ids: np.ndarray, starts, stops
    ) -> Iterator[tuple]:
        """Yield one text's non-overlapping matches, ranked by Dice score times shared bigrams."""
        order = np.argsort(bigrams, kind="stable")
        prev_positions = np.empty(len(order), np.int64)
        prev_positions[order] = np.where(changes(bigrams[order]), -1, np.roll(order, 1))
        candidates = (
            match
            for i, start in enumerate(starts)
            for match in self._matches_from(start, stops[i:], vocab_ids, prev_positions)
        )
        covered = np.zeros(len(bigrams), bool)
        for dice, _, start, stop, label in sorted(
            candidates, key=lambda m: (-m[0] * m[1], m[3] - m[2])
        ):
            if not covered[start:stop].any():
                covered[start:stop] = True
                yield start, stop, label, dice

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, _SEPARATORS)
        bigrams = _bigrams(words)
        bounds = _sentence_bounds(words)
        vocab_ids = find(self._known, bigrams)
        starts = bounds[:-1]
        stops = bounds[1:]
        cumulative_hits = sizes_to_offsets(vocab_ids >= 0)
        hits = cumulative_hits[stops - 1] - cumulative_hits[starts]
        # A word wrapped onto its own line contains no bigram, so use the bigrams on either side.
        hits += (stops - starts == 1) & (
            (vocab_ids[starts] >= 0) | (vocab_ids[starts - 1] >= 0)
        )
        is_candidate = (hits > 0) & (2 * hits >= stops - starts - 1)
        starts = starts[is_candidate]
        stops = stops[is_candidate]
        text_indices = words.text_of(starts)
        results = [[] for _ in range(len(texts))]
        for text_index in distinct(text_indices):
            first_word = words.bounds[text_index]
            in_text = text_indices == text_index
            text_slice = slice(first_word, words.bounds[text_index + 1])
            offset = words.text_starts[text_index]
            sentences = starts[in_text] - first_word, stops[in_text] - first_word
            matches = self._matches(
                bigrams[text_slice], vocab_ids[text_slice], *sentences
            )
            for start, stop, label, dice in sorted(matches):
                start_byte = words.starts[first_word + start]
                stop_byte = words.stops[first_word + stop - 1]
                results[text_index].append(
                    (*label, dice, start_byte - offset, stop_byte - offset)
                )
        return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))


def scan_licences(
    documents: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add ``licences``: the ``licence, category, dice, start, stop`` of each match, in text order.

    Text is tokenised into lowercase ASCII alphanumeric words with normalised spelling. ``start``
    and ``stop`` are zero-based byte offsets. Ties between templates go to the licence that sorts
    first. The templates are shipped to every task, so no shuffle is needed.

    Null or empty text has no matches, and there is no length limit. Rows are scanned independently,
    including duplicates. Empty input returns no rows.
    """
    if not 0.5 <= min_dice <= 1:
        raise ValueError("min_dice must be between 0.5 and 1.")
    scanner = _LicenceScanner(
        standard_templates() if templates is None else templates, min_dice
    )
    matches = text_udf(scanner.scan, _MATCHES_SCHEMA)("text")
    return with_fields(documents, struct(matches.alias("licences")))
