"""Remove passages that are exact or near duplicates of text in an earlier document.

Tokens are word shingles, and a *sequence* is a run of tokens as long as the shortest passage.
Compact windows encode the min-hashes of all sequences under several hash functions. Each window is
matched to the earliest window with the same signature, so a passage in a million documents yields
only a million matches. An interval join finds the sequences on which enough hashes agree, and these
candidates are verified by comparing their tokens.

The earliest document with a signature may contain only part of a passage. Unmatched sequences whose
min-hashes have all occurred before therefore get an exact lookup against every document that
contains their rarest signature.

A sequence remains *unresolved* if some source could still add a word to the matches. Such a source
must contain one of a few rare tokens, the sequence's *anchors*, so documents are not compared just
because they share a frequent passage. The earliest postings of each anchor are tried first.
Anything still unresolved is compared with the rest, using one representative for each class of
equivalent sequences.

Windows and tokens are too numerous for one Spark row or array element each, so they are packed into
binary columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    length,
    listagg,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
    xxhash64,
)

from changeloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    changes,
    distinct,
    find,
    to_list_array,
    offsets_to_group_ids,
    pack_binary,
    concat_ranges,
    hash_ngrams,
    to_struct_array,
    merge_intervals,
    unpack_binary,
)
from changeloom.llm.compact_windows import CartesianTrees
from changeloom.llm.intervals import (
    SPANS_SCHEMA,
    covered,
    from_spans,
    points,
    to_spans,
    intersect_intervals,
)
from changeloom.llm.occurrences import RepeatedOccurrences
from changeloom.llm.rows import document_key, key_documents, text_udf, with_fields
from changeloom.llm.shards import assign_shards
from changeloom.llm.votes import (
    SEQUENCE_FIELDS,
    WINDOW_FIELDS,
    VoteCounter,
    held,
    matches_in,
)
from changeloom.llm.words import Words
from changeloom.plans.joins import skew_join, broadcast_if_small
from changeloom.plans.lineage import ScratchSpace, materialize
from changeloom.plans.ordered import top_n_per_group

_UNRESOLVED_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "anchors": pa.list_(pa.int64()),
        "crowd": pa.int64(),
        "needs_repeats": pa.bool_(),
    }
)
_ANCHOR_COLUMNS = ["token", "needs_repeats"]
# Per-token statistics and the reducers that merge their partial aggregates.
_TOKEN_STAT_REDUCERS = {"origins": np.minimum, "holders": np.add, "repeats": np.maximum}
_HASH_BYTES, _HALF_HASH_BYTES = 8, 4
_SEQUENCES_PER_STEP = 4096
_TOKENS_PER_BATCH = 1 << 19
_SEQUENCES_PER_BATCH = 1 << 19
_INITIAL_POSTINGS_LIMIT = 32
_POSTINGS_PER_SALT = 256


def _count_distinct_tokens(sequences: np.ndarray) -> np.ndarray:
    ordered = np.sort(sequences, axis=1)
    return 1 + (ordered[:, 1:] != ordered[:, :-1]).sum(axis=1)


def _aggregate_token_stats(
    is_group_start: np.ndarray, *stats: np.ndarray
) -> dict[str, np.ndarray]:
    """Aggregate ``stats`` over each run of equal tokens using ``_TOKEN_STAT_REDUCERS``."""
    group_starts = np.flatnonzero(is_group_start)
    reductions = zip(_TOKEN_STAT_REDUCERS.items(), stats)
    return {
        name: reducer.reduceat(values, group_starts)
        for (name, reducer), values in reductions
    }


def _token_group_ids(is_group_start: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Assign a group id to each run of equal tokens and return the ids in pre-sort order."""
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids


def _span_mask(
    spans: pa.Array, slice_starts: np.ndarray, offsets: np.ndarray, padding: int
) -> np.ndarray:
    """Return a mask of the slice positions inside a span, with span ends extended by ``padding``."""
    starts, stops = from_spans(spans)
    slices = points(
        np.arange(len(spans)), slice_starts, slice_starts + np.diff(offsets)
    )
    rows, (starts, stops) = intersect_intervals(
        slices, covered((starts, stops + padding), 1)
    )
    mask = np.zeros(offsets[-1], bool)
    mask[concat_ranges(offsets[rows] + starts - slices[0][rows], stops - starts)] = True
    return mask


@dataclass(frozen=True)
class _PassageSearch:
    """Search parameters and executor-side logic. ``width`` is the sequence length in tokens."""

    shingle_words: int
    width: int
    similarity: Fraction
    trees: int

    def most_novel(self, repeats: int) -> int:
        """Return how many distinct tokens a match with ``repeats`` repeated tokens can be missing."""
        size_bound = (self.width - self.similarity * (self.width - repeats)) / (
            1 + self.similarity
        )
        return int(min(size_bound, (1 - self.similarity) * self.width))

    def tokens(self, texts: pa.Array) -> pa.Array:
        """Pack each text's tokens as 32-bit hashes, which suffice as few are compared at a time."""
        shingles, offsets = Words(texts).shingles(self.shingle_words)
        return pack_binary(shingles.astype(np.int32), offsets)

    def slices(self, texts: pa.Array, spans: pa.Array) -> pa.Array:
        """Extract the full 64-bit token hashes for each text's sequence ranges."""
        shingles, offsets = Words(texts).shingles(self.shingle_words)
        counts = pc.list_value_length(spans).to_numpy()
        starts, stops = (
            endpoints.to_numpy() for endpoints in spans.flatten().flatten()
        )
        text_starts = np.repeat(offsets[:-1], counts)
        lengths = np.repeat(np.diff(offsets), counts)
        sizes = np.maximum(np.minimum(stops + self.width - 1, lengths) - starts, 0)
        tokens = pack_binary(
            shingles[concat_ranges(text_starts + starts, sizes)],
            sizes_to_offsets(sizes),
        )
        has_more = starts + sizes < lengths
        return to_list_array(
            to_struct_array(first=starts, tokens=tokens, more=has_more),
            sizes_to_offsets(counts),
        )

    def windows(self, texts: pa.Array, doc_ids: pa.Array) -> np.ndarray:
        """Return all compact windows of the texts as ``WINDOW_FIELDS`` records."""
        text_windows = CartesianTrees(
            *Words(texts).shingles(self.shingle_words), self.width, self.trees
        ).windows()
        signatures, centres, starts, stops = (
            field.to_numpy() for field in text_windows.flatten().flatten()
        )
        doc_ids = np.repeat(
            doc_ids.to_numpy(), pc.list_value_length(text_windows).to_numpy()
        )
        fields = (
            signatures.view(np.uint64),
            doc_ids,
            centres,
            centres + starts,
            centres + stops,
        )
        windows = np.empty(len(doc_ids), WINDOW_FIELDS)
        for (name, _), values in zip(WINDOW_FIELDS, fields):
            windows[name] = values
        return windows

    def _per_stretch(self, mask: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(mask)
        return prefix_sums[self.width :] - prefix_sums[: -self.width]

    def _are_similar(
        self, target: np.ndarray, source: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        sequences = [
            tokens[starts[:, None] + np.arange(self.width)]
            for tokens in (target, source)
        ]
        union = _count_distinct_tokens(np.hstack(sequences))
        overlap = (
            _count_distinct_tokens(sequences[0])
            + _count_distinct_tokens(sequences[1])
            - union
        )
        return (
            overlap * self.similarity.denominator >= union * self.similarity.numerator
        )

    def verify(self, slices: pa.Array, sources: pa.Array) -> pa.Array:
        """Return each slice's word spans whose sequences are similar to the aligned source's.

        Each source must be at least as long as its slice. The set comparison is skipped for
        sequences that match at enough positions or share too few tokens with the whole source.
        """
        (target, offsets), (source, source_offsets) = unpack_binary(
            slices, np.uint32
        ), unpack_binary(sources, np.uint32)
        sizes = np.diff(offsets)
        rows = offsets_to_group_ids(offsets)
        aligned_source = source[concat_ranges(source_offsets[:-1], sizes)]
        token_keys = rows << 32 | target
        shared = target == aligned_source
        shared[~shared] = (
            find(
                distinct(offsets_to_group_ids(source_offsets) << 32 | source),
                token_keys[~shared],
            )
            >= 0
        )
        repeats = sizes - np.bincount(distinct(token_keys) >> 32, minlength=len(sizes))

        starts = concat_ranges(offsets[:-1], np.maximum(sizes - self.width + 1, 0))
        max_overlap = self._per_stretch(shared)[starts] * self.similarity.denominator
        min_distinct = self.width - repeats[rows[starts]]
        starts = starts[max_overlap >= min_distinct * self.similarity.numerator]
        mismatches = self._per_stretch(target != aligned_source)[starts]
        overlap = np.maximum(self.width - mismatches - repeats[rows[starts]], 0)
        union = overlap + 2 * mismatches
        similar = (
            overlap * self.similarity.denominator >= union * self.similarity.numerator
        )
        undecided = np.flatnonzero(~similar)
        for chunk in np.array_split(
            undecided, 1 + len(undecided) // _SEQUENCES_PER_STEP
        ):
            similar[chunk] = self._are_similar(target, aligned_source, starts[chunk])

        starts, stops = merge_intervals(starts[similar], starts[similar] + self.width)
        shared_positions = np.flatnonzero(shared)
        first, last = (
            shared_positions[shared_positions.searchsorted(starts)],
            shared_positions[shared_positions.searchsorted(stops) - 1],
        )
        first, last = (
            endpoints[last - first + 1 >= self.width] for endpoints in (first, last)
        )
        endpoints = {"start": first, "stop": last + self.shingle_words}
        spans = {
            name: (endpoint - offsets[rows[first]]).astype(np.int32)
            for name, endpoint in endpoints.items()
        }
        return to_list_array(to_struct_array(**spans), first.searchsorted(offsets))

    def _rarest(
        self, ranks: np.ndarray, starts: np.ndarray, slack: np.ndarray
    ) -> np.ndarray:
        """Return the positions of the ``slack + 1`` lowest-ranked tokens in each sequence."""
        selected = []
        for chunk in np.array_split(starts, 1 + len(starts) // _SEQUENCES_PER_STEP):
            positions = chunk[:, None] + np.arange(self.width)
            cutoffs = np.take_along_axis(
                np.sort(ranks[positions]), slack[chunk, None], axis=1
            )
            selected.append(positions[ranks[positions] <= cutoffs])
        return np.concatenate(selected)

    def _spare(self, is_first: np.ndarray, budgets: np.ndarray) -> np.ndarray:
        """Return how many previously seen tokens a source may lack per sequence; -1 if none can match."""
        novel_counts = self._per_stretch(is_first & (budgets < 0))
        slack = np.full(len(novel_counts), -1)
        for budget in distinct(budgets[budgets >= 0]):
            feasible = self._per_stretch(is_first & (budgets < budget)) <= budget
            slack[feasible] = budget - novel_counts[feasible]
        return slack

    def _gains(
        self,
        slack: np.ndarray,
        budgets: np.ndarray,
        unmatched: np.ndarray,
        cut_points: set[int],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each maximal candidate passage's first and last sequence and the words it would add.

        A candidate that extends a passage at one of the ``cut_points`` may continue past the slice.
        """
        seen = np.flatnonzero(budgets >= 0)
        starts = np.flatnonzero(slack >= 0)
        for start, stop in zip(*merge_intervals(starts, starts + self.width)):
            if len(positions := seen[slice(*seen.searchsorted([start, stop]))]):
                new_words = positions[0] + np.flatnonzero(
                    unmatched[positions[0] : positions[-1] + self.shingle_words]
                )
                extends_passage = not unmatched[
                    start : stop + self.shingle_words - 1
                ].all()
                is_long_enough = positions[-1] - positions[0] + 1 >= self.width
                if len(new_words) and (
                    is_long_enough or (extends_passage and cut_points & {start, stop})
                ):
                    yield start, stop - self.width, new_words

    def _anchored(
        self,
        is_first: np.ndarray,
        budgets: np.ndarray,
        doc_freqs: np.ndarray,
        unmatched: np.ndarray,
        cut_points: set[int],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the sequence ranges around gaps that could still match, with their anchor positions.

        A gap's anchors are the cheaper of two token sets; a source must contain a token from each.
        The first holds the rarest tokens of each sequence around the gap. The second holds all
        nearby tokens up to a document frequency cutoff, chosen so that no word in the gap could
        match without them.
        """
        seen = np.flatnonzero(budgets >= 0)
        min_words = self.width + self.shingle_words - 1
        slack = self._spare(is_first, budgets)
        if not (candidates := list(self._gains(slack, budgets, unmatched, cut_points))):
            return

        freq_buckets = np.frexp(doc_freqs)[1]
        required_buckets = np.zeros(len(unmatched), int)
        for bucket in distinct(freq_buckets[seen]):
            frequent_budgets = np.where(freq_buckets >= bucket, budgets, -1)
            remaining = list(
                self._gains(
                    self._spare(is_first, frequent_budgets),
                    frequent_budgets,
                    unmatched,
                    cut_points,
                )
            )
            if not remaining:
                break
            for *_, new_words in remaining:
                required_buckets[new_words] = bucket
        ranks = doc_freqs + np.arange(len(doc_freqs)) / len(doc_freqs)
        ranks[~is_first | (budgets < 0)] = np.inf
        starts = np.flatnonzero(slack >= 0)

        def select_anchors(gap: np.ndarray) -> np.ndarray:
            overlapping = starts[
                slice(*starts.searchsorted([gap[0] - min_words + 1, gap[-1] + 1]))
            ]
            nearby = seen[
                slice(
                    *seen.searchsorted(
                        [gap[0] - 3 * min_words, gap[-1] + 3 * min_words]
                    )
                )
            ]
            rarest = np.intersect1d(nearby, self._rarest(ranks, overlapping, slack))
            within_cutoff = nearby[freq_buckets[nearby] <= required_buckets[gap].max()]
            return min(
                rarest, within_cutoff, key=lambda positions: doc_freqs[positions].sum()
            )

        for start, last, new_words in candidates:
            gaps = np.split(new_words, 1 + np.flatnonzero(np.diff(new_words) > 1))
            positions = distinct(np.concatenate([select_anchors(gap) for gap in gaps]))
            yield max(start, new_words[0] - min_words + 1), min(
                last, new_words[-1]
            ) + 1, positions

    def _open_in(
        self,
        tokens: np.ndarray,
        budgets: np.ndarray,
        doc_freqs: np.ndarray,
        unmatched: np.ndarray,
        slice_start: int,
        has_more: bool,
    ) -> Iterator[tuple]:
        is_first = np.zeros(len(tokens), bool)
        is_first[np.unique(tokens, return_index=True)[1]] = True
        cut_points = {
            endpoint
            for endpoint, is_cut in ((0, slice_start > 0), (len(tokens), has_more))
            if is_cut
        }
        base_budget = self.most_novel(0)
        for max_budget in {base_budget, int(budgets.max())}:
            capped_budgets = np.minimum(budgets, max_budget)
            for *span, positions in self._anchored(
                is_first, capped_budgets, doc_freqs, unmatched, cut_points
            ):
                yield *span, distinct(tokens[positions]), doc_freqs[
                    positions
                ].sum(), max_budget > base_budget

    def _promising(
        self,
        tokens: np.ndarray,
        budgets: np.ndarray,
        unmatched: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the slices that could match another word under their largest mismatch budget."""
        rows = offsets_to_group_ids(offsets)
        novel = np.flatnonzero(budgets < 0)
        is_first = np.zeros(len(tokens), bool)
        token_keys = tokens[novel] + rows[novel]
        is_first[novel[np.unique(token_keys, return_index=True)[1]]] = True
        starts = concat_ranges(offsets[:-1], np.diff(offsets) - self.width + 1)
        max_budgets = np.maximum.reduceat(budgets, offsets[:-1])
        starts = starts[
            self._per_stretch(is_first)[starts] <= max_budgets[rows[starts]]
        ]
        seen = np.flatnonzero(budgets >= 0)
        first, end = (
            seen.searchsorted(endpoints)
            for endpoints in merge_intervals(starts, starts + self.width)
        )
        first, last = seen[first[first < end]], seen[end[first < end] - 1]
        rows = rows[first]
        prefix_sums = sizes_to_offsets(unmatched)
        starts, stops = (
            first + rows * self.shingle_words,
            last + (rows + 1) * self.shingle_words,
        )
        return distinct(rows[prefix_sums[starts] < prefix_sums[stops]])

    def still_open(
        self,
        slices: pa.Array,
        budgets: pa.Array,
        doc_freqs: pa.Array,
        slice_starts: pa.Array,
        has_more: pa.Array,
        passages: pa.Array,
    ) -> pa.Array:
        """Return each slice's unresolved sequence ranges, where a source might add to its passages.

        In the best case, a source shares every token that occurs in an earlier document. Each range
        includes its ``anchors`` and their total document frequency (``crowd``). A source with
        repeated tokens may be missing more of a sequence, so such sources get separate ranges,
        flagged ``needs_repeats``.
        """
        (tokens, offsets), slice_starts = (
            unpack_binary(slices, np.int64),
            slice_starts.to_numpy(),
        )
        budgets, doc_freqs = (
            unpack_binary(budgets, np.int32)[0],
            unpack_binary(doc_freqs, np.int64)[0],
        )
        word_offsets = sizes_to_offsets(np.diff(offsets) + self.shingle_words)
        unmatched = ~_span_mask(passages, slice_starts, word_offsets, 0)
        unresolved = [[] for _ in range(len(slices))]
        for row in self._promising(tokens, budgets, unmatched, offsets):
            slice_columns = (
                column[offsets[row] : offsets[row + 1]]
                for column in (tokens, budgets, doc_freqs)
            )
            slice_context = (
                unmatched[word_offsets[row] : word_offsets[row + 1]],
                slice_starts[row],
                has_more[row].as_py(),
            )
            unresolved[row].extend(self._open_in(*slice_columns, *slice_context))
        return pa.array(unresolved, pa.list_(_UNRESOLVED_ARROW_TYPE))

    def offered(
        self,
        slices: pa.Array,
        repetitive: pa.Array,
        slice_starts: pa.Array,
        spans: pa.Array,
    ) -> pa.Array:
        """Return the ``tokens`` of each slice's sequences in ``spans`` and their ``repetitive`` subset."""
        tokens, offsets = unpack_binary(slices, np.int64)
        in_span = _span_mask(spans, slice_starts.to_numpy(), offsets, self.width - 1)
        masks = in_span, in_span & unpack_binary(repetitive, bool)[0]
        tokens, repetitive = [
            to_list_array(tokens[mask], sizes_to_offsets(mask)[offsets])
            for mask in masks
        ]
        return to_struct_array(tokens=tokens, repetitive=repetitive)

    def sorted_tokens(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted tokens, the sort order, and a bound on sequence repeats at each position."""
        order = np.argsort(tokens, kind="stable")
        rows = offsets_to_group_ids(offsets)
        tokens, positions, is_repeat = (
            tokens[order],
            np.arange(len(tokens)),
            np.zeros(len(tokens), bool),
        )
        is_near = ~changes(rows[order]) & (np.diff(order, prepend=0) < self.width)
        is_repeat[order] = is_near & ~changes(tokens)
        prefix_sums = sizes_to_offsets(is_repeat)
        repeats = prefix_sums[np.minimum(positions + self.width, offsets[rows + 1])]
        return (
            tokens,
            order,
            repeats
            - prefix_sums[np.maximum(positions - self.width + 1, offsets[rows])],
        )

    def kinds(self, slices: pa.Array, doc_freqs: pa.Array) -> pa.Array:
        """Return each slice's potential source sequences with a hash of their equivalence class.

        A token that occurs once and in no other document affects the hash only through its position
        and whether it is selected as a min-hash.
        """
        tokens, offsets = unpack_binary(slices, np.uint64)
        sizes = np.diff(offsets)
        rows = offsets_to_group_ids(offsets)
        token_keys = tokens + rows.astype(np.uint64)
        _, first_indices, counts = np.unique(
            token_keys, return_index=True, return_counts=True
        )
        is_unique = np.zeros(len(tokens), bool)
        is_unique[first_indices[counts == 1]] = True
        is_unique &= unpack_binary(doc_freqs, np.int64)[0] == 1

        starts = concat_ranges(offsets[:-1], sizes - self.width + 1)
        starts = starts[
            self._per_stretch(is_unique)[starts] <= self.most_novel(self.width)
        ]
        class_hashes = hash_ngrams(np.where(is_unique, 0, tokens), starts, self.width)
        for is_minimum in CartesianTrees(
            tokens, offsets, self.width, self.trees
        ).minimum_among(is_unique, starts):
            class_hashes = class_hashes * GOLDEN_GAMMA + is_minimum
        positions = (starts - offsets[rows[starts]]).astype(np.int32)
        return to_list_array(
            to_struct_array(place=positions, kind=class_hashes),
            starts.searchsorted(offsets),
        )


def _collect_spans(spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """Collect the ranges for each ``key`` into a ``spans`` array."""
    return spans.groupBy(key).agg(collect_list(struct("start", "stop")).alias("spans"))


def _find_covered_spans(windows: DataFrame, depth: int) -> DataFrame:
    """Return each document's ``spans`` of sequences covered by at least ``depth`` windows."""
    spans = text_udf(partial(held, depth=depth), SPANS_SCHEMA)("records").alias("spans")
    return windows.select("doc_id", spans).filter(size("spans") > 0)


def _verified(
    candidates: DataFrame, tokens: DataFrame, search: _PassageSearch
) -> DataFrame:
    """Return verified passages in and around the candidate ranges, comparing only those slices."""

    def slice_tokens(start: Column, num_bytes: Column) -> Column:
        return substring("tokens", start * _HALF_HASH_BYTES + 1, num_bytes)

    start = greatest(col("start") - search.width, -col("shift"), lit(0))
    num_bytes = (col("stop") + 2 * search.width - start) * _HALF_HASH_BYTES
    sources = tokens.select(col("doc_id").alias("source_id"), "tokens")
    source_slices = skew_join(candidates, sources, ["source_id"]).select(
        "doc_id",
        "source_id",
        start.alias("first"),
        slice_tokens(start + col("shift"), num_bytes).alias("other"),
    )
    target_slice = slice_tokens(col("first"), length("other"))
    pairs = (
        skew_join(source_slices, tokens, ["doc_id"])
        .withColumn("own", target_slice)
        .drop("tokens")
    )
    matches = pairs.select(
        "*", inline(text_udf(search.verify, SPANS_SCHEMA)("own", "other"))
    )
    endpoints = ((col("first") + col(name)).alias(name) for name in ("start", "stop"))
    return matches.select("key", *endpoints, "source_id")


def _with_passages(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """Add the word ``spans`` covered by each document's ``passages``, or null if it has none."""
    spans = _collect_spans(passages.select("key.doc_id", "start", "stop"))
    return windows.join(broadcast_if_small(spans), "doc_id", "left")


def _find_exact_repeats(
    lookup_spans: DataFrame,
    tokens: DataFrame,
    vote_counter: VoteCounter,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find passages made of ``wanted`` sequences that occur in an earlier document's ``spans``."""
    rows = tokens.join(broadcast_if_small(lookup_spans), "doc_id")
    rows = rows.select("tokens", "key", "spans", "wanted")
    batch_bytes = _SEQUENCES_PER_BATCH * _HALF_HASH_BYTES
    sequences = RepeatedOccurrences(
        rows, vote_counter.stretches, SEQUENCE_FIELDS, scratch, batch_bytes
    )
    fields = "text: long, source_id: long, start: int, stop: int"
    repeats = text_udf(vote_counter.exact_repeats, f"array<struct<{fields}>>")(
        "records"
    )
    matches = sequences.by_document().select("doc_id", inline(repeats))
    key = struct(col("text").alias("hash"), "doc_id").alias("key")
    matches = scratch.keep(matches.select(key, "start", "stop", "source_id"))
    sequences.release()
    return matches


def _extract_token_slices(
    texts: DataFrame, spans: DataFrame, search: _PassageSearch
) -> DataFrame:
    """Extract each span's ``tokens``, their start position (``first``) and whether ``more`` follow."""
    slice_udf = text_udf(
        search.slices, "array<struct<first: int, tokens: binary, more: boolean>>"
    )
    selected_texts = skew_join(texts, broadcast_if_small(spans), ["doc_id"])
    slices = selected_texts.select("doc_id", "key", inline(slice_udf("text", "spans")))
    slices = slices.filter(length("tokens") >= search.width * _HASH_BYTES)
    return slices.withColumn("slice", xxhash64("key", "first"))


def _with_token_stats(
    slices: DataFrame, num_tokens: int, search: _PassageSearch
) -> DataFrame:
    """Add each token's document frequency (``holders``) and mismatch budget (``leeway``).

    The budget is -1 if no earlier document contains the token. Otherwise it is the number of tokens
    that a similar sequence containing it can be missing, given that sequence's repeats. A token is
    ``repetitive`` where the slice's own repeats increase the budget.

    Each batch of documents (``lot``) queries the shards once per distinct token to avoid hot keys.
    """
    num_batches = max(math.ceil(num_tokens / _TOKENS_PER_BATCH), 1)
    budget_by_repeats = np.array(
        [search.most_novel(n) for n in range(search.width + 1)], np.int32
    )

    def compute_partial_stats(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("doc_id")
        hashes, offsets = unpack_binary(batch["tokens"], np.uint64)
        hashes, order, repeats = search.sorted_tokens(hashes, offsets)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[order]
        is_group_start = changes(hashes)
        doc_counts = (is_group_start | changes(doc_ids)).astype(np.int64)
        stats = {
            "hash": hashes[is_group_start],
            **_aggregate_token_stats(
                is_group_start, doc_ids, doc_counts, repeats[order]
            ),
        }
        shard_ids, shard_offsets = assign_shards(stats["hash"], num_batches)
        stats = {
            name: pack_binary(values, shard_offsets) for name, values in stats.items()
        }
        return pa.table(
            {
                "shard": shard_ids,
                **stats,
                "lot": pa.repeat(batch["lot"][0], len(shard_ids)),
            }
        )

    def merge_partial_stats(partials: pa.Table) -> pa.Table:
        hashes, offsets = unpack_binary(partials["hash"], np.uint64)
        order = np.argsort(hashes)
        is_group_start = changes(hashes[order])
        group_ids = _token_group_ids(is_group_start, order)
        stats = _aggregate_token_stats(
            is_group_start,
            *(
                unpack_binary(partials[name], np.int64)[0][order]
                for name in _TOKEN_STAT_REDUCERS
            ),
        )
        packed_stats = {
            name: pack_binary(values[group_ids], offsets)
            for name, values in stats.items()
        }
        return pa.table(
            {"asker": partials["lot"], "shard": partials["shard"], **packed_stats}
        )

    def attach_stats(batch: pa.Table, shard_stats: pa.Table) -> pa.Table:
        hashes, offsets = unpack_binary(batch["tokens"], np.uint64)
        hashes, order, local_repeats = search.sorted_tokens(hashes, offsets)
        group_ids, shard_stats = _token_group_ids(
            changes(hashes), order
        ), shard_stats.sort_by("shard")
        stats = (
            unpack_binary(shard_stats[name], np.int64)[0]
            for name in _TOKEN_STAT_REDUCERS
        )
        first_doc_ids, doc_freqs, repeats = (values[group_ids] for values in stats)
        seen = first_doc_ids < np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        new_columns = {
            "holders": doc_freqs,
            "leeway": np.where(seen, budget_by_repeats.take(repeats, mode="clip"), -1),
            "repetitive": budget_by_repeats.take(local_repeats, mode="clip")
            > budget_by_repeats[0],
        }
        for name, values in new_columns.items():
            batch = batch.append_column(name, pack_binary(values, offsets))
        return batch

    slices = slices.withColumn("lot", pmod(xxhash64("doc_id"), lit(num_batches)))
    stat_fields = ", ".join(f"{name} binary" for name in _TOKEN_STAT_REDUCERS)
    partial_stats = slices.select("lot", "doc_id", "tokens").groupBy("lot")
    partial_stats = partial_stats.applyInArrow(
        compute_partial_stats, f"shard long, hash binary, {stat_fields}, lot long"
    )
    merged_stats = partial_stats.groupBy("shard").applyInArrow(
        merge_partial_stats, f"asker long, shard long, {stat_fields}"
    )
    added_fields = "holders binary, leeway binary, repetitive binary"
    cogrouped = slices.groupBy("lot").cogroup(merged_stats.groupBy("asker"))
    return cogrouped.applyInArrow(
        attach_stats, f"{slices.schema.toDDL()}, {added_fields}"
    )


def _semi_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows of ``left`` whose ``join_keys`` occur in ``right``."""
    return skew_join(
        left,
        broadcast_if_small(right.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )


def _find_unresolved_ranges(
    slice_stats: DataFrame, passages: DataFrame, search: _PassageSearch
) -> DataFrame:
    """Find sequence ranges where a source with one of their ``anchors`` might add to ``passages``."""
    slices = slice_stats.join(
        broadcast_if_small(_collect_spans(passages, "key")), "key", "left"
    )
    fields = "start: int, stop: int, anchors: array<long>, crowd: long, needs_repeats: boolean"
    spans = text_udf(search.still_open, f"array<struct<{fields}>>")
    spans = inline(spans("tokens", "leeway", "holders", "first", "more", "spans"))
    endpoints = {name: col("first") + col(name) for name in ("start", "stop")}
    return (
        slices.select("slice", "key.doc_id", "first", spans)
        .withColumns(endpoints)
        .drop("first")
    )


def _find_representatives(slice_stats: DataFrame, search: _PassageSearch) -> DataFrame:
    """Return each document's ``spans`` of sequences that are earliest in their equivalence class."""

    def merge_into_spans(starts: pa.Array) -> pa.Array:
        positions = starts.flatten().to_numpy()
        rows = offsets_to_group_ids(
            sizes_to_offsets(pc.list_value_length(starts).to_numpy())
        )
        intervals = covered(points(rows, positions, positions + 1), 1)
        return to_spans(intervals, intervals[0] >> 32, len(starts))

    classes = text_udf(search.kinds, "array<struct<place: int, kind: long>>")(
        "tokens", "holders"
    )
    start = (col("first") + col("place")).alias("start")
    return (
        slice_stats.select("doc_id", "first", inline(classes))
        .groupBy("kind")
        .agg(F.min(struct("doc_id", start)).alias("origin"))
        .select("origin.*")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"))
        .select(
            "doc_id", text_udf(merge_into_spans, SPANS_SCHEMA)("starts").alias("spans")
        )
    )


def _build_postings(
    anchors: DataFrame,
    slice_stats: DataFrame,
    search: _PassageSearch,
    scratch: ScratchSpace,
    limit: int | None,
) -> DataFrame:
    """Build an inverted index from each anchor to the documents (``source_id``) containing it.

    With a ``limit``, keep that many of the earliest postings per anchor. Otherwise, index one
    representative of every equivalence class.
    """
    span_tokens_udf = text_udf(
        search.offered, "tokens array<long>, repetitive array<long>"
    )
    anchor_keys = broadcast_if_small(
        scratch.keep(anchors.select(*_ANCHOR_COLUMNS).distinct())
    )

    def find_anchors(slices: DataFrame, spans: Column) -> DataFrame:
        token_lists = span_tokens_udf("tokens", "repetitive", "first", spans).alias(
            "both"
        )
        token_rows = slices.select("slice", "doc_id", token_lists).withColumn(
            "plain", size("both.tokens")
        )
        tokens = posexplode(concat("both.tokens", "both.repetitive")).alias(
            "place", "token"
        )
        token_rows = token_rows.select("slice", "doc_id", "plain", tokens)
        token_rows = token_rows.withColumn(
            "needs_repeats", col("place") >= col("plain")
        )
        return skew_join(token_rows, anchor_keys, _ANCHOR_COLUMNS, "left_semi")

    full_span = struct("first", col("first") + length("tokens") / _HASH_BYTES)
    postings = find_anchors(slice_stats, array(full_span).cast(SPANS_SCHEMA))
    if limit:
        postings = top_n_per_group(postings, _ANCHOR_COLUMNS, ["doc_id"], limit)
    else:
        slices = _semi_join(
            slice_stats, scratch.keep(postings.select("slice").distinct()), "slice"
        )
        spans = broadcast_if_small(scratch.keep(_find_representatives(slices, search)))
        postings = find_anchors(slices.join(spans, "doc_id"), col("spans"))
    return scratch.keep(
        postings.select(*_ANCHOR_COLUMNS, col("doc_id").alias("source_id")).distinct()
    )


def _build_candidate_pairs(anchors: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with every earlier ``source_id`` in the ``postings`` of its ``anchors``.

    The join is salted to spread frequent anchors across tasks.
    """
    salt_counts = postings.groupBy(*_ANCHOR_COLUMNS).agg(
        ceil(count("*") / _POSTINGS_PER_SALT).alias("bands")
    )
    targets, sources = (
        skew_join(df, salt_counts, _ANCHOR_COLUMNS) for df in (anchors, postings)
    )
    targets = targets.withColumn("band", explode(sequence(lit(0), col("bands") - 1)))
    sources = sources.withColumn("band", pmod(xxhash64("source_id"), "bands"))
    pairs = skew_join(targets, sources.hint("merge"), [*_ANCHOR_COLUMNS, "band"])
    return pairs.filter("source_id < doc_id").select("doc_id", "source_id").distinct()


def _find_matching_ranges(
    pairs: DataFrame,
    window_parts: DataFrame,
    source_windows: DataFrame,
    vote_counter: VoteCounter,
) -> DataFrame:
    """Find the ranges where a document's ``window_parts`` match one of its candidate sources.

    The documents paired with a source are split into salt buckets, and each bucket is joined to the
    source's windows once.
    """
    salt_counts = pairs.groupBy("source_id").agg(
        ceil(count("*") / _POSTINGS_PER_SALT).alias("bands")
    )
    targets = (
        skew_join(
            skew_join(pairs, salt_counts, ["source_id"]), window_parts, ["doc_id"]
        )
        .groupBy("source_id", pmod(xxhash64("doc_id"), "bands").alias("band"))
        .agg(listagg("parts").alias("parts"))
    )
    sources = _semi_join(
        source_windows.withColumnRenamed("doc_id", "source_id"), pairs, "source_id"
    )
    match_udf = text_udf(
        vote_counter.agreed,
        "array<struct<doc_id: long, shift: int, start: int, stop: int>>",
    )
    joined = skew_join(targets, sources, ["source_id"])
    return joined.select("source_id", inline(match_udf("parts", "records")))


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    hashes: int = 6,
    min_votes: int = 3,
) -> DataFrame:
    """Find passages that duplicate text in an earlier document.

    Returns ``key, start, stop, source_id``, with zero-based word positions.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Earlier means a smaller
    id. A passage consists of sequences of ``min_words`` words whose shingles have a Jaccard
    similarity of at least ``min_similarity`` with a sequence in the source. It is trimmed to the
    shared words and is at least ``min_words`` long after trimming. Passages may overlap.

    Every exact duplicate is found. A near duplicate is found if, for any of its sequences,
    ``min_votes`` of the ``hashes`` min-hashes point to the same source, regardless of word
    alignment or which other documents contain them. With the defaults, this holds for 98% of
    sequence pairs at the similarity threshold. Text that occurs in several earlier documents is
    reported with at least one of them.
    """
    width = min_words - shingle_words + 1
    if not (
        shingle_words >= 1
        and width >= 2
        and 0 < min_similarity <= 1 <= min_votes <= hashes
    ):
        raise ValueError(
            "Need min_words > shingle_words, a similarity and min_votes <= hashes."
        )
    similarity = Fraction(min_similarity).limit_denominator(10_000)
    search = _PassageSearch(shingle_words, width, similarity, hashes)
    vote_counter = VoteCounter(width, min_words, hashes, min_votes)
    texts = documents.select("doc_id", "text", document_key()).dropna()
    id_type, key_type = (
        texts.schema[name].dataType.simpleString() for name in ("doc_id", "key")
    )
    texts = texts.withColumn("doc_id", col("doc_id").cast("long"))
    texts = texts.withColumn("key", struct("key.hash", "doc_id"))
    with ScratchSpace(documents.sparkSession) as scratch:
        windows = RepeatedOccurrences(
            texts.select("text", "doc_id"), search.windows, WINDOW_FIELDS, scratch
        )
        shared_windows = scratch.keep(windows.by_document())
        fields = "source_id: long, shift: int, start: int, stop: int"
        candidates = text_udf(vote_counter.candidates, f"array<struct<{fields}>>")(
            "records"
        )
        candidates = scratch.keep(shared_windows.select("doc_id", inline(candidates)))

        def tokenize_documents(doc_ids: DataFrame) -> DataFrame:
            distinct_ids = broadcast_if_small(
                scratch.keep(doc_ids.toDF("doc_id").distinct())
            )
            selected_texts = skew_join(texts, distinct_ids, ["doc_id"], "left_semi")
            tokens = text_udf(search.tokens, "binary")("text").alias("tokens")
            return scratch.keep(
                selected_texts.dropDuplicates(["key"]).select("doc_id", "key", tokens)
            )

        tokens = tokenize_documents(
            candidates.select(explode(array("doc_id", "source_id")))
        )
        near_matches = scratch.keep(_verified(candidates, tokens, search))
        unmatched_col = text_udf(
            vote_counter.left_over, f"wanted {SPANS_SCHEMA}, rarest binary"
        )("records", "spans")
        unmatched = with_fields(
            _with_passages(shared_windows, near_matches), unmatched_col
        ).filter(size("wanted") > 0)
        unmatched = scratch.keep(unmatched.select("doc_id", "wanted", "rarest"))
        lookup_spans = _find_covered_spans(
            windows.by_document(unmatched.select("rarest")), 1
        )
        lookup_spans = scratch.keep(
            lookup_spans.join(unmatched.drop("rarest"), "doc_id", "left")
        )
        extra_tokens = tokenize_documents(
            lookup_spans.select("doc_id").subtract(tokens.select("doc_id"))
        )
        matches = near_matches.union(
            _find_exact_repeats(
                lookup_spans, tokens.union(extra_tokens), vote_counter, scratch
            )
        )
        scratch.release(candidates, tokens, extra_tokens, unmatched, lookup_spans)

        unresolved_signatures = text_udf(vote_counter.unsettled, "binary")(
            "records", "spans"
        ).alias("signatures")
        source_windows = scratch.keep(
            windows.by_document(
                _with_passages(shared_windows, matches).select(unresolved_signatures)
            )
        )
        windows.release()
        slices = _extract_token_slices(
            texts, scratch.keep(_find_covered_spans(source_windows, min_votes)), search
        )
        slices, total_bytes = scratch.keep_measuring(slices, F.sum(length("tokens")))
        slice_stats = scratch.keep(
            _with_token_stats(slices, (total_bytes or 0) // _HASH_BYTES, search)
        )
        scratch.release(slices)

        def match_by_anchors(spans: DataFrame, limit: int | None) -> DataFrame:
            anchors = spans.select(
                "doc_id", "needs_repeats", explode("anchors").alias("token")
            )
            pairs = scratch.keep(
                _build_candidate_pairs(
                    anchors,
                    _build_postings(anchors, slice_stats, search, scratch, limit),
                )
            )
            parts = text_udf(matches_in, "binary")("records", "spans").alias("parts")
            window_parts = shared_windows.join(
                broadcast_if_small(_collect_spans(spans)), "doc_id"
            ).select("doc_id", parts)
            matching_ranges = scratch.keep(
                _find_matching_ranges(pairs, window_parts, source_windows, vote_counter)
            )
            pair_tokens = tokenize_documents(
                matching_ranges.select(explode(array("doc_id", "source_id")))
            )
            return scratch.keep(_verified(matching_ranges, pair_tokens, search))

        # A few postings resolve most of a near-duplicate cluster, so only the rest needs a full pass.
        avg_postings_expr = try_divide(F.sum("crowd"), F.sum(size("anchors")))
        spans, avg_postings = scratch.keep_measuring(
            _find_unresolved_ranges(slice_stats, matches, search), avg_postings_expr
        )
        if (avg_postings or 0) > 2 * _INITIAL_POSTINGS_LIMIT:
            matches = matches.union(match_by_anchors(spans, _INITIAL_POSTINGS_LIMIT))
            spans = scratch.keep(
                _find_unresolved_ranges(
                    _semi_join(slice_stats, spans, "slice"), matches, search
                )
            )
        if not spans.isEmpty():
            matches = matches.union(match_by_anchors(spans, None))
        earliest_source = F.min("source_id").cast(id_type).alias("source_id")
        matches = matches.withColumn("key", col("key").cast(key_type))
        return materialize(matches.groupBy("key", "start", "stop").agg(earliest_source))


def _cut(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove each passage and its trailing whitespace, preserving all other bytes."""
    words = Words(texts)
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    for row, spans in enumerate(passages.to_pylist()):
        if spans:
            endpoints = (
                np.array([span[field] for span in spans]) for field in ("start", "stop")
            )
            starts, stops = merge_intervals(*endpoints)
            removed_counts[row] = (stops - starts).sum()
            offsets = words.starts[words.bounds[row] : words.bounds[row + 1]]
            offsets = np.append(offsets - words.text_starts[row], len(text_bytes[row]))
            gaps = zip([0, *offsets[stops]], [*offsets[starts], None])
            text_bytes[row] = b"".join(
                [text_bytes[row][begin:end] for begin, end in gaps]
            )
    kept_text = pa.array(text_bytes, pa.binary()).view(pa.string())
    return to_struct_array(
        n_words=words.counts,
        n_removed=removed_counts,
        passages=passages,
        kept_text=kept_text,
    )


def drop_repeated_passages(documents: DataFrame, **options) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages``.

    Adds ``n_words``, ``n_removed``, ``passages`` and the deduplicated text as ``kept_text``.

    The document with the smallest id keeps a passage, and repeats within one document are retained.
    Null or empty text has no words and is left unchanged, and text of any length is supported. Rows
    with the same id are not deduplicated against each other, and duplicate rows get the same
    result. Rows with a null id cannot be ordered and are left unchanged. Empty input returns no
    rows.
    """
    passage = struct("start", "stop", "source_id")
    matches = find_repeated_passages(documents, **options).groupBy("key")
    matches = matches.agg(sort_array(collect_list(passage)).alias("passages"))
    passages_type = matches.schema["passages"].dataType.simpleString()
    cut_udf = text_udf(
        _cut,
        f"n_words long, n_removed long, passages {passages_type}, kept_text string",
    )
    results = cut_udf("row.text", coalesce("passages", array()))
    return with_fields(
        key_documents(documents).join(matches.hint("merge"), "key", "left"),
        results,
        "row",
    )
