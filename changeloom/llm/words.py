"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from changeloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    concat_ranges,
    hash_ngrams,
    mix64,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words:
    """The words of ``texts``, indexed across the whole batch, with ASCII letters lowercased.

    ``raw`` holds the newline-separated bytes of the texts, and text ``i`` starts at
    ``text_starts[i]``. Its word indices run from ``bounds[i]`` to ``bounds[i + 1]``, and
    word ``j`` covers the bytes from ``starts[j]`` to ``stops[j]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.raw = b"\n".join([b"", *encoded, b" " * 8])
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in encoded])
        self._lowered = self.raw.lower()
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(self.raw.translate(word_byte_table), bool)
        self._edges = 1 + np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts, self.stops = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def spelled(self, word_idx: np.ndarray) -> pa.Array:
        """Return the lowercased bytes of the given words."""
        offsets = np.append(self._edges, len(self._lowered))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._lowered)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * word_idx)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte blocks."""
        blocks = np.ndarray(len(self._lowered) - 7, "<u8", self._lowered, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                (blocks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_GAMMA
            )

        lengths = self.stops - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_word_idx), extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``length``-word shingles and the per-text offsets into them.

        A shorter text has one shingle of all its words, and a text without words has none.
        """
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], length - 1), 0)
        starts = self.bounds[:-1] + (length - 1) * np.arange(len(self.counts))
        sizes = np.maximum(self.counts - length + 1, self.counts > 0)
        return hash_ngrams(
            padded, concat_ranges(starts, sizes), length
        ), sizes_to_offsets(sizes)
