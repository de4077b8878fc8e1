"""Incremental token counting that avoids re-encoding whole documents after edits.

A byte-level BPE tokenizer first splits text into pre-tokens, and no token crosses their boundaries.
Each document is split at such boundaries into segments of a few dozen pre-tokens, which form the
leaves of a segment tree of character and token counts. An edit locates the affected leaves by
character offset, re-encodes only those, and updates their ancestors. The tree is returned as a
column, to be stored with the text.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, struct, transform

from changeloom.llm.rows import text_udf, with_fields
from changeloom.plans.joins import skew_join

# Pre-tokenizer pattern for the GPT-2 family of vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

# Whitespace after non-whitespace always ends a pre-token, regardless of the surrounding text.
_SEGMENT_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")
_SEGMENT_CHARS = 200
# The encoder's own regex engine overflows its stack on much longer runs of whitespace.
_LONG_SEGMENT_CHARS = 100_000
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_COUNTS_SCHEMA = f"text string, n_tokens long, n_tokens_before long, n_recoded long, token_tree {_TREE_SCHEMA}"
_COUNTS_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        **dict.fromkeys(["n_tokens", "n_tokens_before", "n_recoded"], pa.int64()),
        "token_tree": pa.struct(
            dict.fromkeys(["chars", "tokens"], pa.list_(pa.int32()))
        ),
    }
)


@dataclass
class Tokenizer:
    """A byte-level BPE tokenizer that treats special-token strings as ordinary text."""

    rank_file: bytes = field(repr=False)

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> Tokenizer:
        """Read a rank file from ``folder`` (default: ``TOKENIZER_DIR``). Tasks receive a copy."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        entries = (line.split() for line in self.rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @functools.cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(PRE_TOKEN_PATTERN)

    @functools.cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        if len(text) < _LONG_SEGMENT_CHARS:
            return len(self._splitting.encode_ordinary(text))
        pre_tokens = regex.findall(PRE_TOKEN_PATTERN, text)
        return sum(
            len(self._merging.encode_ordinary(pre_token)) for pre_token in pre_tokens
        )

    def segments(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield character and token counts per segment. A short tail joins the previous segment."""
        start = 0
        search_end = len(text) - _SEGMENT_CHARS // 2
        while boundary := _SEGMENT_BOUNDARY.search(
            text, start + _SEGMENT_CHARS, search_end
        ):
            yield boundary.start() - start, self.count(text[start : boundary.start()])
            start = boundary.start()
        yield len(text) - start, self.count(text[start:])


@dataclass
class SegmentTree:
    """A tree of segment count sums. Node 1 is the root, and node i has children 2i and 2i + 1."""

    chars: list[int] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)

    def plant(self, leaves: list[tuple[int, int]]) -> None:
        """Rebuild the tree from ``(character count, token count)`` leaves."""
        capacity = 1 << (len(leaves) - 1).bit_length()
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            sums[:] = [0] * capacity + list(values) + [0] * (capacity - len(leaves))
            for node in range(capacity - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    def spans(self, text: str) -> bool:
        """Return whether the tree is built and its character count equals ``len(text)``."""
        return bool(self.chars and self.tokens) and self.chars[1:2] == [len(text)]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and its start offset."""
        position = min(max(position, 0), self.chars[1] - 1)
        node = 1
        offset = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def _replace(self, first: int, stop: int, leaves: list[tuple[int, int]]) -> None:
        if len(leaves) > stop - first:
            nodes = list(zip(self.chars, self.tokens))
            updated_leaves = nodes[len(nodes) // 2 : first] + leaves + nodes[stop:]
            self.plant([leaf for leaf in updated_leaves if leaf[0]])
            return
        for node, leaf in enumerate(
            leaves + [(0, 0)] * (stop - first - len(leaves)), first
        ):
            self.chars[node], self.tokens[node] = leaf
            while node := node // 2:
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def edit(
        self, text: str, start: int, stop: int, new: str, tokenizer: Tokenizer
    ) -> int:
        """Update the tree to reflect replacing ``text[start:stop]`` with ``new``.

        Returns the number of characters re-encoded. A segment boundary depends on the character on
        either side, so the affected region includes one character beyond each end of the edit.
        """
        (first, first_offset), (last, last_offset) = self._leaf_at(
            start - 1
        ), self._leaf_at(stop)
        region = (
            text[first_offset:start] + new + text[stop : last_offset + self.chars[last]]
        )
        self._replace(first, last + 1, list(tokenizer.segments(region)))
        return len(region)


def _count_batch_tokens(
    texts: pa.Array, trees: pa.Array, edits: pa.Array, tokenizer: Tokenizer
) -> pa.Array:
    def count_row(
        text_bytes: bytes | None, stored_tree: dict | None, row_edits: list[dict] | None
    ) -> tuple:
        text = (text_bytes or b"").decode(errors="replace")
        tree = SegmentTree(**stored_tree or {})
        if not tree.spans(text):
            tree = SegmentTree()
            tree.plant(list(tokenizer.segments(text)))
        n_tokens_before, n_recoded = tree.tokens[1], 0
        for edit in row_edits or []:
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                replacement = edit["replacement"] or ""
                stop = min(start + max(edit["length"] or 0, 0), len(text))
                n_recoded += tree.edit(text, start, stop, replacement, tokenizer)
                text = text[:start] + replacement + text[stop:]
        edited_text = None if text_bytes is None and not text else text
        return edited_text, tree.tokens[1], n_tokens_before, n_recoded, vars(tree)

    columns = (
        column.to_pylist() for column in (texts.cast(pa.large_binary()), trees, edits)
    )
    return pa.array(list(map(count_row, *columns)), _COUNTS_ARROW_TYPE)


def _token_counts_column(
    text: str, tree: Column, edits: Column, tokenizer: Tokenizer
) -> Column:
    count_udf = text_udf(
        functools.partial(_count_batch_tokens, tokenizer=tokenizer), _COUNTS_SCHEMA
    )
    return count_udf(text, tree.cast(_TREE_SCHEMA), edits.cast(EDITS_SCHEMA))


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    edits: Column | None = None,
    tree: Column | None = None,
) -> DataFrame:
    """Apply ``edits`` to ``text``, and add ``n_tokens, n_tokens_before, n_recoded, token_tree``.

    ``tree`` is the ``token_tree`` from an earlier call with the same text and tokenizer. If it is
    null or its character count does not match the text, the text is encoded once to build it.
    ``edits`` has the type ``EDITS_SCHEMA``: each edit replaces ``length`` characters at ``start``,
    a zero-based offset into the text after all preceding edits. ``n_recoded`` is the number of
    characters re-encoded because of the edits.

    Null or empty text has no tokens and is unchanged unless an edit inserts into it. Text can be
    of any length, and invalid UTF-8 bytes become U+FFFD. Edit ranges are clamped to the text. An
    edit with a null start is skipped, and a null length or replacement is treated as empty. Rows
    are counted independently, including duplicates, and empty input produces no rows.
    """
    tree, edits = (lit(None) if column is None else column for column in (tree, edits))
    return with_fields(documents, _token_counts_column("text", tree, edits, tokenizer))


def apply_edits(
    token_counts: DataFrame, edits: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Incrementally update a stored ``count_tokens`` result from a table of edits.

    ``edits`` has ``doc_id, sequence, start, length, replacement``. A document's edits are applied
    to each of its rows, ordered by these columns with nulls first. Duplicate edits are applied
    once, and edits with no matching document are ignored.
    """
    edit = struct("sequence", "start", "length", "replacement")
    sorted_edits = transform(
        sort_array(collect_set(edit)), lambda e: e.dropFields("sequence")
    )
    edits_by_doc = (
        edits.dropna(subset="doc_id").groupBy("doc_id").agg(sorted_edits.alias("edits"))
    )
    keyed_rows = token_counts.select("doc_id", struct("*").alias("row"))
    results = _token_counts_column(
        "row.text", col("row.token_tree"), col("edits"), tokenizer
    )
    return with_fields(
        skew_join(keyed_rows, edits_by_doc, ["doc_id"], "left"), results, "row"
    )
