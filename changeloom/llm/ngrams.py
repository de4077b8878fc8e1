"""Distributed lookups in sharded n-gram tables that are too large for one machine.

A corpus is stored as *chunks* of a few million tokens, and an n-gram is a 64-bit hash. Each chunk
looks up every distinct n-gram once in its shard, and the results are shuffled back to the chunk.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
)

from changeloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    distinct,
    find,
    flatten_list_array,
    to_list_array,
    mix64,
)
from changeloom.llm.rows import pieces
from changeloom.llm.shards import partition_by_shard
from changeloom.llm.words import Words
from changeloom.plans.lineage import ScratchSpace

# N-gram table values by column name, with one value for each position in a chunk.
Entries = dict[str, np.ndarray]

# Sentinel hashes that mark the start and end of each text.
BEGIN, END = np.uint64(1), np.uint64(2)
SHARD_TOKENS = 1 << 20
_CHUNK_BYTES = 10 << 20
_CHUNK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, words array<long>, tokens binary"
)


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each chunk's tokens and byte-shuffle the indices for better compression."""
    for batch in batches:
        for chunk_slice in pieces(batch["text"], _CHUNK_BYTES):
            texts, hashes, lengths = batch["text"][chunk_slice], [], []
            for words in (Words(texts[text_slice]) for text_slice in pieces(texts)):
                sentinels = np.tile([BEGIN, END], len(words.counts))
                hashes.append(
                    np.insert(
                        words.hashes(), np.repeat(words.bounds, 2)[1:-1], sentinels
                    )
                )
                lengths.append(words.counts + 2)
            encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
            byte_planes = (
                encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
            )
            arrays = (
                batch["doc_id"][chunk_slice],
                np.concatenate(lengths),
                encoded.dictionary.to_numpy(),
            )
            columns = [
                to_list_array(values, np.array([0, len(values)])) for values in arrays
            ]
            tokens = pa.array([pa.compress(byte_planes, "zstd", asbytes=True)])
            yield pa.record_batch(
                [*columns, tokens], ["doc_ids", "lengths", "words", "tokens"]
            )


class Chunk:
    """Whole documents as one array of token hashes, each delimited by ``BEGIN`` and ``END``."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["chunk"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.bounds = sizes_to_offsets(flatten_list_array(row["lengths"]))
        byte_planes = pa.decompress(
            row["tokens"][0].as_buffer(), 4 * self.bounds[-1], "zstd"
        )
        token_ids = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view(np.int32)
            .ravel()
        )
        self._words = flatten_list_array(row["words"]).view(np.uint64)
        self._numbers = token_ids
        self.predicted = np.ones(len(token_ids), bool)
        self.predicted[self.bounds[:-1]] = False

    def ngrams(self, order: int) -> np.ndarray:
        """Return the n-gram hash ending at each position. Texts are left-padded with ``BEGIN``."""
        ngrams = tokens = self._words[self._numbers]
        for _ in range(order - 1):
            ngrams = mix64(np.roll(ngrams, 1) * GOLDEN_GAMMA + tokens)
            ngrams[self.bounds[:-1]] = BEGIN
        return ngrams

    def indexed(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams and the index of the one ending at each position."""
        if order > 1:
            return np.unique(self.ngrams(order), return_inverse=True)
        words, inverse = np.unique(self._words, return_inverse=True)
        return words, inverse[self._numbers]


def lookup_ngram_values(
    ngrams: np.ndarray, keys: np.ndarray, columns: Sequence[np.ndarray]
):
    """Return the values of ``columns`` for each n-gram, or 0 if it is not in ``keys``."""
    indices = find(keys.view(np.uint64), ngrams.view(np.uint64))
    return [np.append(column, 0)[indices] for column in columns]


def _lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the stored values in request order, so the hashes need not be shuffled back."""
    column_names = [
        name for name in shard.column_names if name not in ("shard", "hash")
    ]
    columns = [flatten_list_array(shard[name]) for name in column_names]
    results = lookup_ngram_values(
        flatten_list_array(requests["hash"]), flatten_list_array(shard["hash"]), columns
    )
    offsets = sizes_to_offsets(pc.list_value_length(requests["hash"]).to_numpy())
    arrays = {
        name: to_list_array(values, offsets)
        for name, values in zip(column_names, results)
    }
    return pa.table({"chunk": requests["chunk"], "shard": requests["shard"], **arrays})


@dataclass(frozen=True)
class Corpus:
    """Documents stored as chunks. ``positions`` is the total token count, including sentinels."""

    chunks: DataFrame
    positions: int
    scratch: ScratchSpace

    @classmethod
    def encode(cls, documents: DataFrame, scratch: ScratchSpace) -> Corpus:
        texts = documents.select(col("doc_id").cast("long"), "text").toDF(
            "doc_id", "text"
        )
        chunks = texts.mapInArrow(_encode_chunks, _CHUNK_SCHEMA)
        chunks = chunks.withColumn("chunk", monotonically_increasing_id())
        chunk_length = aggregate("lengths", lit(0).cast("long"), lambda acc, x: acc + x)
        chunks, positions = scratch.keep_measuring(chunks, F.sum(chunk_length))
        return cls(chunks, positions or 0, scratch)

    def map(self, func: Callable[[Chunk], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each chunk and return the resulting rows."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from func(Chunk(batch.slice(row_index, 1))).to_batches()

        return self.chunks.mapInArrow(map_batches, schema)

    def _look_up(self, table: DataFrame, order: int, num_shards: int) -> DataFrame:
        """Look up each chunk's n-grams in ``table``.

        If the corpus is larger than the table was sized for, shards are replicated to keep the
        number of requests per replica bounded.
        """
        num_replicas = max(
            1, math.ceil(self.positions / (2 * SHARD_TOKENS * num_shards))
        )

        def build_requests(chunk: Chunk) -> pa.Table:
            rows = partition_by_shard(distinct(chunk.ngrams(order)), num_shards)
            replica = int(mix64(np.array([chunk.number], np.uint64))[0]) % num_replicas
            shard_ids = pc.add(rows["shard"], num_shards * replica)
            chunk_ids = np.full(len(rows), chunk.number)
            return pa.table(
                {"shard": shard_ids, "hash": rows["hash"], "chunk": chunk_ids}
            )

        if num_replicas > 1:
            last_shard_id = col("shard") + num_shards * (num_replicas - 1)
            table = table.withColumn(
                "shard", explode(sequence("shard", last_shard_id, lit(num_shards)))
            )
        requests = self.map(build_requests, "shard long, hash array<long>, chunk long")
        schema = f"chunk long, {table.drop('hash').schema.toDDL()}"
        cogrouped = requests.groupBy("shard").cogroup(table.groupBy("shard"))
        responses = self.scratch.keep(cogrouped.applyInArrow(_lookup_in_shard, schema))
        return responses.withColumn("order", lit(order))

    def map_with_entries(
        self,
        tables: Sequence[DataFrame],
        num_shards: int,
        func: Callable[[Chunk, list[Entries]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` the table entries for each n-gram order."""
        value_columns = [table.drop("shard", "hash").columns for table in tables]

        def process_chunk(row: pa.Table, responses: pa.Table) -> pa.Table:
            chunk, entries = Chunk(row), []
            for order, columns in enumerate(value_columns, 1):
                order_responses = responses.filter(
                    pc.equal(responses["order"], order)
                ).sort_by("shard")
                _, inverse = chunk.indexed(order)
                entries.append(
                    {
                        name: flatten_list_array(order_responses[name])[inverse]
                        for name in columns
                    }
                )
            return func(chunk, entries)

        responses = functools.reduce(
            functools.partial(DataFrame.unionByName, allowMissingColumns=True),
            [
                self._look_up(table, order, num_shards)
                for order, table in enumerate(tables, 1)
            ],
        )
        cogrouped = self.chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        return cogrouped.applyInArrow(process_chunk, schema)
