"""Find repeated signatures in a corpus when one Spark row per occurrence would be too expensive.

An occurrence is a NumPy record that begins with ``OCCURRENCE_FIELDS``. To avoid hot keys, each
document batch (the ``lot`` column) sends the shards only its earliest occurrence of each signature.
The shards return the origins of repeated signatures, which are then joined to the batch's
remaining occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, listagg, monotonically_increasing_id

from changeloom.llm.arrays import (
    changes,
    distinct,
    find,
    flatten_list_array,
    offsets_to_group_ids,
    pack_binary,
    unpack_binary,
)
from changeloom.llm.rows import pieces
from changeloom.llm.shards import partition_by_shard, assign_shards
from changeloom.plans.lineage import ScratchSpace

OCCURRENCE_FIELDS = [("signature", "<u8"), ("doc_id", "<i8"), ("place", "<i4")]
# A signature's earliest occurrence and total occurrence count.
ORIGIN_FIELDS = [("source_place", "<i4"), ("source_id", "<i8"), ("holders", "<i8")]
_SHARDS_PER_TASK = 4
_BATCH_BYTES = 8 << 20


def _argsort_by_signature(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices sorted by signature, document and position, and signature group offsets."""
    order = np.argsort(records["signature"])
    is_group_start = changes(records["signature"][order])
    tie_indices = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
    ties = records.take(order[tie_indices])
    order[tie_indices] = order[
        tie_indices[np.lexsort([ties[name] for name, _ in reversed(OCCURRENCE_FIELDS)])]
    ]
    return order, np.append(np.flatnonzero(is_group_start), len(order))


def _build_requests(
    records: np.ndarray, batch_id: pa.Scalar, num_shards: int
) -> pa.Table:
    """Pack each signature's first occurrence, count and duplicates into one row per shard."""
    order, offsets = _argsort_by_signature(records)
    first_records = records.take(order[offsets[:-1]])
    duplicates = records.take(np.delete(order, offsets[:-1]))
    shard_ids, shard_offsets = assign_shards(first_records["signature"], num_shards)
    columns = {
        "firsts": pack_binary(first_records, shard_offsets),
        "counts": pack_binary(np.diff(offsets).astype(np.int32), shard_offsets),
        "others": pack_binary(duplicates, offsets[shard_offsets] - shard_offsets),
    }
    return pa.table(
        {"lot": pa.repeat(batch_id, len(shard_ids)), "shard": shard_ids, **columns}
    )


def _build_responses(
    table: pa.Table, records: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Return each row's batch and shard IDs with its packed ``records``, dropping empty rows."""
    responses = table.select(["lot", "shard"]).append_column(
        "firsts", pack_binary(records, offsets)
    )
    return responses.filter(np.diff(offsets) > 0)


def _with_origins(records: np.ndarray, *origins: np.ndarray) -> np.ndarray:
    enriched = np.empty(len(records), records.dtype.descr + ORIGIN_FIELDS)
    enriched[list(records.dtype.names)] = records
    for (name, _), values in zip(ORIGIN_FIELDS, origins):
        enriched[name] = values
    return enriched


class RepeatedOccurrences:
    """Occurrences of repeated signatures, each enriched with ``ORIGIN_FIELDS``.

    ``extract`` takes the columns of a chunk of ``df`` and returns records with the given
    ``fields``. The record count must be proportional to the byte size of the first column.
    ``lot_bytes`` sets the batch size, measured in bytes of that column.
    """

    def __init__(
        self,
        df: DataFrame,
        extract: Callable[..., np.ndarray],
        fields: list[tuple[str, str]],
        scratch: ScratchSpace,
        lot_bytes: int = _BATCH_BYTES,
    ):
        num_shards = _SHARDS_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def generate_requests(
            arrow_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                arrow_batch[span]
                for arrow_batch in arrow_batches
                for span in pieces(arrow_batch[0], lot_bytes)
            ):
                chunks = (
                    extract(*batch[span].columns[:-1]) for span in pieces(batch[0])
                )
                yield from _build_requests(
                    np.concatenate([*chunks]), batch["lot"][0], num_shards
                ).to_batches()

        def resolve_origins(requests: pa.Table) -> pa.Table:
            first_records, row_offsets = unpack_binary(requests["firsts"], fields)
            order, group_offsets = _argsort_by_signature(first_records)
            group_ids = np.empty_like(order)
            group_ids[order] = offsets_to_group_ids(group_offsets)
            total_counts = np.bincount(
                group_ids, unpack_binary(requests["counts"], np.int32)[0]
            )[group_ids]
            repeated_indices = np.flatnonzero(total_counts > 1)
            sources = first_records.take(
                order[group_offsets[group_ids[repeated_indices]]]
            )
            origins = (
                sources["place"],
                sources["doc_id"],
                total_counts[repeated_indices],
            )
            enriched = _with_origins(first_records.take(repeated_indices), *origins)
            return _build_responses(
                requests, enriched, repeated_indices.searchsorted(row_offsets)
            )

        # Materialize the batches first, since a rerun task might choose different batch boundaries.
        schema = "lot long, shard long, firsts binary"
        batches_df = df.withColumn("lot", monotonically_increasing_id())
        batches_df = scratch.keep(
            batches_df.mapInArrow(
                generate_requests, f"{schema}, counts binary, others binary"
            )
        )
        responses_df = (
            batches_df.drop("others")
            .groupBy("shard")
            .applyInArrow(resolve_origins, schema)
        )
        self._answers = scratch.keep(responses_df)
        self._others = scratch.keep(
            batches_df.select("lot", "others").filter(length("others") > 0)
        )
        self._fields = fields
        self._shards = num_shards
        self._scratch = scratch
        scratch.release(batches_df)

    def _answers_for(self, signatures_df: DataFrame) -> DataFrame:
        fields = self._fields + ORIGIN_FIELDS
        num_shards = self._shards

        def shard_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from partition_by_shard(
                    distinct(unpack_binary(batch[0], np.uint64)[0]), num_shards
                ).to_batches()

        def filter_responses(responses: pa.Table, requested: pa.Table) -> pa.Table:
            first_records, row_offsets = unpack_binary(responses["firsts"], fields)
            hashes = distinct(flatten_list_array(requested["hash"]).view(np.uint64))
            matched_indices = np.flatnonzero(
                find(hashes, first_records["signature"]) >= 0
            )
            return _build_responses(
                responses,
                first_records.take(matched_indices),
                matched_indices.searchsorted(row_offsets),
            )

        requested_df = signatures_df.mapInArrow(
            shard_signatures, "shard long, hash array<long>"
        )
        cogrouped = self._answers.groupBy("shard").cogroup(
            requested_df.groupBy("shard")
        )
        return cogrouped.applyInArrow(filter_responses, self._answers.schema)

    def by_document(self, signatures_df: DataFrame | None = None) -> DataFrame:
        """Return each ``doc_id`` with its packed ``records``, optionally filtered by signature.

        ``signatures_df`` has a single column of packed signatures and may contain duplicates.
        """
        fields = self._fields

        def propagate_origins(responses: pa.Table, batch: pa.Table) -> pa.Table:
            first_records, _ = unpack_binary(
                responses.sort_by("shard")["firsts"], fields + ORIGIN_FIELDS
            )
            duplicates, _ = unpack_binary(batch["others"], fields)
            first_indices = find(
                np.ascontiguousarray(first_records["signature"]),
                duplicates["signature"],
            )
            matched_indices = np.flatnonzero(first_indices >= 0)
            origins = (
                first_records[name][first_indices[matched_indices]]
                for name, _ in ORIGIN_FIELDS
            )
            records = np.concatenate(
                [
                    first_records,
                    _with_origins(duplicates.take(matched_indices), *origins),
                ]
            )
            records = records.take(np.lexsort([records["place"], records["doc_id"]]))
            doc_starts = np.flatnonzero(changes(records["doc_id"]))
            packed_records = pack_binary(records, np.append(doc_starts, len(records)))
            return pa.table(
                {"doc_id": records["doc_id"][doc_starts], "records": packed_records}
            )

        responses_df = (
            self._answers if signatures_df is None else self._answers_for(signatures_df)
        )
        cogrouped = responses_df.groupBy("lot").cogroup(self._others.groupBy("lot"))
        records_df = cogrouped.applyInArrow(
            propagate_origins, "doc_id long, records binary"
        )
        return records_df.groupBy("doc_id").agg(listagg("records").alias("records"))

    def release(self) -> None:
        """Delete the materialized data. Do not evaluate ``by_document`` results after this call."""
        self._scratch.release(self._answers, self._others)
