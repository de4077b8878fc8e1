"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Input partitions are assigned round-robin to 64 digest runs. In each round of a binomial tree, every
group of runs is merged into its first run, until run 0 holds one entry per distinct text. Runs are
partitioned into digest ranges that merge independently, so no task holds an entire run. Each merge
sees a text at most once per run, regardless of how many duplicates it has.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from changeloom.llm.rows import document_key, select_kept_documents
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import materialize

KeepPolicy = Literal["smallest", "largest"]

# Each entry tracks its source runs in a bitmask that must fit in one long.
_NUM_RUNS = 64
_RANGE_BYTES = 2
_TEXT_KEY_COLUMNS = ("digest", "length", "witness")
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def _merge_entries(entries: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Aggregate to one entry per run and text.

    ``winner`` is a struct, so Spark uses sort-based aggregation.
    """
    return entries.groupBy("run", "range", *_TEXT_KEY_COLUMNS).agg(
        _KEEP_AGGREGATES[keep]("winner").alias("winner"),
        F.sum("group_size").alias("group_size"),
        bit_or("origins").alias("origins"),
    )


def _tree_merge(digests: DataFrame, keep: KeepPolicy, fan_in: int) -> DataFrame:
    entries = digests.withColumns(
        {
            "range": substring("digest", 1, _RANGE_BYTES),
            "winner": when(col("doc_id").isNotNull(), struct("doc_id")),
            "group_size": lit(1),
            "origins": expr("shiftleft(1L, run)"),
        }
    )
    runs, stride = _merge_entries(entries, keep), 1
    while stride < _NUM_RUNS:
        stride *= fan_in
        reassigned = runs.withColumn("run", col("run") - col("run") % stride)
        shuffled = reassigned.repartition("run", "range").sortWithinPartitions(
            "run", "range", *_TEXT_KEY_COLUMNS
        )
        runs = _merge_entries(shuffled, keep)
    return runs


def exact_duplicate_groups(
    documents: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    fan_in: int = 4,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, key`` for every input row.

    Texts are compared after applying ``normalise``. Entries with the same SHA-256 are merged only
    if their length and an independent hash of the text also match. Each duplicate group keeps the
    document with the smallest or largest id. Each round merges ``fan_in`` runs.

    Null text is treated as empty, and texts may be of any length. Repeated rows are each counted
    and get the same result. Non-null ids take precedence, so ``keep_id`` is null only if every id
    in the group is null. Empty input returns no rows.
    """
    if keep not in _KEEP_AGGREGATES or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2.")
    text = coalesce("text", lit(""))
    text = coalesce(normalise(text), lit("")) if normalise else text
    digests = materialize(
        documents.select(
            "doc_id",
            document_key(),
            unhex(sha2(text, 256)).alias("digest"),
            octet_length(text).alias("length"),
            xxhash64(text).alias("witness"),
            (spark_partition_id() % _NUM_RUNS).alias("run"),
        )
    )
    # Replicate each group's result to its source runs, so the run salts the join for large groups.
    all_runs = sequence(lit(0), lit(_NUM_RUNS - 1))
    source_runs = F.filter(all_runs, lambda run: getbit("origins", run) == 1)
    duplicate_groups = (
        _tree_merge(digests, keep, fan_in)
        .filter(col("group_size") > 1)
        .select(
            explode(source_runs).alias("run"),
            *_TEXT_KEY_COLUMNS,
            "winner",
            "group_size",
        )
    )
    keep_id = coalesce("winner.doc_id", "doc_id")
    return skew_join(
        digests, duplicate_groups, ["run", *_TEXT_KEY_COLUMNS], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "key",
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return exactly one unchanged row per distinct text.

    ``options`` are passed to ``exact_duplicate_groups``. If several rows share the retained id and
    text, an arbitrary one is kept.
    """
    return select_kept_documents(
        documents, exact_duplicate_groups(documents, **options)
    )
