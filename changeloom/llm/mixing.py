"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

A source's documents are assigned consecutive intervals, each as long as the document's expected
number of copies. All intervals are shifted by one random offset, and a document is emitted once per
integer in its interval. Because documents are sorted by size, a source's sampled word count differs
from its target by less than the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from changeloom.llm.rows import document_key, key_documents, with_fields
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of salt buckets ("lanes") used to rank documents with the same source and size.
_LANES = 1024


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def _source_weight(weights: Weights) -> Column:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return get(lit([float(value) for value in weights]), source_index % len(weights))


def _allocate_budget(
    source_totals: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget across ``source_totals`` (one row per source) by water-filling.

    Sources reach their caps in order of cap / weight. Repeatedly redistributing the excess
    converges to the highest level (words per unit weight) reached by capping a prefix of that order.
    """
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "origin")
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_prefix_sum(
        "weight", cap_window
    )
    remaining_budget = budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_prefix_sum("cap", cap_window)
    level = when(
        col("weight") > 0, try_divide(remaining_budget, remaining_weight)
    ).otherwise(0.0)
    target = least("cap", col("weight") * F.max("level").over(global_window))
    return (
        source_totals.withColumn("cap", float(max_repeats) * col("source_size"))
        .withColumn("weight", _source_weight(weights))
        .withColumn("level", level)
        .select("origin", "source_size", target.alias("target"))
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source, key`` for every row.

    Sizes are word counts. ``budget`` times the total word count is split across sources by
    ``weights``. Each source is capped at ``max_repeats`` times its own size, and the excess is
    redistributed. A mapping gives weights by source name, defaulting to 0. A sequence is assigned
    round-robin to sources in code-point order, nulls last. The plan is deterministic for a given
    ``seed``, regardless of partitioning.

    Null is treated as a regular source. Null or empty text has size 0, a source without words gets
    no copies, and there is no length limit. Duplicate rows and rows with a null id are all counted.
    Documents of equal size are ordered by a seeded hash. Empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, budget or limit."
        )
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        documents.select(
            document_key("source"),
            struct("source").alias("origin"),
            word_count.alias("size"),
        )
    )
    seeded_hash = xxhash64(lit(seed), "key")
    doc_sizes = doc_sizes.withColumn("lane", pmod(seeded_hash, lit(_LANES)))

    # Three-level prefix sum: sizes per source, salt buckets per size and documents per bucket.
    stratum_keys = ["origin", "size"]
    bucket_keys = ["origin", "size", "lane"]
    source_totals = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    stratum_offset = _exclusive_prefix_sum(
        "count", Window.partitionBy("origin").orderBy("size")
    )
    strata = (
        doc_sizes.groupBy(*stratum_keys)
        .count()
        .select(*stratum_keys, stratum_offset.alias("smaller"))
    )
    strata = skew_join(
        strata,
        _allocate_budget(source_totals, weights, budget, max_repeats),
        ["origin"],
    )
    bucket_offset = _exclusive_prefix_sum(
        "count", Window.partitionBy(*stratum_keys).orderBy("lane")
    )
    buckets = (
        doc_sizes.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, bucket_offset.alias("beside"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(seeded_hash, "key")
    )
    ranked_docs = doc_sizes.withColumn("in_lane", rank_in_bucket).join(
        buckets.join(strata, stratum_keys), bucket_keys
    )

    # The integer part is always emitted. Accumulate only the fraction so rounding can't add a copy.
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    fraction = expected_copies - floor(expected_copies)
    rank = col("smaller") + col("beside") + col("in_lane")
    offset = pmod(xxhash64(lit(seed), "origin"), lit(1 << 32)) / (1 << 32)
    has_extra_copy = floor(offset + rank * fraction) > floor(
        offset + (rank - 1) * fraction
    )
    copies = floor(expected_copies) + has_extra_copy.cast("long")
    return ranked_docs.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "origin.source",
        "key",
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Emit each document as many times as ``plan_mix`` specifies, numbered from 1 in ``copy``.

    Rows with the same id, text and source are deduplicated to an arbitrary one, and their copy
    counts are summed.
    """
    plan = plan_mix(documents, weights, **options).filter(col("copies") > 0)
    copy_counts = plan.groupBy("key").agg(F.sum("copies").alias("copies"))
    sampled_docs = (
        key_documents(documents, "source")
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    docs_with_counts = with_fields(
        sampled_docs, struct(col("copies").alias("copy")), "row"
    )
    return docs_with_counts.withColumn("copy", explode(sequence(lit(1), "copy")))
