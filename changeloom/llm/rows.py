"""Helpers for processing documents and attaching results, regardless of their other columns."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from changeloom.llm.arrays import sizes_to_offsets, changes

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64


def pieces(texts: pa.Array, chunk_size: int = _CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of whole texts, each at most ``chunk_size`` bytes plus one text.

    Token arrays are measured in tokens instead of bytes.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).fill_null(0).to_numpy() + _ROW_BYTES
    splits = np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // chunk_size))[
        1:
    ].tolist()
    return [slice(*bounds) for bounds in itertools.pairwise([0, *splits, len(texts)])]


def text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is text, processed in chunks to bound memory use.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for a filter.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            function(*(column[chunk] for column in columns))
            for chunk in pieces(columns[0])
        )
        return pa.concat_arrays(list(results))

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def document_key(*extra_cols: str) -> Column:
    """Build a compact, non-null ``key`` column from ``doc_id``, ``text`` and ``extra_cols``."""
    return struct(
        xxhash64("doc_id", "text", *extra_cols).alias("hash"), "doc_id"
    ).alias("key")


def key_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, avoiding name collisions in joins."""
    return documents.select(document_key(*extra_cols), struct("*").alias("row"))


def with_fields(
    df: DataFrame, results: Column, struct_col: str | None = None
) -> DataFrame:
    """Add the fields of ``results`` to the columns of ``df``, or to the fields of ``struct_col``.

    A result field replaces an existing column of the same name.
    """
    temp_col = f"results_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, results)
    df = df.select(f"{struct_col}.*", temp_col) if struct_col else df
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def select_kept_documents(documents: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return one row of ``documents`` per ``key`` marked as ``kept`` in ``filter_results``."""
    kept_keys = filter_results.filter("kept").select("key")
    return (
        key_documents(documents)
        .dropDuplicates(["key"])
        .join(kept_keys, "key", "left_semi")
        .select("row.*")
    )
