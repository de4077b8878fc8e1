"""Helpers for building small test corpora. All text is synthetic, including the toxic examples."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changeloom.duckdb_sql import load_sql
from tests.support import assert_same_rows

Document = tuple[int | None, str | None]

# Names that collide with the operators' own columns; two of them differ only in case.
CONFLICTING_COLUMNS = (
    "key row results node size run lines positions batch spans item_ids original tokens words grade"
    " lot chunk edits copies origin start stop count N_Words KEPT n_lines passages licences"
).split()


def random_words(seed: object, length: int, vocab_size: int = 50_000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def replace_words(words: list[str], *positions: int, mark: object = "x") -> list[str]:
    """Return a copy of ``words`` with a new word at each of ``positions``."""
    return [f"{mark}y{i}" if i in positions else word for i, word in enumerate(words)]


def make_documents(texts: list[list[str] | str], start_id: int = 0) -> list[Document]:
    return [
        (doc_id, " ".join(t) if isinstance(t, list) else t)
        for doc_id, t in enumerate(texts, start_id)
    ]


def edge_case_rows() -> list[Document]:
    """Return null, blank, non-ASCII and very long texts, a very long word, and duplicate rows and ids."""
    long_text = " ".join(random_words("long", 30_000))
    normal_text = " ".join(random_words("usual", 70))
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "oNE\n",
        "É a",
        "é a",
        "a b c 漢字 😀",
    ]
    texts += [
        "nul\0 nul",
        long_text,
        f"{long_text} more",
        "z" * 100_000,
        "la " * 3000,
        "la " * 200,
    ]
    duplicates = [
        (9100, normal_text),
        (9100, normal_text),
        (9100, "same id"),
        (None, normal_text),
        (None, "no id"),
    ]
    return [
        *make_documents(texts, 9000),
        *duplicates,
        (None, None),
        (-(2**63), "low"),
        (2**63 - 1, "low"),
    ]


def frame(
    spark: SparkSession, rows: list[tuple], *extra_columns: str, clashing: bool = True
) -> DataFrame:
    """Build a three-partition documents DataFrame with ``extra_columns`` as string columns.

    Also adds ``CONFLICTING_COLUMNS`` unless ``clashing`` is false.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    documents = spark.createDataFrame(table).repartition(3)
    conflicting_columns = [
        lit("theirs").alias(name)
        for name in [*CONFLICTING_COLUMNS, "with.dot"]
        if clashing
    ]
    return documents.select("*", *conflicting_columns)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_query_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_sql(query.__name__))
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
