"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh the sources.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The first four stages filter rows without
modifying them. See each stage's operator for how it handles nulls, ties and duplicate rows.

The CLI takes the input and output directories, and resumes an interrupted run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from changeloom.llm.decontamination import drop_contaminated
from changeloom.llm.exact_duplicates import drop_exact_duplicates
from changeloom.llm.mixing import mix_sources
from changeloom.llm.near_duplicates import drop_near_duplicates
from changeloom.llm.quality import fit_quality_model
from changeloom.llm.stages import run_stages
from changeloom.llm.tables import CLEAN, read_ratings, read_table
from changeloom.plans.lineage import ScratchSpace
from changeloom.session import get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents, using a model trained on the labelled ones in ``sf_dir``.

    Rows are classified independently, with null text treated as empty. Without labels, all rows
    are kept.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_ratings(spark, sf_dir)
    )
    return model.select(docs, min_grade=CLEAN)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing at least 80% of their five-word shingles; keep the smallest id.

    Documents without words are kept, and duplicate rows are collapsed into one.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 1.5 times the input word count, cycling source weights 3, 1, 2 (null source last).

    Each row is emitted at most twice, numbered in the ``copy`` column.
    """
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, max_repeats=2)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each result is written as Parquet under ``spark.checkpoint.dir`` and replaces the previous one.
    """
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.release(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write each stage's result to the output directory, and print its row count and path."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder with the documents, labels and benchmark")
    parser.add_argument(
        "output", help="folder for the results; finished stages are not run again"
    )
    args = parser.parse_args(argv)
    spark = get_or_create_session("corpus-pipeline")
    for name, path in run_stages(spark, STAGES, args.data, args.output).items():
        print(f"{name}\t{spark.read.parquet(path).count()}\t{path}")


if __name__ == "__main__":
    main()
