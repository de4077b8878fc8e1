"""A corpus pipeline that checkpoints each stage to durable storage so a rerun can resume."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from changeloom.llm.tables import read_table
from changeloom.plans.lineage import freeing_shuffles
from changeloom.sources.loads import LoadStore
from changeloom.sources.storage import StoragePath

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def _claim_output_dir(output_dir: StoragePath, manifest: dict) -> None:
    """Write the run manifest if missing, and raise if the directory belongs to another run."""
    manifest_path = output_dir / "run.json"
    if not manifest_path.exists():
        manifest_path.create_text(json.dumps(manifest))
    if (stored_manifest := json.loads(manifest_path.read_text())) != manifest:
        raise ValueError(
            f"{output_dir.path} holds the results of another run: {stored_manifest}"
        )


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> dict[str, str]:
    """Run ``stages`` on the ``documents`` in ``data_dir`` and return each stage's Parquet path.

    A stage's output is committed once complete, and reruns then skip that stage. Partial output
    from a failed stage is neither read nor deleted. ``output_dir`` is tied to one input directory
    and one list of stage names; use a new one when the tables or a stage's settings change. Empty
    input produces outputs with no rows.
    """
    names = [name for name, _ in stages]
    if len(set(names)) < len(names):
        raise ValueError("Each stage needs a name of its own.")
    store = LoadStore(StoragePath(spark, output_dir))
    output_paths = {}
    docs = read_table(spark, data_dir, "documents")
    _claim_output_dir(
        store.root, {"input": StoragePath(spark, data_dir).uri(), "stages": names}
    )
    for stage_number, (name, stage) in enumerate(stages, 1):
        if name not in store:
            stage_output = stage(spark, docs, data_dir)
            attempt = store.attempt(name, stage_number)
            with freeing_shuffles(spark):
                stage_output.write.parquet(attempt.path, "append", compression="zstd")
            store.confirm(name, attempt.name)
        output_paths[name] = (store.root / store.confirmed(stage_number)[0]).path
        docs = spark.read.parquet(output_paths[name])
    return output_paths
