"""An interrupted pipeline resumes after the last completed stage."""

from unittest.mock import MagicMock

import pytest

from changeloom.llm.stages import run_stages
from tests.llm.corpus import frame, edge_case_rows
from tests.support import assert_same_rows, crash


def worded(_spark, docs, _data_dir):
    return docs.filter("text != ''")


def identified(_spark, docs, _data_dir):
    return docs.filter("doc_id IS NOT NULL")


def failing_midway(_spark, docs, _data_dir):
    return docs.filter("assert_true(NOT doc_id <=> 9100, 'planned failure') IS NULL")


def stored(spark, tmp_path, rows):
    documents_df = frame(spark, rows)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    return documents_df, str(tmp_path), str(tmp_path / "output")


def test_rerun_skips_completed_stages_and_ignores_failed_write(spark, tmp_path):
    documents_df, *dirs = stored(spark, tmp_path, edge_case_rows())
    first_stage = MagicMock(wraps=worded)
    with pytest.raises(Exception, match="planned failure"):
        run_stages(
            spark, [("worded", first_stage), ("identified", failing_midway)], *dirs
        )
    output_paths = run_stages(
        spark, [("worded", first_stage), ("identified", identified)], *dirs
    )
    expected_df = documents_df.filter("text != '' AND doc_id IS NOT NULL")
    assert_same_rows(spark.read.parquet(output_paths["identified"]), expected_df)
    assert first_stage.call_count == 1
    assert (
        run_stages(spark, [("worded", crash), ("identified", crash)], *dirs)
        == output_paths
    )


def test_handles_empty_input_and_rejects_output_dir_of_another_run(spark, tmp_path):
    documents_df, data_dir, output_dir = stored(spark, tmp_path, [])
    result_df = spark.read.parquet(
        run_stages(spark, [("worded", worded)], data_dir, output_dir)["worded"]
    )
    assert result_df.columns == documents_df.columns and result_df.isEmpty()
    _, other_data_dir, _ = stored(spark, tmp_path / "other", [])
    for name, input_dir in [("renamed", data_dir), ("worded", other_data_dir)]:
        with pytest.raises(ValueError, match="another run"):
            run_stages(spark, [(name, worded)], input_dir, output_dir)
