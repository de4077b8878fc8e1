"""Test tree-merge exact deduplication against an in-memory grouping by text."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from changeloom.llm import queries
from changeloom.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpus import (
    assert_query_matches_sql,
    frame,
    make_documents,
    edge_case_rows,
    sha256,
)
from tests.support import assert_same_rows, get_executed_plan

ROWS = (
    make_documents([f"text {min(n % 50, 30)}" for n in range(300)]) + edge_case_rows()
)


@pytest.mark.parametrize(
    ("keep", "best", "fan_in"), [("smallest", min, 2), ("largest", max, 5)]
)
def test_duplicate_groups_match_reference(spark, keep, best, fan_in):
    def build_expected_row(doc_id, text):
        ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = best(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        return doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text or "")

    result = exact_duplicate_groups(
        frame(spark, ROWS).repartition(70), keep, fan_in=fan_in
    )
    assert_same_rows(result.drop("key"), [build_expected_row(*row) for row in ROWS])


def test_keeps_one_unmodified_row_per_normalised_text(spark):
    documents = frame(
        spark, [(3, "a"), (2, "A"), (2, "A"), (None, "a"), (5, None), (6, "")]
    )
    deduplicated = drop_exact_duplicates(documents, normalise=lower)
    assert deduplicated.columns == documents.columns
    expected = [(2, "A", "theirs"), (5, None, "theirs")]
    assert_same_rows(deduplicated.select("doc_id", "text", "key"), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("0000"))
    result = exact_duplicate_groups(frame(spark, make_documents(["ab", "cd", "ab"])))
    assert_same_rows(result.select("doc_id", "keep_id"), [(0, 0), (1, 1), (2, 0)])


def test_sorted_runs_merge_in_three_rounds_without_python_udfs(spark):
    plan = get_executed_plan(exact_duplicate_groups(frame(spark, ROWS[:100])))
    assert plan.count("REPARTITION_BY_COL") == 3 and "SortAggregate" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_exact_copies_matches_sql_on_sample_data(spark, sample_dir):
    assert_query_matches_sql(spark, queries.exact_copies, sample_dir)
