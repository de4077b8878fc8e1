"""Common line removal matches a naive frequency count, however the index was batched."""

from collections import Counter

import pytest

from changeloom.llm import queries
from changeloom.llm.lines import LineIndex, drop_common_lines, line_hashes
from tests.llm.corpus import (
    assert_query_matches_sql,
    frame,
    make_documents,
    edge_case_rows,
)
from tests.support import (
    Crash,
    assert_same_rows,
    crash,
    get_executed_plan,
    collect_rows,
)


def test_removes_common_lines_from_every_document(spark):
    texts = [
        "Menu\nfirst\n\nÉ\n",
        " MENU\r\ntwice\ntwice\né",
        "\tmenu\v\nmenu\n \ntwice\nÉ",
    ]
    rows = (
        make_documents([*texts, "menu", " menu", "one\nother\n" * 20_000])
        + edge_case_rows()
    )

    def normalise(line):
        return line.encode().strip().lower()

    doc_counts = Counter(
        k for _, text in rows for k in set(map(normalise, (text or "").split("\n")))
    )
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if not normalise(line) or doc_counts[normalise(line)] < 3
        ]
        expected.append(
            (
                doc_id,
                "theirs",
                len(lines),
                len(lines) - len(kept_lines),
                "\n".join(kept_lines),
            )
        )
    cleaned_df = drop_common_lines(frame(spark, rows), min_documents=3, batches=2)
    columns = "doc_id", "lines", "n_lines", "n_dropped", "kept_text"
    assert_same_rows(cleaned_df.select(*columns), expected)


def test_index_handles_compaction_replays_restarts_and_crashes(
    spark, tmp_path, monkeypatch
):
    def open_index():
        return LineIndex(
            spark, str(tmp_path / "it's an index"), min_documents=3, fan_in=2
        )

    def hash_lines(*texts):
        return line_hashes(frame(spark, make_documents(texts), clashing=False))

    def get_common_positions():
        positions_df = open_index().common_positions(hash_lines("early\nslow\nrare"))
        return [sorted(positions) for _, positions in collect_rows(positions_df)]

    assert get_common_positions() == []
    index = open_index()
    index.add(hash_lines("early", "early", "early\nslow\nrare"), 0)
    index.add(hash_lines("early\nslow\nrare"), 1)
    assert index.run_sizes() == [2] and len(list(tmp_path.glob("*/run-*"))) == 1
    assert sorted(row.documents for row in index._read(*index._runs).collect()) == [
        2,
        2,
        3,
    ]
    open_index().add(hash_lines("early\nslow\nrare"), 1)
    assert get_common_positions() == [[0]]

    open_index().add(hash_lines("slow"), 2)
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(LineIndex, "_summed", crash)
        open_index().add(hash_lines("other"), 3)
    assert open_index().run_sizes() == [2, 1, 1] and get_common_positions() == [[0, 1]]
    merged_df = open_index()._summed(open_index()._runs)
    assert (
        "Exchange" not in get_executed_plan(merged_df) and len(merged_df.collect()) == 4
    )
    open_index().add(hash_lines(), 4)
    assert open_index().run_sizes() == [4, 1] and get_common_positions() == [[0, 1]]
    with pytest.raises(ValueError, match="must be added before"):
        open_index().add(hash_lines(), 7)
    with pytest.raises(ValueError, match="was made with"):
        LineIndex(spark, str(tmp_path / "it's an index"))


def test_no_documents(spark):
    assert drop_common_lines(frame(spark, []), batches=1).count() == 0


def test_common_line_removal_matches_sql_on_sample_data(spark, sample_dir):
    assert_query_matches_sql(spark, queries.common_line_removal, sample_dir)
