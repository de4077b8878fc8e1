"""Each pipeline stage processes the output of the previous stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_words,
    frame,
    make_documents,
    edge_case_rows,
    random_words,
)
from tests.support import collect_rows

ITEM = random_words("item", 20)
TWIN = random_words("twin", 200)
# The last 40 texts are junk or toxic, and are labelled accordingly.
RATED_TEXTS = [random_words(n, 60) for n in range(60)]
RATED_TEXTS += [[f"{word}!!" for word in random_words(n, 60)] for n in range(60, 80)]
RATED_TEXTS += [[*random_words(n, 60), "nitwit"] for n in range(80, 100)]
INJECTED_DOCS = {
    100: [f"{word}!!" for word in random_words("junk", 60)],
    101: ["nitwit", *random_words("toxic", 60)],
    102: TWIN,
    103: TWIN,
    104: replace_words(TWIN, 100),
    105: random_words("leak", 50) + ITEM[:10],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(*make_documents(RATED_TEXTS + list(INJECTED_DOCS.values())))
    tables = {
        "documents": {"doc_id": ids, "text": texts, "source": ["web"] * len(ids)},
        "benchmark": {"item_id": [1], "text": [" ".join(ITEM)]},
        "labels": {
            "doc_id": range(100),
            "quality": [1] * 60 + [0] * 20 + [1] * 20,
            "toxic": [0] * 80 + [1] * 20,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_keeps_only_clean_documents_and_one_copy_of_duplicates(spark, folder):
    mixed_rows = collect_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "text", "copy")
    )
    assert {doc_id for doc_id, _, _ in mixed_rows} == {*range(60), 103}
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        copy for _, _, copy in mixed_rows
    } == {1, 2}
    assert sum(len(text.split()) for _, text, _ in mixed_rows) == pytest.approx(
        1.5 * 3800, abs=200
    )


def test_cli_reports_output_of_each_stage(spark, folder, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1::2])
    corpus_pipeline.main([folder, str(tmp_path)])
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [
        ["exact_dedup", "105"],
        ["decontamination", "104"],
    ]
    assert spark.read.parquet(report[-1][2]).filter("doc_id IN (102, 105)").isEmpty()


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_output_is_subset_of_input(spark, folder, name, rows):
    documents_df = frame(spark, rows, "source")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, folder).drop(
        "copy"
    )
    output_rows = set(collect_rows(result_df))
    assert result_df.dtypes == documents_df.dtypes
    assert output_rows <= set(collect_rows(documents_df)) and bool(output_rows) == bool(
        rows
    )
