"""Licences are detected anywhere in a text, and size-based pruning loses no matches."""

import random
import textwrap

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changeloom.llm import licences, queries
from changeloom.llm.licence_templates import LicenceTemplate, standard_templates
from changeloom.llm.licences import scan_licences
from tests.llm.corpus import (
    frame,
    make_documents,
    edge_case_rows,
    random_words,
    word_ngrams,
)
from tests.support import collect_rows

FILLER = " ".join(random_words("filler", 40))


def scan(texts, templates=None):
    scanner = licences._LicenceScanner(templates or standard_templates(), 0.8)
    return scanner.scan(pa.array(texts)).to_pylist()


def test_detects_every_template_when_rewrapped_inside_other_text():
    templates = standard_templates()
    wrapped = [
        textwrap.indent(textwrap.fill(t.text.upper(), 37), "# ") for t in templates
    ]
    for template, matches in zip(
        templates, scan([f"{FILLER}\n{t}\n{FILLER}" for t in wrapped])
    ):
        assert [(m["licence"], m["dice"]) for m in matches] == [
            (template.licence, 1)
        ], template.text


def test_best_match_agrees_with_brute_force_search():
    rng = random.Random(1)
    sources = [random_words(n, rng.randint(4, 60), 15) for n in range(40)]
    templates = [
        LicenceTemplate(f"{n:02}", "any", " ".join(words))
        for n, words in enumerate(sources)
    ]
    texts = [
        rng.choice(sources)[rng.randint(0, 3) :]
        + random_words(-n, rng.randint(0, 25), 15)
        for n in range(400)
    ]
    match_count = 0
    for words, matches in zip(
        texts, scan([" ".join(words) for words in texts], templates)
    ):
        bigrams, template_bigrams = set(word_ngrams(words, 2)), [
            set(word_ngrams(source, 2)) for source in sources
        ]
        dice = [
            2 * len(bigrams & other) / (len(bigrams) + len(other))
            for other in template_bigrams
        ]
        expected = (
            [(f"{dice.index(max(dice)):02}", max(dice))] if max(dice) >= 0.8 else []
        )
        assert [(match["licence"], match["dice"]) for match in matches] == expected
        match_count += len(expected)
    assert 100 < match_count < 300


def test_detects_notices_among_edge_case_rows(spark):
    two_notices = (
        "© Ann. All rights reserved. This library is licenced under the “MIT Licence”!"
    )
    mention_only = "We argued about whether the MIT License suits all of the rights that are reserved."
    rows = (
        make_documents([two_notices, mention_only, "All rights reserved.\n" * 2000])
        + edge_case_rows()
    )
    actual = collect_rows(
        scan_licences(frame(spark, rows)).select("doc_id", "licences", "key")
    )
    assert len(actual) == len(rows) and {key for _, _, key in actual} == {"theirs"}
    matches_by_doc = {doc_id: matches for doc_id, matches, _ in actual if matches}
    assert {doc_id: len(matches) for doc_id, matches in matches_by_doc.items()} == {
        0: 2,
        2: 2000,
    }
    reserved, mit = matches_by_doc[0]
    assert (
        two_notices.encode()[reserved["start"] : reserved["stop"]]
        == b"All rights reserved"
    )
    assert (mit["licence"], mit["category"]) == ("MIT", "permissive")


@pytest.mark.parametrize(
    ("rows", "templates"), [([], None), ([(1, "All rights reserved.")], [])]
)
def test_no_documents_or_no_templates(spark, rows, templates):
    result_df = scan_licences(frame(spark, rows), templates)
    assert collect_rows(result_df.select("licences")) == [([],)] * len(rows)


def test_licence_notices_on_sample_data(spark, sample_dir):
    licence_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "all-rights-reserved",
    }
    result_df = queries.licence_notices(spark, sample_dir)
    licences_by_doc = dict(collect_rows(result_df.select("doc_id", "all_licences")))
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        expected = {
            licence_by_notice[line]
            for line in row["text"].split("\n")
            if line in licence_by_notice
        }
        assert expected <= set(licences_by_doc[row["doc_id"]].split(","))
        has_keyword = any(
            word in row["text"].lower() for word in ("licens", "rights", "under")
        )
        assert has_keyword or not licences_by_doc[row["doc_id"]]
    assert {row.licence for row in result_df.collect()} == {
        None,
        *licence_by_notice.values(),
    }
