"""Source mixing meets the targets from iterative budget reallocation, regardless of partitioning."""

import itertools
import math
import random
from collections import Counter

import pytest

from changeloom.llm import queries
from changeloom.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import frame, edge_case_rows, split_words
from tests.support import assert_same_rows, get_executed_plan, collect_rows

SOURCES = ["big"] * 12 + ["Z", "a", "a", "é", "😀", "￿", "", None]
ROWS = [
    (n, "w " * random.Random(n).randint(0, 40), SOURCES[n % 20]) for n in range(3000)
]
ROWS += [(*row, "odd") for row in edge_case_rows()] + [(5000, None, "wordless")]


def reference_targets(sizes, weights, budget, max_repeats):
    targets, remaining = dict.fromkeys(sizes, 0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        capped = {
            s: max_repeats * sizes[s]
            for s in uncapped
            if targets[s] > max_repeats * sizes[s]
        }
        if not capped:
            break
        targets, remaining, uncapped = (
            targets | capped,
            remaining - sum(capped.values()),
            uncapped - set(capped),
        )
    return targets


def assert_meets_targets(plan_df, weights, budget, max_repeats):
    rows = plan_df.toArrow().to_pylist()
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    if not isinstance(weights, dict):
        weights = dict(
            zip(sorted(sizes, key=lambda s: (s is None, s)), itertools.cycle(weights))
        )
    for source, target in reference_targets(
        sizes, weights, budget, max_repeats
    ).items():
        source_rows, rate = [row for row in rows if row["source"] == source], target / (
            sizes[source] or 1
        )
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert math.floor(rate) <= row["copies"] <= math.ceil(rate)
            assert row["taken"] == row["copies"] * row["size"]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )


@pytest.mark.parametrize(
    "settings",
    [
        ((3, 1, 2), 1.5, 2),
        ({"big": 1, None: 5, "a": 2, "absent": 9}, 0.2, 3),
        ((1, 0), 9, 2),
    ],
)
def test_plan_meets_source_targets(spark, settings):
    plan_df = plan_mix(frame(spark, ROWS, "source"), *settings)
    assert_same_rows(
        plan_df.select("doc_id", "size"), [(n, len(split_words(t))) for n, t, _ in ROWS]
    )
    assert_meets_targets(plan_df, *settings)


def test_mix_is_deterministic_per_seed_and_matches_plan(spark):
    documents_df = frame(spark, ROWS, "source")
    columns = ("doc_id", "copies")
    plan_df = plan_mix(documents_df, [1], 0.7)
    assert "Python" not in get_executed_plan(plan_df)
    plan_rows = collect_rows(plan_df.select(*columns))
    assert set(
        collect_rows(plan_mix(documents_df, [1], 0.7, seed=1).select(*columns))
    ) != set(plan_rows)
    mixed_df = mix_sources(documents_df.repartition(7), [1], budget=0.7)
    assert mixed_df.columns == [*documents_df.columns, "copy"]
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(n,) for n, copies in plan_rows for _ in range(copies)],
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    assert_meets_targets(queries.source_mix(spark, sample_dir), (3, 1, 2), 1.5, 2)
