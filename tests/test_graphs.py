"""Test graph analyses against pure Python reference implementations."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import array, col, collect_set, count, explode, lit

from changeloom.graphs import attention, components, overlap, queries
from changeloom.graphs.components import connected_groups
from changeloom.graphs.renames import page_moves, page_rename_chains
from changeloom.plans import joins
from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    get_executed_plan,
    publish,
    collect_rows,
    sql_rows,
)

EDITS_SQL = '-- uses: human_page_edits\nSELECT "user", event_time, domain, title FROM human_page_edits'


def reference_components(edits):
    users_by_key = defaultdict(set)
    keys_by_user = defaultdict(set)
    for user, time, *page in edits:
        users_by_key[*page, time.date()].add(user)
        keys_by_user[user].add((*page, time.date()))
    rows = []
    while keys_by_user:
        component, stack = set(), [next(iter(keys_by_user))]
        while stack:
            user = stack.pop()
            component.add(user)
            stack += [
                neighbour
                for key in keys_by_user.pop(user, ())
                for neighbour in users_by_key.pop(key, ())
            ]
        rows += [(user, min(component), len(component)) for user in component]
    return rows


def reference_pagerank(edits):
    weights = Counter(
        (previous[2:], current[2:])
        for previous, current in pairwise(sorted(edits))
        if previous[0] == current[0]
        and previous[2:] != current[2:]
        and current[1] - previous[1] <= timedelta(minutes=30)
    )
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    pages = out_weights.keys() | in_weights.keys()
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        dangling_share = sum(scores[page] for page in pages - out_weights.keys()) / len(
            pages
        )
        contributions = dict.fromkeys(pages, dangling_share)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    return [(*page, in_weights[page], scores[page]) for page in pages]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_collaboration_groups(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = reference_components(sql_rows(EDITS_SQL, data_dir))
    assert_same_rows(queries.collaboration_groups(spark, data_dir), expected)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_attention_rank(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = reference_pagerank(sql_rows(EDITS_SQL, data_dir))
    assert_same_rows(queries.page_attention_rank(spark, data_dir), expected)


def test_attention_rank_with_salted_hubs(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(attention, "_BAND_LINKS", 4)
    expected = reference_pagerank(sql_rows(EDITS_SQL, awkward_dir))
    assert_same_rows(queries.page_attention_rank(spark, awkward_dir), expected)


def test_pagerank_iteration_does_not_shuffle_or_sort_edges(spark):
    page_id, one = col("id"), lit(1).cast("long")
    edges = spark.range(50).select(page_id, one - 1, page_id % 7, one, lit(0.5))
    scores = (
        spark.range(50)
        .select(page_id, one, page_id / 50)
        .toDF("page_id", "bands", "score")
    )
    edge_columns = ["page_id", "band", "target_id", "target_bands", "share"]
    with attention._cache_edges(edges.toDF(*edge_columns)) as cached_edges:
        plan = get_executed_plan(attention._propagate_scores(scores, cached_edges))
    plan_above_edge_scan = plan.split("SortMergeJoin")[1].split("InMemoryTableScan")[0]
    assert "Exchange" not in plan_above_edge_scan and "Sort" not in plan_above_edge_scan


def test_each_long_chain_forms_one_component(spark):
    shared_key = explode(array(col("id"), col("id") + 2)).alias("place")
    labelled = connected_groups(
        spark.range(600).select("id", shared_key), "id", ["place"]
    )
    groups = labelled.groupBy("component").agg(collect_set(col("id") % 2), count("*"))
    assert_same_rows(groups.drop("component"), [([0], 300), ([1], 300)])


def test_clique_is_contracted_in_one_iteration(spark, monkeypatch):
    leaders_spy = MagicMock(wraps=components._leaders)
    monkeypatch.setattr(components, "_leaders", leaders_spy)
    cliques = spark.range(900).withColumn("place", col("id") % 3)
    assert (
        connected_groups(cliques, "id", ["place"])
        .select("component")
        .distinct()
        .count()
        == 3
    )
    assert leaders_spy.call_count == 1


def test_rename_chains_resolve_page_moved_back_and_forth(topic):
    def make_move(index, title, target):
        time = (datetime(2025, 3, 3) + timedelta(minutes=7 * index)).isoformat()
        return event(
            time,
            type="log",
            title=title,
            log_type="move",
            log_params={"target": target},
        )

    publish(
        topic,
        *(make_move(n, "AB"[n % 2], "BA"[n % 2]) for n in range(40)),
        make_move(39, "A", "Z"),
    )
    chains = page_rename_chains(topic.read()).orderBy("moved_at", "target")
    assert collect_rows(chains.select("final_title", "hops")) == [
        *(("A", hops) for hops in range(40, 0, -1)),
        ("Z", 1),
    ]


def test_page_moves_handles_json_unicode_escapes(topic):
    payload = json.dumps(
        event(type="log", log_type="move", log_params={"target": "Elsewhere"})
    )
    publish(topic, payload.replace("move", "m\\u006fve"))
    assert collect_rows(page_moves(topic.read()).select("target")) == [("Elsewhere",)]


@pytest.fixture
def links():
    """Return (user, page) edges, including hub users and pages that are almost fully connected."""
    rng = random.Random(5)
    return {
        (f"user{user}", f"page{page}")
        for user in range(30)
        for page in range(30)
        if rng.random()
        < (0.9 if min(user, page) < 2 else 0.7 if user // 6 == page // 6 else 0.03)
    }


def pairwise_member_sets(pairs):
    member_sets = defaultdict(set)
    for key, member in pairs:
        member_sets[key].add(member)
    return [
        (a, b, member_sets[a], member_sets[b])
        for a, b in combinations(sorted(member_sets), 2)
    ]


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_coedited_pages_at_any_threshold(spark, links, min_shared, monkeypatch):
    monkeypatch.setattr(joins, "_TILE_ROWS", 3)
    events = make_events_df(
        spark, [event(user=user, title=title) for user, title in links]
    )
    pairs = pairwise_member_sets((title, user) for user, title in links)
    expected = [(a, b, len(x & y)) for a, b, x, y in pairs if len(x & y) >= min_shared]
    assert expected
    assert_same_rows(
        overlap.coedited_pages(events, min_shared).drop("domain", "cosine"), expected
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(3, 4)], ids=str
)
def test_similar_accounts_at_any_threshold(spark, links, threshold, monkeypatch):
    monkeypatch.setattr(joins, "_TILE_ROWS", 3)
    events = make_events_df(
        spark, [event(user=user, title=title) for user, title in links]
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for a, b, x, y in pairwise_member_sets(links)
        if min(len(x), len(y)) >= 5 and len(x & y) >= threshold * len(x | y)
    ]
    assert expected
    assert_same_rows(overlap.similar_accounts(events, threshold), expected)
