"""Evaluate the models on held-out events and on small cases with known results."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, floor, lit, mode, pmod

from changeloom.functions.times import utc_date
from changeloom.models import bots, queries, undo_risk
from changeloom.models.forecast import forecast_week, with_actuals
from changeloom.models.outliers import unusual_editor_scores
from changeloom.models.stories import detect_stories
from changeloom.models.suggestions import recommend_pages
from changeloom.operators.rollup import located_hourly_counts
from changeloom.operators.timeline import human_page_edits, with_valid_event_time
from changeloom.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    collect_with_metric,
    collect_rows,
    sql_rows,
)

SPLIT = datetime(2025, 3, 17)
HELD_OUT_DAYS_SQL = """-- uses: raw_events
SELECT "user", event_day, count(*), 2 * count(*) FILTER (bot) > count(*)
FROM raw_events
WHERE "user" IS NOT NULL AND bot IS NOT NULL AND event_day >= DATE '2025-03-17'
GROUP BY ALL
"""
EDITS_SQL = '-- uses: human_page_edits\nSELECT "user", event_time, domain, title FROM human_page_edits'
HOURLY_COUNTS_SQL = (
    "-- uses: located_hourly_counts\nSELECT * FROM located_hourly_counts"
)
TOPIC_UNDO_LABELS_SQL = """-- uses: topic_events
WITH edits AS (
    SELECT *, dense_rank() OVER (PARTITION BY domain, title ORDER BY event_time) AS turn
    FROM topic_events WHERE type = 'edit' AND has_page AND event_time IS NOT NULL
)
SELECT partition_id, record_offset, domain, title, EXISTS (
    FROM edits AS later
    WHERE later.domain = edits.domain AND later.title = edits.title AND later.turn = edits.turn + 1
      AND later."user" <> edits."user" AND later.comment ILIKE 'undo%')
FROM edits
"""
HUMAN_HOURS_SQL = """-- uses: raw_events
SELECT domain, hour(event_time)
FROM raw_events WHERE is_human_edit AND domain IS NOT NULL AND event_time IS NOT NULL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def at(**offset):
    return (SPLIT + timedelta(**offset)).isoformat()


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_bot_classifier_detects_bots_on_held_out_days(spark, sample_dir):
    scored = queries.bot_classifier(spark, sample_dir)
    assert_same_rows(scored.drop("bot_score"), sql_rows(HELD_OUT_DAYS_SQL, sample_dir))
    user_days = scored.toPandas()
    assert user_days.bot_score.between(0, 1).all()
    assert roc_auc(user_days.bot_score, user_days.is_bot) > 0.95


def test_bot_features_ignore_name_and_flag(spark, awkward_dir):
    events = Dataset(spark, awkward_dir).stream_changes()
    relabeled = events.withColumns(
        {"user": concat("user", lit("Bot")), "bot": ~col("bot")}
    )
    original_features, relabeled_features = (
        bots.build_daily_features(df).select("event_day", "features")
        for df in (events, relabeled)
    )
    assert_same_rows(original_features, relabeled_features)


@pytest.mark.parametrize(("training", "score"), [([], 0.5), ([event()], 0.0)])
def test_bot_scores_with_empty_or_single_class_training_data(
    spark, tmp_path, training, score
):
    path = str(tmp_path / "model")
    bots.fit_bot_model(bots.build_daily_features(make_events_df(spark, training)), path)
    minimal_event = {"meta": {"dt": "2025-03-20"}, "user": "", "bot": True}
    scored = bots.score_bots(
        bots.build_daily_features(make_events_df(spark, [minimal_event])), path
    )
    assert scored.first().bot_score == score


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    counts = Counter(
        {row[:2]: row[2] for row in sql_rows(HOURLY_COUNTS_SQL, large_dir)}
    )
    rows = collect_rows(queries.edit_volume_forecast(spark, large_dir))
    week = [SPLIT + timedelta(hours=hours) for hours in range(168)]
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (domain, hour, counts[domain, hour], counts[domain, hour - timedelta(7)])
            for domain in {domain for domain, hour in counts if hour < SPLIT}
            for hour in week
        ],
    )
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert forecast.min() >= 0
    assert abs(forecast - actual).sum() <= 0.85 * abs(naive - actual).sum()


def test_forecast_ignores_bursts_outlier_dates_and_future_events(spark):
    steady = [event(at(hours=-hours)) for hours in range(1, 24 * 10 + 1)] * 2
    outliers = (
        [event(at(hours=-30))] * 300
        + [event(at(hours=1))] * 300
        + [event(at(days=-20))]
    )
    out_of_range = [
        event("1969-12-31", "old.example"),
        event(at(hours=0), "new.example"),
    ]
    counts = located_hourly_counts(
        make_events_df(spark, steady + outliers + out_of_range)
    )
    forecasts = forecast_week(counts, SPLIT).toPandas().groupby("domain").forecast
    assert forecasts.size().to_dict() == {"a.example": 168, "old.example": 168}
    for extreme in (forecasts.min(), forecasts.max()):
        assert extreme.to_dict() == pytest.approx(
            {"a.example": 2, "old.example": 0}, abs=0.1
        )


def test_forecast_is_robust_to_single_day_spike(spark, large_dir):
    counts = located_hourly_counts(Dataset(spark, large_dir).stream_changes())
    is_top_domain = col("domain") == counts.agg(mode("domain")).first()[0]
    is_spike = is_top_domain & (utc_date("event_hour") == "2025-03-05")
    counts = counts.withColumn(
        "edit_count", col("edit_count") + 5000 * is_spike.cast("int")
    )
    rows = collect_rows(with_actuals(forecast_week(counts, SPLIT), counts))
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert abs(forecast - actual).sum() <= 0.85 * abs(naive - actual).sum()


def test_forecast_trains_on_history_of_any_age(spark):
    old_events = [event(at(days=-100, hours=hours)) for hours in range(72)] * 2
    forecasts = forecast_week(
        located_hourly_counts(make_events_df(spark, old_events)), SPLIT
    )
    assert collect_rows(forecasts.select("forecast").distinct()) == [(2.0,)]


def test_stream_undo_risk_scores_undone_edits_higher(spark, large_dir):
    undo_labels = {
        row[:4]: row[4] for row in sql_rows(TOPIC_UNDO_LABELS_SQL, large_dir)
    }
    scored = queries.stream_undo_risk(spark, large_dir)
    assert_same_rows(scored.drop("risk"), list(undo_labels))
    edits = scored.toPandas()
    labels = np.array([undo_labels[row[:4]] for row in edits.itertuples(index=False)])
    assert edits.risk.between(0, 1).all() and labels.sum() >= 100
    assert roc_auc(edits.risk, labels) >= 0.85


def test_undo_label_requires_next_edit_to_be_undo_by_another_user(spark):
    cases = [
        (0, "Ann", "", True),
        (0, "Bo", "", False),
        (0, None, "", False),
        (1, "Bo", "UNDO it", False),
        (2, "Cy", "no undo", False),
        (3, None, "undo", False),
        (4, "Di", "undone", False),
    ]
    events = [
        event(at(minutes=n), user=user, comment=text) for n, user, text, _ in cases
    ]
    labeled = undo_risk.with_undo_label(
        with_valid_event_time(make_events_df(spark, events))
    )
    assert_same_rows(
        labeled.select("user", "comment", "undone"), [case[1:] for case in cases]
    )


def test_rhythm_clusters_converge_and_are_no_worse_than_baseline(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for domain, hour in sql_rows(HUMAN_HOURS_SQL, data_dir):
        hourly_counts[domain][hour] += 1
    profiles = {
        domain: counts / counts.sum()
        for domain, counts in hourly_counts.items()
        if counts.sum() >= 20
    }

    def compute_centroids(assignments):
        return {
            cluster: np.mean(
                [
                    vector
                    for name, vector in profiles.items()
                    if assignments[name] == cluster
                ],
                0,
            )
            for cluster in set(assignments.values())
        }

    rows = queries.domain_rhythm_clusters(spark, data_dir).collect()
    assert sorted(row.domain for row in rows) == sorted(profiles)
    centroids = compute_centroids({row.domain: row.cluster for row in rows})
    assert set(centroids) <= {0, 1, 2, 3}
    for row in rows:
        profile = profiles[row.domain]
        assert (row.edit_count, row.peak_hour) == (
            hourly_counts[row.domain].sum(),
            profile.argmax(),
        )
        assert row.distance == pytest.approx(math.dist(profile, centroids[row.cluster]))
        assert (
            row.distance
            <= min(math.dist(profile, centroid) for centroid in centroids.values())
            + 1e-9
        )
    baseline = {domain: profile.argmax() // 6 for domain, profile in profiles.items()}
    baseline_sse = sum(
        math.dist(profiles[name], compute_centroids(baseline)[baseline[name]]) ** 2
        for name in profiles
    )
    assert sum(row.distance**2 for row in rows) <= baseline_sse + 1e-9


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train_pages = defaultdict(set)
    test_pages = defaultdict(set)
    for user, time, *page in sql_rows(EDITS_SQL, sample_dir):
        (train_pages if time < SPLIT else test_pages)[user].add(tuple(page))
    editor_counts = Counter(page for pages in train_pages.values() for page in pages)
    popular = sorted(editor_counts, key=lambda page: (-editor_counts[page], page))
    recommendations = defaultdict(dict)
    for user, rank, *page in collect_rows(
        queries.page_recommendations(spark, sample_dir)
    ):
        recommendations[user][rank] = tuple(page)

    assert set(recommendations) == {
        user for user, pages in train_pages.items() if len(pages) >= 3
    }
    hits = popular_hits = 0
    for user, pages_by_rank in recommendations.items():
        pages = set(pages_by_rank.values())
        assert sorted(pages_by_rank) == list(range(1, 11)) and len(pages) == 10
        assert pages <= editor_counts.keys() - train_pages[user]
        hits += len(pages & test_pages[user])
        candidates = [page for page in popular if page not in train_pages[user]]
        popular_hits += len(test_pages[user].intersection(candidates[:10]))
    assert hits >= 2 * popular_hits > 0


def test_recommends_remaining_pages_when_user_edited_nearly_all(spark):
    ann_edits = [event(title=f"P{number}") for number in range(1500)]
    bo_edits = [event(title=f"P{number}", user="Bo") for number in range(1500)]
    other_edits = [
        event(domain="", title=title, user=f"Lone{title}") for title in ("x", "y")
    ]
    edits = human_page_edits(make_events_df(spark, ann_edits + bo_edits + other_edits))
    expected = [
        (user, *page) for user in ("Ann", "Bo") for page in [(1, "", "x"), (2, "", "y")]
    ]
    assert_same_rows(recommend_pages(edits), expected)


def test_recommendations_do_not_shuffle_one_row_per_candidate(spark):
    user = floor(col("id") / 3)
    edit_index = col("id") % 3
    columns = {"user": user, "domain": edit_index, "title": pmod(F.hash("id"), lit(60))}
    edits = spark.range(3000).select(
        *(v.cast("string").alias(name) for name, v in columns.items())
    )
    rows, shuffle_counts = collect_with_metric(
        lambda: recommend_pages(edits, 20), "shuffleRecordsWritten"
    )
    assert len(rows) == 1000 * 20
    assert max(shuffle_counts) < 2 * len(rows)


def test_stories_are_separated_and_merged_across_languages(spark):
    def make_burst(hour, domain, title, comment):
        fields = {"title": title, "comment": comment}
        return [
            event(at(hours=hour, minutes=9 * n), domain, user=f"{domain}{n}", **fields)
            for n in range(4)
        ]

    rng = random.Random(1)
    background = [
        event(
            at(minutes=rng.randrange(10_000)),
            title=f"P{n}",
            user=f"U{n}",
            comment="the update",
        )
        for n in range(1500)
    ]
    always_busy = [
        edit
        for hour in range(168)
        for domain in ("en", "de")
        for edit in make_burst(hour, domain, "Sandbox", None)
    ]
    eruption = make_burst(30, "en", "Volcano", "the Zorbak update") + make_burst(
        30, "de", "Vulkan", "ZORBAK"
    )
    cup_final = make_burst(30, "en", "Cup final", "the goal") + make_burst(
        30, "fr", "Cup_Final", "but"
    )
    cup_replay = make_burst(90, "en", "Cup final", "") + make_burst(
        90, "fr", "Cup final", ""
    )
    single_domain = make_burst(60, "en", "Village fair", "stalls") + [{}]
    events = make_events_df(
        spark,
        background + always_busy + eruption + cup_final + cup_replay + single_domain,
    )

    def make_story_row(title, domain, hour, terms):
        start = SPLIT + timedelta(hours=hour)
        return (domain, title, start, start + timedelta(minutes=27), 2, 2, 8, 8, terms)

    assert_same_rows(
        detect_stories(events),
        [
            make_story_row("Vulkan", "de", 30, "zorbak"),
            make_story_row("Cup final", "en", 30, "but, goal"),
            make_story_row("Cup final", "en", 90, ""),
        ],
    )


def test_injected_vandals_rank_highest_in_review_queue(spark):
    """The spam in this test is synthetic."""

    def make_edits(user, count, gap_seconds, comment="fix {n}", domain="a.example"):
        return [
            event(
                at(seconds=gap_seconds * n),
                domain.format(n=n),
                user=user,
                comment=comment.format(n=n),
            )
            for n in range(count)
        ]

    normal_edits = [
        edit for user in range(60) for edit in make_edits(f"U{user}", 1 + user % 6, 600)
    ]
    redelivered = make_edits("Echo", 1, 600) * 50
    vandal_edits = (
        make_edits("Racer", 30, 1)
        + make_edits("Roamer", 9, 600, domain="w{n}.example")
        + make_edits("Seller", 6, 600, "CHEAPEST at https://shop.example")
    )
    unscored = [event(user="Flagged", bot=True), event(user=None), {}]
    events = make_events_df(
        spark, normal_edits + redelivered + vandal_edits + unscored + [event(dt=None)]
    )
    queue = unusual_editor_scores(events).orderBy(desc("score")).collect()
    assert len(queue) == 65 and all(math.isfinite(row.score) for row in queue)
    assert {(row.user_name, row.main_reason) for row in queue[:3]} == {
        ("Racer", "pace"),
        ("Roamer", "reach"),
        ("Seller", "summaries"),
    }
    assert [row.score for row in queue if row.user_name == "Echo"] == [0]


def test_steady_high_volume_editor_is_not_an_outlier(spark):
    def make_edits(user, count):
        return [
            event(
                at(hours=n),
                user=user,
                title=f"P{n}",
                comment=f"fix {n}" if n % 4 else "",
            )
            for n in range(count)
        ]

    normal_edits = [
        edit for user in range(40) for edit in make_edits(f"U{user}", 1 + user % 5)
    ]
    scores = unusual_editor_scores(
        make_events_df(spark, normal_edits + make_edits("Veteran", 500))
    )
    assert scores.where(col("user_name") == "Veteran").first().score == 0
