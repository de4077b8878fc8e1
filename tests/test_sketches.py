"""Tests that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_estimate,
    length,
    lit,
    sequence,
)
from changeloom.sketches import queries
from changeloom.sketches.distinct import daily_sketches
from changeloom.sketches.seen import build_seen_filter
from changeloom.sources.dataset import Dataset
from tests.support import event, make_events_df, collect_rows, sql_rows

EXACT_PERIODS_SQL = """-- uses: raw_events
SELECT domain, period, period_start, count(*), count(DISTINCT "user"), count(DISTINCT title)
FROM (
    SELECT *, unnest(['day', 'week', 'all']) AS period,
           unnest([event_day, date_trunc('week', event_day)::DATE, NULL]) AS period_start
    FROM raw_events
    WHERE type = 'edit' AND event_time IS NOT NULL AND domain IS NOT NULL
)
GROUP BY ALL
"""
LAGS_SQL = """-- uses: topic_events
SELECT domain, epoch_us(record_time) - epoch_us(event_time) AS lag
FROM topic_events WHERE event_time IS NOT NULL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, data_dir):
    exact = {row[:3]: row[3:] for row in sql_rows(EXACT_PERIODS_SQL, data_dir)}
    actual = collect_rows(queries.approx_distinct_rollup(spark, data_dir))
    assert len(actual) == len(exact)
    for row in actual:
        edit_count, *distinct_counts = exact[row[:3]]
        assert row[3] == edit_count
        assert list(row[4:]) == pytest.approx(distinct_counts, rel=0.03)


def test_sketch_is_small_and_distinguishes_empty_string_from_null(spark):
    page_numbers = explode(sequence(lit(1), lit(100_000)))
    events = make_events_df(
        spark, [event(user=""), event(user=None, domain="b.example")]
    )
    events = events.withColumn("n", page_numbers).withColumn(
        "title", col("n").cast("string")
    )
    sketches = daily_sketches(events).orderBy("domain")
    assert collect_rows(sketches.select(hll_sketch_estimate("editors"))) == [(1,), (0,)]
    assert sketches.agg(F.max(length("pages"))).first()[0] < 17_000


def test_lag_quantiles(spark, data_dir):
    lags = defaultdict(list)
    for domain, lag in sql_rows(LAGS_SQL, data_dir):
        lags[domain].append(lag // 1000)
    actual = collect_rows(queries.approx_lag_quantiles(spark, data_dir))
    assert len(actual) == len(lags)
    for domain, count, min_lag, *estimates, max_lag in actual:
        sorted_lags = sorted(lags[domain])
        assert (count, min_lag, max_lag) == (
            len(sorted_lags),
            sorted_lags[0],
            sorted_lags[-1],
        )
        tolerance = 0.0001 * count + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(sorted_lags, estimate) + 1
            max_rank = bisect_right(sorted_lags, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_seen_filter_uses_under_four_bytes_per_id(spark, database, large_dir):
    changes = Dataset(spark, large_dir).stream_changes()
    database.table("seen").replace(build_seen_filter(changes))
    assert database.table("seen").size_bytes() < 4 * changes.count()
