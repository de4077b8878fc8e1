"""Ingestion lag between event time and arrival on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from changeloom.functions.times import MILLISECOND, whole_units_between
from changeloom.operators.parse import parse_events
from changeloom.operators.timeline import with_valid_event_time
from changeloom.schema import project_event_schema

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of lag per domain, in milliseconds.

    Each estimate is an observed lag with a relative rank error of at most ``1 / accuracy``.
    """
    lag_ms = whole_units_between("event_time", "record_time", MILLISECOND)
    quantiles = percentile_approx("lag", list(_QUANTILES.values()), accuracy)
    return (
        with_valid_event_time(
            parse_events(records, ["record_time"], project_event_schema("meta"))
        )
        .withColumn("lag", lag_ms)
        .groupBy("domain")
        .agg(
            count("*").alias("records"),
            F.min("lag").alias("min_ms"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("lag").alias("max_ms"),
        )
    )
