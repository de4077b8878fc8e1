"""Heavy-hitter detection for page edits using a fixed number of counters.

Implements the Misra-Gries summary, merged batch by batch as in Agarwal et al., "Mergeable
Summaries" (2012). With k counters and N edits, it never overestimates a count and underestimates
by at most N / (k + 1), regardless of input order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    nvl2,
    sort_array,
    struct,
    zeroifnull,
)

from changeloom.functions.events import domain, has_page, is_edit
from changeloom.lifecycle import job
from changeloom.schema import PAGE_KEY
from changeloom.sources.database import Database
from changeloom.sources.topics import Topic
from changeloom.streaming.live import VERSION_RETENTION, LiveTable
from changeloom.streaming.runner import EVERY_MINUTE, TriggerPolicy

MAX_COUNTERS = 4000


def merge_counters(summary: DataFrame, edits: DataFrame, counters: int) -> DataFrame:
    """Merge a batch of ``edits`` into ``summary`` and prune it to at most ``counters`` pages.

    The row with a null page key holds the grand total. It has the largest count, so it is never
    pruned. The largest evicted count is subtracted from every retained page counter.
    """
    batch_counts = edits.groupingSets([PAGE_KEY, []], *PAGE_KEY).agg(
        count("*").alias("edits")
    )
    max_evicted_count = zeroifnull(get("largest", counters + 1)["edits"])
    return (
        batch_counts.unionByName(summary)
        .groupBy(*PAGE_KEY)
        .agg(F.sum("edits").alias("edits"))
        .orderBy(desc("edits"), *PAGE_KEY)
        .limit(counters + 2)
        .agg(
            sort_array(collect_list(struct("edits", *PAGE_KEY)), asc=False).alias(
                "largest"
            )
        )
        .withColumn("overflow", max_evicted_count)
        .select("overflow", inline("largest"))
        .select(
            *PAGE_KEY, (col("edits") - nvl2("title", "overflow", lit(0))).alias("edits")
        )
        .filter(col("edits") > 0)
    )


@job
def run_heavy_pages(
    topic: Topic,
    database: Database,
    target_table: str,
    checkpoint_base: str,
    cadence: TriggerPolicy = EVERY_MINUTE,
    counters: int = MAX_COUNTERS,
) -> None:
    """Maintain the counters in ``target_table``, the only state kept between micro-batches."""
    live_table = LiveTable(topic, database, target_table, checkpoint_base, cadence)
    edits = live_table.events("meta", "type", "title").filter(is_edit() & has_page())
    pages = edits.select(domain(), "title")
    summary = database.file_table(target_table)

    def merge_batch(batch_df: DataFrame, load_key: str) -> None:
        summary.replace(merge_counters(summary.read(), batch_df, counters), load_key)
        summary.expire(VERSION_RETENTION)

    summary.create(pages.withColumn("edits", lit(0).cast("long")).schema)
    live_table.for_each_batch(pages, merge_batch)


def heavy_pages(summary: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return pages whose estimated count, a lower bound, is at least ``min_share`` of all edits."""
    total_edits = summary.agg(F.max("edits")).scalar()
    return (
        summary.filter(col("title").isNotNull())
        .select(
            *PAGE_KEY,
            col("edits").alias("estimated_edits"),
            total_edits.alias("total_edits"),
        )
        .filter(col("estimated_edits") >= min_share * col("total_edits"))
    )
