"""A Bloom filter of event ids, stored as a table so that it can scale beyond a single machine.

Each id sets a few bits within a single 64-bit word (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building the filter is therefore a group-by on the word, and
a membership test is one join. At four ids per word, the false positive rate is about 0.4%.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from changeloom.functions.events import event_id, has_id
from changeloom.operators.parse import parse_events
from changeloom.plans.joins import skew_join
from changeloom.schema import POSITION_KEY, project_event_schema

IDS_PER_WORD = 4
BITS_PER_ID = 6


def _word_index(num_words: int) -> Column:
    return pmod(xxhash64("meta_id"), lit(num_words))


def _bit_mask() -> Column:
    id_hash = xxhash64("meta_id", lit("bits"))
    bit_positions = (
        shiftright(id_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_ID)
    )
    one = lit(1).cast("long")
    return reduce(
        lambda mask, position: mask.bitwiseOR(
            call_function("shiftleft", one, position)
        ),
        bit_positions,
        lit(0),
    )


def build_seen_filter(events: DataFrame) -> DataFrame:
    """Build a Bloom filter of event ids with one row per non-zero word.

    The columns are ``word`` (index), ``bits`` (bitmap) and ``words`` (filter length in words).
    """
    event_ids = events.filter(has_id()).select(event_id())
    num_words = (
        event_ids.agg(approx_count_distinct("meta_id")).first()[0] // IDS_PER_WORD + 1
    )
    return (
        event_ids.groupBy(_word_index(num_words).alias("word"))
        .agg(bit_or(_bit_mask()).alias("bits"))
        .withColumn("words", lit(num_words).cast("long"))
        .sortWithinPartitions("word")
    )


def screen_records(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Test each record that has an event id against the Bloom filter ``seen``.

    ``maybe_seen`` can be a false positive, but never a false negative.
    """
    first_row = seen.select("words").first()
    events = parse_events(records, POSITION_KEY, project_event_schema("meta")).filter(
        has_id()
    )
    probes = events.select(*POSITION_KEY, event_id()).withColumns(
        {"word": _word_index(first_row.words if first_row else 1), "mask": _bit_mask()}
    )
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return skew_join(probes, seen, ["word"], "left").select(
        *POSITION_KEY, "meta_id", all_bits_set.alias("maybe_seen")
    )
