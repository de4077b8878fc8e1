"""Resolution of page rename chains to their final titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
)

from changeloom.functions.events import has_page
from changeloom.functions.payloads import may_contain_word
from changeloom.functions.times import HOUR, to_micros
from changeloom.operators.parse import parse_events
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import ScratchSpace, materialize
from changeloom.plans.ordered import with_running_aggregate
from changeloom.schema import LOG_FIELDS, PAGE_KEY, project_event_schema, extend_schema

_MOVE_COLUMNS = (*PAGE_KEY, "moved_at", "target")


def page_moves(records: DataFrame) -> DataFrame:
    """Extract distinct moves from topic records as ``(domain, title, moved_at, target)``."""
    schema = extend_schema(project_event_schema("meta", "type", "title"), LOG_FIELDS)
    target = col("log_params.target")
    is_move = (col("type") == "log") & (col("log_type") == "move") & target.isNotNull()
    candidates = records.filter(may_contain_word(col("value"), "move"))
    moves = with_valid_event_time(
        parse_events(candidates, schema=schema).filter(is_move & has_page())
    )
    return moves.select(*PAGE_KEY, "event_time", target).toDF(*_MOVE_COLUMNS).distinct()


def _with_successors(moves: DataFrame) -> DataFrame:
    """Add ``next_id``, the ID of the next move away from each move's target title, if any.

    This is a forward as-of join. Moves to and from a title are unioned into one timeline, and a
    running minimum in descending time order finds the next outgoing move. Outgoing moves are
    shifted one microsecond earlier so that only strictly later moves match.
    """
    move_micros = unix_micros("moved_at")
    incoming = moves.select("*", col("target").alias("place"), move_micros.alias("at"))
    outgoing = moves.select(
        "domain",
        col("title").alias("place"),
        (move_micros - 1).alias("at"),
        struct("moved_at", "target", "move_id").alias("departure"),
    )
    join_keys = ["domain", "place", "at"]
    timeline = with_running_aggregate(
        outgoing.unionByName(incoming.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.min("departure").alias("departure")),
        "next",
        "min",
        col("departure"),
        keys=["domain", "place"],
        block=-floor(col("at") / to_micros(HOUR)),
        order=[desc("at")],
    )
    successors = timeline.select(
        *join_keys, col("next.move_id").alias("next_id")
    ).dropna()
    return skew_join(incoming, successors, join_keys, "left").drop("place", "at")


def _jump_pointers(chains: DataFrame) -> DataFrame:
    chain_tail = struct("next_id", "final_title", "hops").alias("rest")
    successors = chains.select(col("move_id").alias("next_id"), chain_tail)
    extended = skew_join(chains, successors, ["next_id"]).withColumns(
        {
            "next_id": col("rest.next_id"),
            "final_title": col("rest.final_title"),
            "hops": col("hops") + col("rest.hops"),
        }
    )
    return chains.filter(isnull("next_id")).unionByName(extended.drop("rest"))


def page_rename_chains(records: DataFrame) -> DataFrame:
    """Resolve each move to its ``final_title`` and the number of ``hops`` needed to reach it.

    Uses pointer jumping: each iteration advances an unresolved chain to its successor's pointer,
    doubling the distance covered. A chain of a million moves takes twenty iterations.
    """
    with ScratchSpace(records.sparkSession) as scratch:
        moves = page_moves(records).withColumn("move_id", monotonically_increasing_id())
        initial_cols = {"final_title": col("target"), "hops": lit(1)}
        chains = _with_successors(scratch.keep(moves)).withColumns(initial_cols)
        chains, unresolved = scratch.keep_measuring(chains, count("next_id"))
        while unresolved:
            prev_chains = chains
            chains, unresolved = scratch.keep_measuring(
                _jump_pointers(prev_chains), count("next_id")
            )
            scratch.release(prev_chains)
        return materialize(chains.select(*_MOVE_COLUMNS, "final_title", "hops"))
