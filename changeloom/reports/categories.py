"""Reports on edit activity by page category.

A heavily edited page can be in many categories, so edits are never joined directly to categories.
Instead, each timestamp gets an edit offset (``place``), the number of earlier edits to the page.
A page's edits for one category and day are then represented as *segments*: offset ranges
``[start, stop)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    getbit,
    greatest,
    isnull,
    lag,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    sort_array,
    stack,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from changeloom.functions.events import has_page, is_edit
from changeloom.functions.times import MINUTE, time_bucket_index
from changeloom.operators.timeline import with_valid_event_time
from changeloom.plans.joins import skew_join
from changeloom.plans.lineage import materialize
from changeloom.plans.ordered import (
    filter_by_predecessors,
    number_block,
    with_running_aggregate,
)
from changeloom.schema import PAGE_KEY

_CATEGORY_DAY_KEY = ["event_day", "domain", "category"]
_PAGE_DAY_KEY = [*PAGE_KEY, "event_day"]
_SEGMENT_KEY = [*_PAGE_DAY_KEY, "start", "stop"]
# Segments with fewer edits than this have their editors enumerated separately for each category.
_LARGE_SEGMENT_THRESHOLD = 128
# Matches the summary of a category membership change. The page title ends at the first "]]".
_CATEGORY_CHANGE_PATTERN = r"(?s)\A(?>\[\[:(.*?)\]\]) (filed here|taken out)"


def extract_category_changes(events: DataFrame) -> DataFrame:
    """Return one change per page, category and timestamp. A removal (``taken_out``) wins ties."""
    page_title, action = (
        regexp_extract("comment", _CATEGORY_CHANGE_PATTERN, group) for group in (1, 2)
    )
    return (
        with_valid_event_time(
            events.filter((col("type") == "categorize") & has_page() & (action != ""))
        )
        .groupBy(
            "domain",
            page_title.alias("member"),
            col("title").alias("category"),
            "event_time",
        )
        .agg(bool_or(action == "taken out").alias("taken_out"))
        .withColumnRenamed("member", "title")
    )


def _index_page_timestamps(edits: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the edit offset (``place``) at each edit or category change timestamp of a page."""
    timestamps = edits.unionByName(changes, allowMissingColumns=True).groupBy(
        *PAGE_KEY, "event_time"
    )
    timestamps = timestamps.agg(zeroifnull(F.sum("count")).alias("count"))
    block = time_bucket_index("event_time", MINUTE)
    running_counts = with_running_aggregate(
        timestamps,
        "place",
        "sum",
        col("count"),
        keys=PAGE_KEY,
        block=block,
        order=["event_time"],
    )
    return running_counts.select(
        *PAGE_KEY, "event_time", (col("place") - col("count")).alias("place")
    )


def _build_membership_segments(edits: DataFrame, changes: DataFrame) -> DataFrame:
    """Split each continuous category membership of a page into one segment per day with edits."""
    keys = [*PAGE_KEY, "category"]
    block = time_bucket_index("event_time", MINUTE)
    is_transition = col("taken_out") != coalesce("previous_1.taken_out", lit(True))
    transitions = filter_by_predecessors(
        changes,
        is_transition,
        keys=keys,
        order=["event_time", "taken_out"],
        blocks=[block],
    )
    with_reverse_key = transitions.withColumn("age", -unix_micros("event_time"))
    memberships = filter_by_predecessors(
        with_reverse_key,
        ~col("taken_out"),
        keys=keys,
        order=["age", "place"],
        blocks=[-block],
    )
    day_bounds = F.min("place").alias("start"), (F.min("place") + F.sum("count")).alias(
        "stop"
    )
    overlap = {
        "start": greatest("start", "place"),
        "stop": least("stop", "previous_1.place"),
    }
    segments = skew_join(
        memberships, edits.groupBy(*_PAGE_DAY_KEY).agg(*day_bounds), PAGE_KEY
    ).withColumns(overlap)
    return segments.filter(col("start") < col("stop")).select(*_SEGMENT_KEY, "category")


def _binary_prefixes(col_name: str, bit: int, bound: Column) -> Column:
    """Return the binary prefixes of ``col_name`` that precede each bit equal to ``bit``.

    Only positions within the bit length of ``bound`` are considered. If a < b, then a's prefixes
    for bit 0 and b's prefixes for bit 1 have exactly one in common; otherwise they have none.
    """
    bit_positions = sequence(lit(0), length(F.bin(bound)) - 1)
    return transform(
        F.filter(bit_positions, lambda pos: getbit(col_name, pos) == bit),
        lambda pos: concat_ws(
            "/", pos, call_function("shiftright", col(col_name), pos + 1)
        ),
    )


def _count_segment_editors(segments: DataFrame, user_edits: DataFrame) -> DataFrame:
    """Count distinct ``editors`` for each of the unique ``segments`` without enumerating them.

    Counts the rows in a segment whose user's previous edit, if any, precedes the segment start.
    Each such row shares exactly one binary prefix with the start, so the distinct count can be
    derived from running counts per prefix.
    """
    previous_offset = col("previous")
    first_edit_prefix = array(lit(""))
    user_window = Window.partitionBy(*_PAGE_DAY_KEY, "user").orderBy("place")
    repeat_prefixes = _binary_prefixes(
        "previous", 0, previous_offset.bitwiseXOR(col("place"))
    )
    prefixes = when(previous_offset.isNull(), first_edit_prefix).otherwise(
        repeat_prefixes
    )
    prefix_counts = (
        skew_join(
            user_edits,
            segments.select(*_PAGE_DAY_KEY).distinct(),
            _PAGE_DAY_KEY,
            "left_semi",
        )
        .withColumn("previous", lag("place").over(user_window))
        .select(*_PAGE_DAY_KEY, "place", explode(prefixes).alias("branch"))
        .groupBy(*_PAGE_DAY_KEY, "place", "branch")
        .count()
    )
    prefixes = concat(first_edit_prefix, _binary_prefixes("start", 1, col("start")))
    endpoints = stack(lit(2), "start", lit(-1), "stop", lit(1)).alias("place", "sign")
    range_queries = segments.withColumn("branch", explode(prefixes)).select(
        "*", endpoints
    )
    running_counts = with_running_aggregate(
        range_queries.unionByName(prefix_counts, allowMissingColumns=True),
        "before",
        "sum",
        zeroifnull("count"),
        keys=[*_PAGE_DAY_KEY, "branch"],
        block=number_block("place"),
        order=["place", isnull("sign")],
    )
    editor_count = F.sum(col("sign") * col("before")).alias("editors")
    return (
        running_counts.filter(col("sign").isNotNull())
        .groupBy(*_SEGMENT_KEY)
        .agg(editor_count)
    )


def _find_additional_editors(
    segments: DataFrame, user_edits: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the users per ``keys`` who edited in ``segments`` but not in the ``main`` segment."""
    offset = col("place")
    first_block, last_block = (
        floor(bound / _LARGE_SEGMENT_THRESHOLD)
        for bound in (col("start"), col("stop") - 1)
    )
    segment_blocks = segments.withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    edit_blocks = user_edits.withColumn(
        "block", floor(offset / _LARGE_SEGMENT_THRESHOLD)
    )
    candidates = skew_join(segment_blocks, edit_blocks, [*_PAGE_DAY_KEY, "block"])
    candidates = candidates.filter((col("start") <= offset) & (offset < col("stop")))
    candidates = candidates.select(
        *keys, "user", "main.title", "main.start", "main.stop"
    ).distinct()
    keys_match = [
        col(f"listed.{name}") == col(f"visit.{name}")
        for name in [*_PAGE_DAY_KEY, "user"]
    ]
    in_main_segment = [*keys_match, col("start") <= offset, offset < col("stop")]
    additional_editors = candidates.alias("listed").join(
        user_edits.alias("visit"), in_main_segment, "left_anti"
    )
    return additional_editors.select(*keys, "user")


def _count_category_editors(segments: DataFrame, user_edits: DataFrame) -> DataFrame:
    """Return partial ``editors`` counts that sum to the distinct count per category and day.

    A category's set of large segments (its ``core``) is hashed and processed once for all
    categories that share it. Editors of the largest (``main``) segment are counted without being
    enumerated, and the other segments contribute only editors not already counted.
    """
    size = col("stop") - col("start")
    core_key = ["event_day", "domain", "core"]
    segment = struct(size.alias("size"), "title", "start", "stop")
    large_segments = segments.filter(size >= _LARGE_SEGMENT_THRESHOLD)
    small_segments = segments.filter(size < _LARGE_SEGMENT_THRESHOLD)
    core_hash = sha2(to_json(sort_array(collect_list(segment))), 256)
    cores = materialize(
        large_segments.groupBy(*_CATEGORY_DAY_KEY).agg(
            core_hash.alias("core"), F.max(segment).alias("main")
        )
    )
    main_segments = cores.select(*_CATEGORY_DAY_KEY, "main.*")
    main_counts = skew_join(
        main_segments,
        _count_segment_editors(
            main_segments.select(*_SEGMENT_KEY).distinct(), user_edits
        ),
        _SEGMENT_KEY,
    )

    other_segments = (
        skew_join(large_segments, cores, _CATEGORY_DAY_KEY)
        .filter(segment != col("main"))
        .drop("category")
        .distinct()
    )
    core_editors = materialize(
        _find_additional_editors(other_segments, user_edits, core_key)
    )
    non_core_editors = _find_additional_editors(
        skew_join(small_segments, cores, _CATEGORY_DAY_KEY, "left"),
        user_edits,
        [*_CATEGORY_DAY_KEY, "core"],
    )
    non_core_editors = non_core_editors.join(
        core_editors, [*core_key, "user"], "left_anti"
    )
    editor_count = count("*").alias("editors")
    core_counts = skew_join(
        cores, core_editors.groupBy(*core_key).agg(editor_count), core_key
    ).select(*_CATEGORY_DAY_KEY, "editors")
    return (
        non_core_editors.groupBy(*_CATEGORY_DAY_KEY)
        .agg(editor_count)
        .union(core_counts)
        .union(main_counts.select(*_CATEGORY_DAY_KEY, "editors"))
    )


def category_activity(events: DataFrame) -> DataFrame:
    """Count edits, pages and editors per category and day, using membership as of each edit.

    Counts are exact. An edit counts once per category, however often the page was added or removed.
    """
    changes = materialize(extract_category_changes(events))
    edits = with_valid_event_time(events.filter(is_edit() & has_page()))
    edits = skew_join(
        edits, changes.select(*PAGE_KEY).distinct(), PAGE_KEY, "left_semi"
    )
    edits = materialize(edits.groupBy(*_PAGE_DAY_KEY, "event_time", "user").count())
    offsets = materialize(_index_page_timestamps(edits, changes))
    join_keys = [*PAGE_KEY, "event_time"]
    edits = materialize(skew_join(edits, offsets, join_keys).drop("event_time"))
    segments = materialize(
        _build_membership_segments(edits, skew_join(changes, offsets, join_keys))
    )
    editor_counts = _count_category_editors(
        segments, edits.filter(col("user").isNotNull()).drop("count")
    )
    return (
        segments.unionByName(editor_counts, allowMissingColumns=True)
        .groupBy(*_CATEGORY_DAY_KEY)
        .agg(
            F.sum(col("stop") - col("start")).alias("edit_count"),
            count_distinct("title").alias("pages"),
            zeroifnull(F.sum("editors")).alias("editors"),
        )
    )
