"""Table maintenance: compaction, retention, schema evolution and redaction.

Stop the stream that writes to the table first. A restarted ingest uses the new layout and schema.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnull,
    lit,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from changeloom.functions.events import event_id, event_time, has_id
from changeloom.functions.times import timestamp_literal, utc_date
from changeloom.lifecycle import job
from changeloom.plans.joins import (
    skew_join,
    skew_join_salting_nulls,
    broadcast_if_small,
    estimate_row_bytes,
)
from changeloom.plans.lineage import ScratchSpace, materialize_with_metric
from changeloom.schema import SIZE_FIELDS
from changeloom.sources.database import Database
from changeloom.sources.file_tables import FileTable
from changeloom.sources.keyed import KeyedTable
from changeloom.sources.storage import StoragePath, NumberedEntries

TARGET_FILE_BYTES = 256 << 20
TARGET_TASK_BYTES = 256 << 20

# Fields that a wiki can hide retroactively, and the placeholder that the feed may send instead.
REDACTABLE_FIELDS = ("comment", "user")
HIDDEN_TEXT = "(hidden)"


def _row_position_hash() -> Column:
    """Hash the Parquet file path and row index: a retry-safe salt that spreads identical rows."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")


@job
def compact_by_day(
    database: Database,
    table: str,
    file_bytes: int = TARGET_FILE_BYTES,
    task_bytes: int = TARGET_TASK_BYTES,
) -> None:
    """Rewrite the table partitioned by ``event_day``, in files of up to about ``file_bytes``.

    Each day gets as many files as its share of the rows calls for, and each file a task of its own.
    A day gets more files where a task would otherwise read and sort over about ``task_bytes`` of
    uncompressed rows, so raise both settings for larger files. Rows without an event time are kept
    under a null day. No row changes.
    """
    raw = database.file_table(table)
    events = raw.read()
    event_day = utc_date(event_time())
    daily_stats = events.groupBy(event_day.alias("sized_day")).agg(
        count("*").alias("count"), F.sum(estimate_row_bytes(events)).alias("bytes")
    )
    day_sizes, total_rows = materialize_with_metric(daily_stats, F.sum("count"))
    table_bytes = max(raw.size_bytes(), 1)
    rows_per_file = max((total_rows or 0) * file_bytes // table_bytes, 1)
    files_needed = greatest(col("count") / rows_per_file, col("bytes") / task_bytes)
    file_plan = day_sizes.select("sized_day", ceil(files_needed).alias("files"))
    first_task = F.sum("files").over(Window.orderBy("sized_day")) - col("files")
    file_plan, num_tasks = materialize_with_metric(
        file_plan.withColumn("first_task", first_task), F.sum("files")
    )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        join_condition = col("event_day").eqNullSafe(col("sized_day"))
        partition_id = zeroifnull(col("first_task") + pmod("spread", "files")).cast(
            "int"
        )
        return (
            df.withColumns({"event_day": event_day, "spread": _row_position_hash()})
            .join(broadcast_if_small(file_plan), join_condition, "left")
            .withColumn("spread", partition_id)
            .repartitionById(num_tasks or 1, "spread")
            .drop("spread", *file_plan.columns)
            .sortWithinPartitions("event_day", "type", "meta.domain", "meta.dt")
        )

    raw.rewrite(
        repartition_and_sort, partition_by=["event_day"], rows_per_file=rows_per_file
    )


@job
def archive_old_events(
    database: Database, table: str, export_folder: str, cutoff: datetime
) -> None:
    """Move events older than ``cutoff`` to JSON Lines files partitioned by event day.

    The backfill job can restore the files losslessly. Rows without an event time are retained.
    Rows are deleted only after the export completes, and reruns do not export them again. Days or
    loads with no expired events are not rewritten. A transactional catalog deletes the rows
    natively; in that case, retry a failed run before anything else writes to the table.
    """
    raw = database.table(table)
    is_expired = coalesce(event_time() < timestamp_literal(cutoff), lit(False))
    if "event_day" in raw.read().columns:
        # This predicate is redundant, but it enables partition pruning for the export.
        is_expired &= col("event_day") <= utc_date(timestamp_literal(cutoff))
    export_path = StoragePath(database.spark, export_folder)
    export_path.make_folder()

    def export_and_drop_expired(df: DataFrame) -> DataFrame:
        _export_events(df.filter(is_expired), export_path, raw.generation())
        return df.filter(~is_expired)

    if isinstance(raw, FileTable):
        raw.rewrite(export_and_drop_expired, raw.stored().filter(is_expired))
    else:
        completed_runs = NumberedEntries(export_path / f"_finished-{raw.name}")
        run_no = completed_runs.last() + 1
        _export_events(
            raw.read().filter(is_expired), export_path, f"{raw.name}-run-{run_no}"
        )
        raw.delete(is_expired)
        completed_runs.entry(run_no).touch()


def _list_files_since(day_folder: StoragePath, generation: str) -> list[str]:
    """List the files added to ``day_folder`` since the first export attempt for ``generation``."""
    manifest = day_folder / f"_before-{generation}"
    file_names = day_folder.names("part-*")
    if not manifest.exists():
        manifest.create_text("\n".join(file_names))
    return [
        (day_folder / name).path
        for name in {*file_names} - {*manifest.read_text().split("\n")}
    ]


def _export_events(events: DataFrame, folder: StoragePath, generation: str) -> None:
    """Append ``events`` from the given table ``generation`` to the JSON Lines archive.

    Skips events already exported by a run that failed before it modified the table.
    """
    json_lines = events.select(
        to_json(struct(*events.drop("event_day").columns)).alias("value"),
        utc_date(event_time()).alias("event_day"),
    )
    partitions = (
        json_lines.select(concat(lit("event_day="), "event_day")).distinct().collect()
    )
    if exported_files := [
        path
        for (name,) in partitions
        for path in _list_files_since(folder / name, generation)
    ]:
        reader = events.sparkSession.read.schema(json_lines.schema).option(
            "basePath", folder.path
        )
        json_lines = json_lines.exceptAll(reader.text(exported_files))
    writer = json_lines.hint("rebalance", "event_day").write.partitionBy("event_day")
    writer.mode("append").text(folder.path)


@job
def fold_log(database: Database, table: str) -> None:
    """Compact the changelog of a live keyed table to one entry per key."""
    KeyedTable(f"{database.name}.{table}", database.file_table(f"{table}_log")).fold()


@job
def widen_table(
    database: Database, table: str, columns: StructType = SIZE_FIELDS
) -> None:
    """Add payload fields to the table schema without rewriting existing rows.

    The new columns are null for existing rows. Ingests and backfills populate them once restarted.
    """
    database.table(table).add_columns(columns)


def _is_hidden(field: str) -> Column:
    return isnull(field) | (col(field) == HIDDEN_TEXT)


def find_exposed_events(events: DataFrame) -> DataFrame:
    """Return event ids with their ``exposed`` fields: hidden in one copy but visible in another."""

    def name_if_exposed(field: str) -> Column:
        return when(bool_or(_is_hidden(field)) & bool_or(~_is_hidden(field)), field)

    return (
        events.filter(has_id())
        .groupBy(event_id())
        .agg(
            array_compact(array(*map(name_if_exposed, REDACTABLE_FIELDS))).alias(
                "exposed"
            )
        )
        .filter(size("exposed") > 0)
    )


def _needs_redaction(field: str) -> Column:
    return array_contains("exposed", field) & ~_is_hidden(field)


def _any_field_needs_redaction() -> Column:
    return greatest(*map(_needs_redaction, REDACTABLE_FIELDS))


def _redacted_columns() -> dict[str, Column]:
    return {
        field: when(_needs_redaction(field), None).otherwise(col(field))
        for field in REDACTABLE_FIELDS
    }


def _redact_files(raw: FileTable, exposed_events: DataFrame) -> None:
    def redact(df: DataFrame) -> DataFrame:
        keyed = df.select("*", event_id(), _row_position_hash().alias("place"))
        joined = skew_join_salting_nulls(keyed, exposed_events, "meta_id", col("place"))
        redacted = joined.withColumns(_redacted_columns()).select(*df.columns)
        return (
            redacted.hint("rebalance", "event_day")
            if "event_day" in df.columns
            else redacted
        )

    matched_rows = skew_join(
        raw.stored().filter(has_id()).select("*", event_id()),
        exposed_events,
        ["meta_id"],
    )
    raw.rewrite(redact, matched_rows.filter(_any_field_needs_redaction()))


@job
def redact_hidden_fields(database: Database, table: str) -> None:
    """Redact edit summaries and user names that a wiki hid after they were ingested.

    A wiki hides a field by resending the event without it, but earlier copies still contain the
    value. Those values are set to null; no rows are deleted and counts are unchanged. Transactional
    catalogs use a single merge. File tables rewrite only the affected days or loads, and the text
    is permanently erased once the old folders, listed by ``superseded``, are deleted.
    """
    raw = database.table(table)
    with ScratchSpace(database.spark) as scratch:
        exposed_events = scratch.keep(find_exposed_events(raw.read()))
        if isinstance(raw, FileTable):
            _redact_files(raw, broadcast_if_small(exposed_events))
        else:
            merge_writer = exposed_events.mergeInto(
                raw.sql_name, col("meta.id") == col("meta_id")
            )
            merge_writer.whenMatched(_any_field_needs_redaction()).update(
                _redacted_columns()
            ).merge()
