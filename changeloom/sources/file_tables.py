"""Parquet and ORC file tables with atomic commits.

The table name refers to a view over one *version* in a partitioned external table. Each partition
is a *piece*: a directory produced by a single write. An append adds its pieces to the version with
one ``ALTER TABLE``. An overwrite registers a new version, which may share pieces with the old one,
and then redefines the view. Files are never moved, and appends avoid a full table listing.
"""

from __future__ import annotations

import json
import time
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changeloom.schema import extend_schema
from changeloom.sources.loads import LoadStore, generate_load_key
from changeloom.sources.storage import StoragePath, NumberedEntries, TempFolder
from changeloom.sources.tables import CatalogTable, quoted, to_sql_literal
from changeloom.streaming.runner import TriggerPolicy, start_foreach_batch

PIECE_COL = "_piece"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Version:
    """Manifest of a table version: its schema, partitioning and initial ``pieces``."""

    schema: StructType
    partition_by: Sequence[str] = ()
    pieces: Sequence[str] = ()
    load_key: str | None = None
    number: int = 0

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> _Version:
        fields = json.loads(text)
        return cls(**fields | {"schema": StructType.fromJson(fields["schema"])})


class FileTable(CatalogTable):
    """A file-based table under ``root`` with atomic, idempotent writes.

    A write that fails at any step is invisible to readers. A write with a ``load_key`` is applied
    only once, so micro-batch replays and reruns are safe. A manifest per version allows the table
    to be re-registered in a non-persistent catalog. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, name: str, table_format: str, root: str):
        super().__init__(spark, name, table_format)
        self.root = StoragePath(spark, root)
        self._loads, self._notes = LoadStore(self.root / "loads"), NumberedEntries(
            self.root / "versions"
        )
        self._version: _Version | None = None
        self._all_loads_shown = False
        self._own_pieces: dict[str, TempFolder] = {}
        self._retired: list[tuple[float, _Version]] = []

    def exists(self) -> bool:
        return self._current() is not None or super().exists()

    def read(self) -> DataFrame:
        return (
            self.spark.read.table(self.sql_name) if self._current() else super().read()
        )

    def stored(self) -> DataFrame:
        """Read the current rows with ``PIECE_COL`` and access to the file ``_metadata`` column."""
        version = self._existing()
        df = self.spark.read.table(self._store(version))
        return df.filter(col("_version") == version.number).select(
            *version.schema.names, PIECE_COL
        )

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        if self._writable() is None:
            self._commit(_Version(schema.toNullable(), partition_by))

    def append(self, df: DataFrame, load_key: str | None = None) -> None:
        """Append ``df``, matching columns by name, unless ``load_key`` is already committed."""
        self.create(df.schema)
        version = self._version
        key = load_key or generate_load_key()
        if unknown_cols := set(df.columns) - set(version.schema.names):
            raise ValueError(f"Table {self.name} has no columns {sorted(unknown_cols)}")
        if missing_cols := set(version.partition_by) - set(df.columns):
            raise ValueError(
                f"Table {self.name} is partitioned by {sorted(missing_cols)}; add them."
            )
        if load_key is None or not self.has_load(load_key):
            load_dir = self._loads.attempt(key, version.number)
            pieces = self._write(df.to(version.schema), load_dir, version.partition_by)
            self._all_loads_shown = False
            self._loads.confirm(key, load_dir.name)
            self._show(version, pieces)
            self._all_loads_shown = True

    def start_append(
        self, stream: DataFrame, checkpoint: str, cadence: TriggerPolicy
    ) -> StreamingQuery:
        self.create(stream.schema)
        return start_foreach_batch(stream, self.append, checkpoint, cadence)

    def replace(
        self,
        df: DataFrame,
        load_key: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``, unless ``load_key`` is already committed.

        ``df`` may be derived from this table.
        """
        self._writable()
        if load_key is None or not self.has_load(load_key):
            pieces = self._write(
                df, self._loads.attempt(generate_load_key(), "whole"), partition_by
            )
            self._commit(
                _Version(df.schema.toNullable(), partition_by, pieces, load_key)
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        affected_df: DataFrame | None = None,
        partition_by: Sequence[str] | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Rewrite the table with ``transform``, failing on a concurrent append to avoid data loss.

        If ``affected_df``, a subset of ``stored()``, is given, only the pieces containing its
        rows are read and rewritten.
        """
        current = self._existing()
        original_pieces = self._pieces(current)
        df = self.stored()
        unchanged_pieces = []
        if affected_df is not None:
            affected_pieces = {
                row[0] for row in affected_df.select(PIECE_COL).distinct().collect()
            }
            if not affected_pieces:
                return
            df = df.filter(col(PIECE_COL).isin(affected_pieces))
            unchanged_pieces = sorted({*original_pieces} - affected_pieces)
        df = transform(df.drop(PIECE_COL))
        partition_cols = current.partition_by if partition_by is None else partition_by
        new_pieces = self._write(
            df,
            self._loads.attempt(generate_load_key(), "whole"),
            partition_cols,
            rows_per_file,
        )
        if self._pieces(current) != original_pieces:
            raise RuntimeError(
                f"Table {self.name} was appended to during a rewrite; try again."
            )
        self._commit(
            _Version(
                df.schema.toNullable(), partition_cols, unchanged_pieces + new_pieces
            )
        )

    def delete(self, condition: Column) -> None:
        keep_condition = ~condition.eqNullSafe(True)
        self.rewrite(
            lambda df: df.filter(keep_condition), self.stored().filter(condition)
        )

    def add_columns(self, columns: StructType) -> None:
        current = self._existing()
        if (schema := extend_schema(current.schema, columns)) != current.schema:
            self._commit(_Version(schema, current.partition_by, self._pieces(current)))

    def has_load(self, load_key: str) -> bool:
        """Return whether an append or overwrite with this key has been committed."""
        current = self._current()
        return load_key in self._loads or (
            current is not None and current.load_key == load_key
        )

    def load_count(self) -> int:
        """Return the number of committed loads, which increases with every append."""
        return len(self._loads.confirmed())

    def size_bytes(self) -> int:
        """Return the total size of the current version's data files."""
        pieces = self._pieces(self._existing())
        return sum((self._loads.root / piece).size_bytes() for piece in pieces)

    def generation(self) -> str:
        """Return an identifier that changes whenever the table is overwritten or rewritten."""
        return f"{self.name}-{self._existing().number}"

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories left by earlier versions or failed writes.

        They are safe to delete while no job is running.
        """
        root = self._loads.root
        active_pieces = set(self._pieces(self._existing()))
        load_dirs = {
            path for path in root.names("*/*") if "." not in path.rpartition("/")[2]
        }
        active_loads = {piece.rpartition("/")[0] for piece in active_pieces} & load_dirs
        partition_dirs = {
            f"{load}/{name}"
            for load in active_loads
            for name in (root / load).names("*=*")
        }
        return [
            (root / path).path
            for path in sorted(
                (load_dirs | partition_dirs) - active_loads - active_pieces
            )
        ]

    def expire(self, older_than: timedelta) -> None:
        """Expire versions that this instance superseded at least ``older_than`` ago.

        Queries still reading them will fail. Only files written by this instance are deleted.
        """
        cutoff = time.monotonic() - older_than.total_seconds()
        while self._retired and self._retired[0][0] <= cutoff:
            _, version = self._retired.pop(0)
            next_version = self._retired[0][1] if self._retired else self._version
            backing_table = self._store(version)
            version_spec = f"PARTITION (_version = {version.number})"
            partitions = self.spark.sql(
                f"SHOW PARTITIONS {backing_table} {version_spec}"
            ).collect()
            pieces = {
                unquote(row[0].split("/")[1].removeprefix(f"{PIECE_COL}="))
                for row in partitions
            }
            for piece in pieces:
                self.spark.sql(
                    f"ALTER TABLE {backing_table} DROP {_partition_spec(version, piece)}"
                )
                if piece not in next_version.pieces and piece in self._own_pieces:
                    self._own_pieces.pop(piece).remove(*piece.split("/")[2:])

    def _store(self, version: _Version) -> str:
        """Return the external table name shared by versions with this schema and partitioning."""
        layout = f"{version.schema.toDDL()} {list(version.partition_by)}"
        return quoted(f"{self.name}__{zlib.crc32(layout.encode()):08x}")

    def _pieces(self, version: _Version) -> list[str]:
        loads = self._loads.confirmed(version.number)
        partition_by = version.partition_by
        return [
            *version.pieces,
            *(piece for load in loads for piece in self._cut(load, partition_by)),
        ]

    def _cut(self, load_dir: str, partition_by: Sequence[str]) -> list[str]:
        pattern = "/".join(f"{name}=*" for name in partition_by)
        return (
            self._loads.root.names(f"{load_dir}/{pattern}") if pattern else [load_dir]
        )

    def _write(
        self,
        df: DataFrame,
        load_dir: TempFolder,
        partition_by: Sequence[str],
        rows_per_file: int = 0,
    ) -> list[str]:
        writer = df.write.partitionBy(*partition_by).option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.save(load_dir.path, self._format, "append")
        pieces = self._cut(
            load_dir.path.removeprefix(f"{self._loads.root.path}/"), partition_by
        )
        if not pieces:
            load_dir.remove()
        self._own_pieces |= dict.fromkeys(pieces, load_dir)
        return pieces

    def _current(self) -> _Version | None:
        """Return the latest version, if any, registering it in the catalog when needed."""
        latest_number = self._notes.last()
        if latest_number and (
            self._version is None or self._version.number != latest_number
        ):
            version = _Version.from_json(self._notes.entry(latest_number).read_text())
            if self._shown_number() < latest_number:
                self._register(version, self._pieces(version))
            self._version = version
        return self._version

    def _writable(self) -> _Version | None:
        """Return the latest version, recovering committed loads that a crash left unregistered."""
        current = self._current()
        if current is None:
            self._shown_number()
        elif not self._all_loads_shown:
            self._register(current, self._pieces(current))
        return current

    def _existing(self) -> _Version:
        current = self._writable()
        if current is None:
            raise ValueError(f"Table {self.name} does not exist")
        return current

    def _commit(self, version: _Version) -> None:
        if (previous := self._version) and previous.load_key:
            self._loads.confirm(previous.load_key)
        version = replace(version, number=self._notes.last() + 1)
        self._notes.entry(version.number).create_text(version.to_json())
        self._register(version, version.pieces)
        self._version = version
        self._retired += [(time.monotonic(), previous)] if previous else []

    def _shown_number(self) -> int:
        """Return the catalog's version number, or 0. Raise if another table has the same name."""
        if not super().exists():
            return 0
        comment = self.spark.catalog.getTable(self.sql_name).description or ""
        location, _, version_number = comment.rpartition(" version ")
        if location != self.root.uri():
            raise ValueError(
                f"Table {self.name} exists but is not stored in {self.root.path}"
            )
        return int(version_number)

    def _show(self, version: _Version, pieces: Sequence[str]) -> None:
        backing_table = self._store(version)
        loads_root = self._loads.root.path
        clauses = (
            f"{_partition_spec(version, p)} LOCATION {to_sql_literal(f'{loads_root}/{p}')}"
            for p in pieces
        )
        if pieces:
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _register(self, version: _Version, pieces: Sequence[str]) -> None:
        """Register a version's backing table, partitions and view in the catalog.

        Every statement is idempotent, and only the last one changes what readers see.
        """
        backing_table = self._store(version)
        partition_cols = ["_version", PIECE_COL, *version.partition_by]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} "
            f"({version.schema.toDDL()}, _version INT, {PIECE_COL} STRING) USING {self._format} "
            f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))}) "
            f"LOCATION {to_sql_literal(self._loads.root.path)}"
        )
        self._show(version, pieces)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name} "
            f"COMMENT {to_sql_literal(f'{self.root.uri()} version {version.number}')} "
            f"AS SELECT {', '.join(map(quoted, version.schema.names))} "
            f"FROM {backing_table} WHERE _version = {version.number}"
        )
        self._all_loads_shown = True


def _partition_spec(version: _Version, piece: str) -> str:
    """Build a piece's SQL ``PARTITION`` clause from the values that Spark wrote into its path."""
    assignments = [
        f"_version = {version.number}",
        f"{PIECE_COL} = {to_sql_literal(piece)}",
    ]
    for name, partition_dir in zip(version.partition_by, piece.split("/")[2:]):
        value = unquote(partition_dir.partition("=")[2])
        assignments.append(
            f"{quoted(name)} = {'NULL' if value == _NULL_PARTITION else to_sql_literal(value)}"
        )
    return f"PARTITION ({', '.join(assignments)})"
