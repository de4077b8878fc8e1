"""Catalog database that jobs use to resolve tables by name."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeloom.sources.file_tables import FileTable
from changeloom.sources.keyed import KeyedTable
from changeloom.sources.storage import StoragePath
from changeloom.sources.tables import CatalogTable, StreamTable, quoted, to_sql_literal

FILE_FORMATS = ("parquet", "orc")


class Database:
    """A database such as ``wiki`` or ``some_catalog.wiki``, created if it does not exist.

    File-based tables are stored under ``location``, which defaults to the database location. Any
    other ``table_format`` is managed by its catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        table_format: str = "parquet",
    ):
        if not name:
            raise ValueError("A database name is required.")
        self.spark = spark
        self.name = name
        self._location = location
        self._format = table_format
        self._tables: dict[str, CatalogTable] = {}
        location_clause = f" LOCATION {to_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(name)}{location_clause}")

    def reopened(self) -> Database:
        """Return a new instance with no cached table state, as another job would see it."""
        return Database(self.spark, self.name, self._location, self._format)

    def table(self, name: str) -> CatalogTable:
        """Return a handle to the named table, which may not exist yet."""
        return self._open(name, FileTable)

    def stream_table(self, name: str) -> CatalogTable:
        """Like ``table``, for a table that is only ever written by a single streaming query."""
        return self._open(name, StreamTable)

    def file_table(self, name: str) -> FileTable:
        """Like ``table``, but require a ``FileTable``, for jobs that use load keys or rewrites."""
        table = self.table(name)
        if not isinstance(table, FileTable):
            raise ValueError(
                f"This job needs {table.name} to be a table of plain files."
            )
        return table

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Return the named updatable table, backed by a change log in ``<name>_log``."""
        log_table = self.file_table(f"{name}_log")
        return KeyedTable.create(
            f"{self.name}.{name}", log_table, schema, keys, **options
        )

    def read(self, name: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.table(name).read()

    def _open(
        self, name: str, table_cls: type[FileTable | StreamTable]
    ) -> CatalogTable:
        table_args = self.spark, f"{self.name}.{name}", self._format
        if self._format not in FILE_FORMATS:
            return CatalogTable(*table_args)
        if name not in self._tables:
            root = StoragePath(self.spark, self._folder()) / name
            table_cls = (
                StreamTable if (root / "_spark_metadata").exists() else table_cls
            )
            self._tables[name] = table_cls(*table_args, root.path)
        return self._tables[name]

    def _folder(self) -> str:
        if self._location is None:
            self._location = unquote(
                self.spark.catalog.getDatabase(quoted(self.name)).locationUri
            )
        return self._location.rstrip("/")
