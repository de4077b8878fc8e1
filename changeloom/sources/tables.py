"""Catalog tables that jobs read, append to and replace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changeloom.streaming.runner import TriggerPolicy, await_termination, start_writer


def quoted(name: str) -> str:
    """Quote each part of a dotted catalog name, so that parts may contain hyphens."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def to_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """A table in a transactional catalog, such as Iceberg's. Each change is a single commit."""

    def __init__(self, spark: SparkSession, name: str, table_format: str):
        self.spark = spark
        self.name = name
        self.sql_name = quoted(name)
        self._format = table_format

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows other sessions added since the last read."""
        self.spark.catalog.refreshTable(self.sql_name)
        return self.spark.read.table(self.sql_name)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.spark.catalog.createTable(
                self.sql_name, source=self._format, schema=schema
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""
        self.create(df.schema)
        df.writeTo(self.sql_name).append()

    def start_append(
        self, stream: DataFrame, checkpoint: str, cadence: TriggerPolicy
    ) -> StreamingQuery:
        """Start a streaming query that appends each micro-batch exactly once."""
        writer = stream.writeStream.format(self._format)
        return start_writer(
            stream.sparkSession, writer, checkpoint, cadence, self.sql_name
        )

    def append_stream(
        self, stream: DataFrame, checkpoint: str, cadence: TriggerPolicy
    ) -> None:
        """Call ``start_append`` and block until the query terminates."""
        await_termination(self.start_append(stream, checkpoint, cadence), cadence)

    def replace(self, df: DataFrame) -> None:
        """Create or replace the table with the contents of ``df``."""
        df.writeTo(self.sql_name).using(self._format).createOrReplace()

    def delete(self, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true."""
        merge_writer = (
            self.spark.range(0).toDF("_nothing").mergeInto(self.sql_name, lit(False))
        )
        merge_writer.whenNotMatchedBySource(condition).delete().merge()

    def add_columns(self, columns: StructType) -> None:
        """Add missing columns without rewriting data files. Existing rows read them as null."""
        existing = self.read().columns
        if missing := StructType(
            [field for field in columns if field.name not in existing]
        ):
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD COLUMNS ({missing.toDDL()})"
            )


class StreamTable(CatalogTable):
    """A table of plain files that a single stream appends to using Spark's built-in file sink.

    The sink's metadata log is tied to the checkpoint, so a new checkpoint requires a new table.
    """

    def __init__(self, spark: SparkSession, name: str, table_format: str, root: str):
        super().__init__(spark, name, table_format)
        self._root = root

    def read(self) -> DataFrame:
        if not self.exists():
            self.spark.catalog.createTable(self.sql_name, self._root, self._format)
        return super().read()

    def start_append(
        self, stream: DataFrame, checkpoint: str, cadence: TriggerPolicy
    ) -> StreamingQuery:
        writer = stream.writeStream.format(self._format).option("path", self._root)
        return start_writer(
            stream.sparkSession, writer, checkpoint, cadence, self.sql_name
        )
