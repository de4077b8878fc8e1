"""Merge-on-read tables with one row per key. Upsert cost scales with batch size, not table size."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from changeloom.sources.file_tables import FileTable
from changeloom.sources.tables import quoted

_MERGE_RULES_FILE = "keys.json"


class KeyedTable:
    """A catalog view of the current row for each key, backed by an existing changelog.

    An upsert appends to the changelog, and the view merges the entries for each key. Columns take
    their latest value unless ``merge`` specifies a SQL aggregate, such as a sum of partial counts.
    Null is treated as a regular key value.
    """

    def __init__(self, name: str, changelog: FileTable):
        self.name = name
        self._log = changelog
        self._sequence = changelog.load_count()
        self._keys, self._merge = json.loads(
            (changelog.root / _MERGE_RULES_FILE).read_text()
        )
        self._columns = changelog.read().drop("_sequence", "_removed").columns
        exprs = {name: f"max_by({quoted(name)}, _sequence)" for name in self._columns}
        exprs |= {key: quoted(key) for key in self._keys} | self._merge
        changelog.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(name)} AS "
            f"SELECT {', '.join(f'{expr} AS {quoted(alias)}' for alias, expr in exprs.items())} "
            f"FROM {changelog.sql_name} GROUP BY {', '.join(map(quoted, self._keys))} "
            "HAVING NOT max_by(_removed, _sequence)"
        )

    @classmethod
    def create(
        cls,
        name: str,
        changelog: FileTable,
        schema: StructType,
        keys: Sequence[str],
        merge: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Open the table, creating its changelog if needed. Partition key filters prune files."""
        log_schema = (
            StructType(list(schema)).add("_sequence", "long").add("_removed", "boolean")
        )
        changelog.create(log_schema, partition_by)
        if not (changelog.root / _MERGE_RULES_FILE).exists():
            (changelog.root / _MERGE_RULES_FILE).create_text(
                json.dumps([list(keys), dict(merge or {})])
            )
        return cls(name, changelog)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._log.spark.read.table(quoted(self.name))

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key. Every non-key column needs a ``merge`` aggregate."""
        agg_exprs = (
            F.expr(aggregate).alias(name) for name, aggregate in self._merge.items()
        )
        return df.groupBy(*self._keys).agg(*agg_exprs)

    def upsert(
        self, df: DataFrame, load_key: str | None = None, remove: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Delete keys where ``remove`` is true."""
        if load_key is None or not self._log.has_load(load_key):
            self._sequence += 1
            self._log.append(self._entries(df, remove), load_key)

    def fold(self) -> None:
        """Compact the changelog to one entry per key to reduce merge work at read time."""
        self._log.rewrite(lambda _: self._entries(self.read(), None))

    def _entries(self, df: DataFrame, remove: Column | None) -> DataFrame:
        return df.select(
            *self._columns,
            lit(self._sequence).cast("long").alias("_sequence"),
            lit(remove).eqNullSafe(True).alias("_removed"),
        )
