"""An isolated workspace for job output, for trial runs that must not modify live tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from changeloom.plans.lineage import ScratchSpace
from changeloom.schema import EVENT_SCHEMA
from changeloom.sources.database import Database
from changeloom.sources.topics import FolderTopic


class Workspace(Database):
    """A new, empty database under ``spark.checkpoint.dir``, with room for topics and files.

    Its files are removed when the application ends.
    """

    def __init__(self, spark: SparkSession):
        scratch_dir = ScratchSpace(spark).folder()
        self.folder = scratch_dir.path
        self.checkpoints = f"{scratch_dir.path}/checkpoints"
        super().__init__(
            spark, f"workspace_{scratch_dir.name}", f"{scratch_dir.path}/tables"
        )

    def topic(self, name: str) -> FolderTopic:
        """Return the ``FolderTopic`` with this name, which need not exist yet."""
        return FolderTopic(self.spark, f"{self.folder}/topics", name)

    def link(self, name: str, path: str) -> None:
        """Register the Parquet events at ``path`` as an external table for read-only use."""
        self.spark.catalog.createTable(
            self.table(name).sql_name, path, "parquet", EVENT_SCHEMA
        )
