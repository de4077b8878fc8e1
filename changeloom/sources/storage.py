"""Basic file operations on any file system that Spark can write to.

PySpark has no file API of its own, so all Hadoop FileSystem calls are confined to this module.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        child = StoragePath(self._spark, f"{self.path}/{name}")
        child._files = self._files
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def make_folder(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        statuses = self._files.globStatus((self / pattern)._hadoop_path) or []
        paths = (status.getPath().toString().split("/") for status in statuses)
        return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in paths)

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty file at this path, overwriting any existing file."""
        self._files.create(self._hadoop_path, True).close()

    def _draft(self) -> StoragePath:
        """Return a sibling staging path that is hidden from readers."""
        return StoragePath(
            self._spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )

    def create_folder(self, write: Callable[[str], None]) -> None:
        """Atomically create this directory from ``write(path)`` output. Fails if it exists."""
        staging_path = self._draft()
        write(staging_path.path)
        staging_path.move_to(self)

    def create_text(self, text: str) -> None:
        """Atomically create this file containing ``text``. Fails if it exists."""
        staging_path = self._draft()
        stream = self._files.create(staging_path._hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        staging_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory. Fails if ``target`` exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not target._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")


class TempFolder(StoragePath):
    """A randomly named directory created by this run. No other path type supports deletion."""

    def __init__(self, parent: StoragePath, prefix: str = ""):
        super().__init__(parent._spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")
        self._files = parent._files
        self._files.mkdirs(self._hadoop_path)

    def remove(self, *path_parts: str) -> None:
        """Recursively delete the directory, or only the subpath given by ``path_parts``."""
        self._files.delete((self / "/".join(path_parts))._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application's JVM exits."""
        self._files.deleteOnExit(self._hadoop_path)


class NumberedEntries:
    """Entries numbered sequentially from 1 in a directory that may be too large to list."""

    def __init__(self, folder: StoragePath):
        self._folder, self._known = folder, 0

    def entry(self, number: int) -> StoragePath:
        return self._folder / f"{number:010d}"

    def last(self) -> int:
        """Return the highest entry number, or 0, by exponential search from the last known one."""
        step = 1
        while step:
            if self.entry(self._known + step).exists():
                self._known, step = self._known + step, 2 * step
            else:
                step //= 2
        return self._known
