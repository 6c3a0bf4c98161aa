"""Utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, lru_cache

from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_complete"


@lru_cache(maxsize=1)
def _get_hadoop_path_class(jvm):
    # Cached because each segment of the dotted name costs a Py4J call to the JVM.
    return jvm.org.apache.hadoop.fs.Path


class Folder:
    """A directory, which need not exist yet, on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        path = _get_hadoop_path_class(self.spark._jvm)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._handle
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._handle
        return fs.exists(path)

    def mark_complete(self) -> None:
        """Write a completion marker. Spark's own ``_SUCCESS`` marker is not used because it can be disabled."""
        (self / _COMPLETION_MARKER).create()

    def is_complete(self) -> bool:
        """Return whether the directory has a completion marker."""
        return (self / _COMPLETION_MARKER).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._handle
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def data_names(self) -> list[str]:
        """Like :meth:`names`, but list only the data files and partitions that Spark would read, excluding markers."""
        return [
            name
            for name in self.names()
            if "=" in name or not name.startswith(("_", "."))
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        fs, path = self._handle
        return fs.getContentSummary(path).getLength()

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._handle
        if not fs.mkdirs(path):
            raise OSError(f"Cannot create {self.path}")
        return self

    def create_temporary(self) -> Folder:
        """Create the directory, which must not already exist, and register it for deletion on application exit."""
        fs, path = self._handle
        if fs.exists(path):
            raise FileExistsError(self.path)
        self.create()
        fs.deleteOnExit(path)
        return self

    @contextmanager
    def temporary_child(self) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = (self / f"touchline-{uuid.uuid4().hex}").create_temporary()
        try:
            yield temp_dir
        finally:
            fs, path = temp_dir._handle
            fs.delete(path, True)

    def move_to(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not already exist."""
        fs, path = self._handle
        _, target_path = target._handle
        if not (fs.mkdirs(target_path.getParent()) and fs.rename(path, target_path)):
            raise OSError(f"Cannot move {self.path} to {target.path}")
