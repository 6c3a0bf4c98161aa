"""Temporary storage for corpus-sized intermediate tables in the shared folder."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import Folder
from touchline.sources.scratch import (
    DataFrameWithMetrics,
    store_with_metrics,
    create_scratch_folder,
    get_shared_folder,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each session with active writes to (write count, config value before the first write).
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


class ScratchSpace:
    """Materialises DataFrames as Parquet tables to truncate lineage and survive executor loss."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Its shuffle files are cleaned up immediately."""
        spark = df.sparkSession
        path = (self._folder / uuid.uuid4().hex).path
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    def store_measured(self, df: DataFrame, *aggregates: str) -> DataFrameWithMetrics:
        """Materialise ``df`` with :meth:`store` and compute named aggregates in the same pass."""
        return store_with_metrics(self.store, df, *aggregates)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The config is session-wide, so only the last concurrent write restores it."""
    with _active_writes_lock:
        write_count, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writes[spark] = write_count + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            write_count, _ = _active_writes.pop(spark)
            if write_count > 1:
                _active_writes[spark] = write_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


@contextmanager
def working_scratch(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space whose tables are deleted when the context exits."""
    with get_shared_folder(spark).temporary_child() as folder:
        yield ScratchSpace(folder)


def create_app_scratch(spark: SparkSession) -> ScratchSpace:
    """Create an application-scoped scratch space for tables that back a returned DataFrame."""
    return ScratchSpace(create_scratch_folder(spark))
