"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Narrow lookup tables are broadcast if their measured row count is at most this threshold.
MAX_BROADCAST_ROWS = 200_000

# The marts consist mostly of hex-encoded hash keys, which Spark's default codec cannot compress.
CODEC = "zstd"

DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]

# Ensures that concurrent steps use the same checkpoint directory.
_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, and set it as Spark's checkpoint directory if none is set.

    The setting is optional only in local mode, where everything runs on one machine.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = context.getCheckpointDir()
        path = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not path:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            path = tempfile.mkdtemp(prefix="touchline-")
        if not checkpoint_dir:
            context.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty shared folder that exists for the lifetime of the application."""
    return (
        get_shared_folder(spark) / f"touchline-{uuid.uuid4().hex}"
    ).create_temporary()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to compute it once and truncate its lineage. Use for results that are reused."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet and read it back. Use for the state of iterative algorithms.

    A checkpoint inherits its plan's size estimate, which grows exponentially with repeated joins
    until query planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    path = (create_scratch_folder(rows.sparkSession) / "rows").path
    rows.write.parquet(path, compression=CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like :func:`stage`, but bucket by ``key`` so that joins on it do not shuffle these rows."""
    spark = rows.sparkSession
    table_name = f"touchline_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=(create_scratch_folder(spark) / "rows").uri()
    )
    try:
        return spark.table(table_name)
    finally:
        # The catalog entry is only needed to create the DataFrame. Dropping it leaves the files in place.
        spark.sql(f"DROP TABLE {table_name}")


def store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, *aggregates: str
) -> DataFrameWithMetrics:
    """Store a DataFrame with ``store_fn`` and collect named aggregate metrics in the same pass."""
    observation = Observation()
    return store_fn(rows.observe(observation, *exprs(*aggregates))), observation.get


def materialize_with_metrics(rows: DataFrame, *aggregates: str) -> DataFrameWithMetrics:
    """Like :func:`materialize`, but also return named aggregate metrics."""
    return store_with_metrics(materialize, rows, *aggregates)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, adding a broadcast hint if it is small enough."""
    return materialize_lookup_with_metrics(rows)[0]


def materialize_lookup_with_metrics(
    rows: DataFrame, *aggregates: str
) -> DataFrameWithMetrics:
    """Like :func:`materialize_lookup`, but also return named aggregate metrics, including the count as ``rows``."""
    lookup_df, metrics = materialize_with_metrics(rows, "count(*) AS rows", *aggregates)
    return (
        F.broadcast(lookup_df) if metrics["rows"] <= MAX_BROADCAST_ROWS else lookup_df
    ), metrics


def stage_with_metrics(rows: DataFrame, *aggregates: str) -> DataFrameWithMetrics:
    """Like :func:`stage`, but also return named aggregate metrics."""
    return store_with_metrics(stage, rows, *aggregates)
