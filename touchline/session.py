"""Spark session configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming queries accept arbitrarily late updates, so their state grows with the feed and must stay off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot team and season keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh generates more classes than the default cache size of 100, and streams reuse theirs every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the full plan description after every stage, which is wasted work with the Spark UI disabled.
    "spark.sql.ui.explainMode": "simple",
    **ROCKSDB_STATE_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this encoding has the column statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the library's default settings and any ``overrides``."""
    options = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("touchline").config(map=options).getOrCreate()
