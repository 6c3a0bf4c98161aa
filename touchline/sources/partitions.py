"""Partitioning and concurrency helpers that keep all cores busy on small but compute-heavy inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_min_shuffle_partitions(spark: SparkSession) -> int:
    """Return the minimum number of shuffle partitions, before AQE coalesces small ones."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit partition count, so that AQE does not coalesce small partitions."""
    return df.repartition(get_min_shuffle_partitions(df.sparkSession), *keys)


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to use the whole cluster. Larger scans are left unchanged."""
    num_slots = get_task_slots(scan_df.sparkSession)
    has_few_splits = (
        len(scan_df.inputFiles()) <= num_slots
        and scan_df.rdd.getNumPartitions() <= num_slots
    )
    return scan_df.repartition(num_slots) if has_few_splits else scan_df


def run_concurrently[T](spark: SparkSession, *funcs: Callable[[], T]) -> list[T]:
    """Run independent callables concurrently so their Spark jobs use idle cores, and return the results in order.

    The jobs inherit the caller's job group. If one callable fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]
