"""Tests that independent steps run concurrently and that a failing step neither masks nor interrupts the others."""

import threading

import pytest

from touchline.sources.partitions import run_concurrently


def test_steps_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)
    sc = spark.sparkContext

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: count_rows(3), lambda: count_rows(5)
        ) == [(3, "nightly"), (5, "nightly")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_exception_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
