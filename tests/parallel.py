"""Run parametrised test cases concurrently, since small Spark jobs spend most of their time waiting."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest
from pyspark.sql import SparkSession

# A batch's total runtime is attributed to its first case, so it must stay below any per-test timeout.
BATCH_CASES = 30

_FUTURE_KEY = pytest.StashKey[Future]()


def run_cases_concurrently(
    spark: SparkSession, request: pytest.FixtureRequest, check: Callable[..., None]
) -> None:
    """Run ``check(session, **parameters)`` for the current case and propagate any failure.

    If the case has not run yet, run it with the next batch of the test's selected cases.
    Each case gets its own session and database to isolate its views and tables.
    """
    node = request.node

    def run_case(case: pytest.Function) -> None:
        session = spark.newSession()
        database = f"case_{uuid.uuid4().hex}"
        session.sql(f"CREATE DATABASE {database}")
        session.catalog.setCurrentDatabase(database)
        check(session, **case.callspec.params)

    if _FUTURE_KEY not in node.stash:
        with ThreadPoolExecutor(5) as pool:
            # Run one case on its own first, because some of PySpark's lazy initialisation is not thread-safe.
            node.stash[_FUTURE_KEY] = pool.submit(run_case, node)
            wait([node.stash[_FUTURE_KEY]])
            cases = (
                case for case in node.session.items if case.function is node.function
            )
            pending_cases = [case for case in cases if _FUTURE_KEY not in case.stash]
            for case in pending_cases[: BATCH_CASES - 1]:
                case.stash[_FUTURE_KEY] = pool.submit(run_case, case)
    node.stash[_FUTURE_KEY].result()
