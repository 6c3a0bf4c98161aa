import pytest

from tests import parallel


@pytest.fixture(scope="module")
def ran():
    return []


@pytest.mark.parametrize("number", range(5))
def test_each_case_runs_once_and_waits_for_at_most_one_batch(
    spark, request, monkeypatch, ran, number
):
    monkeypatch.setattr(parallel, "BATCH_CASES", 2, raising=False)
    count_before = len(ran)
    parallel.run_cases_concurrently(
        spark, request, lambda session, number: ran.append(number)
    )
    assert ran.count(number) == 1
    assert len(ran) - count_before <= 2
