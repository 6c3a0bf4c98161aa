from collections import defaultdict

import numpy as np
import pytest

from tests.builders import make_match, create_results_df
from tests.support import keyed, to_records, run_sql
from touchline.operators import estimates
from touchline.plans import reports
from touchline.plans.sql import build_query


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_approx_active_teams_is_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    teams_by_period = defaultdict(list)
    for record in to_records(run_sql(build_query("finished_matches"), data_dir)):
        if record["match_date"]:
            for period in (
                f"{record['match_date']:%Y-%m}",
                f"{record['match_date']:%Y}",
                "all",
            ):
                teams_by_period[period].append(record["team_id"])
    actual = keyed(reports.approx_active_teams(spark, data_dir), "period")
    assert {
        period: (row["match_rows"], row["active_teams"])
        for period, row in actual.items()
    } == {
        period: (len(teams) // 2, pytest.approx(len(set(teams) - {None}), rel=0.02))
        for period, teams in teams_by_period.items()
    }


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    delays = defaultdict(list)
    for row in to_records(run_sql(build_query("distinct_updates"), data_dir)):
        if row["lastupdated"] and row["competition_id"] is not None:
            for group in (row["competition_id"], None):
                delays[group].append(
                    (row["received_at"] - row["lastupdated"]).total_seconds()
                )
    actual = keyed(
        reports.approx_feed_delay_quantiles(spark, data_dir), "competition_id"
    )
    assert actual.keys() == delays.keys()
    for group, row in actual.items():
        sorted_delays = np.sort(delays[group])
        assert (row["updates"], row["max_delay"]) == (
            len(sorted_delays),
            sorted_delays[-1],
        )
        for percentile in (50, 90, 99):
            within_tolerance = (
                abs(
                    np.arange(1, len(sorted_delays) + 1)
                    - percentile / 100 * len(sorted_delays)
                )
                <= 0.002 * len(sorted_delays) + 1
            )
            assert row[f"delay_p{percentile}"] in sorted_delays[within_tolerance]


def test_intervals_match_exact_bootstrap_distribution(spark):
    goals_by_team = {
        1: [0, 0, 1, 1, 1, 2, 2, 3, 7] * 4,
        2: [2, 2, 2],
        3: [0],
        4: [0, 40],
    }
    matches = [
        make_match(100 * team + n, team, 99, (goals, 0))
        for team, team_goals in goals_by_team.items()
        for n, goals in enumerate(team_goals)
    ]
    actual = keyed(
        estimates.goal_average_intervals(create_results_df(spark, matches), seed=1),
        "team_id",
    )
    for team, goals in goals_by_team.items():
        total_goals_pmf = np.ones(1)
        for _ in goals:
            total_goals_pmf = np.convolve(
                total_goals_pmf, np.bincount(goals) / len(goals)
            )
        p1, p10, p90, p99 = np.searchsorted(
            total_goals_pmf.cumsum(), [0.01, 0.1, 0.9, 0.99]
        ) / len(goals)
        row = actual[team]
        assert (row["matches_played"], row["mean_goals"]) == (
            len(goals),
            pytest.approx(np.mean(goals)),
        )
        assert p1 <= row["lower_bound"] <= p10 and p90 <= row["upper_bound"] <= p99


def test_interval_is_independent_of_other_teams(spark):
    goals_by_team = np.random.default_rng(1).poisson(2, (30, 12)).tolist()
    matches = [
        make_match(100 * team + n, team, 99, (goals, 0))
        for team in range(30)
        for n, goals in enumerate(goals_by_team[team])
    ]
    all_intervals = keyed(
        estimates.goal_average_intervals(create_results_df(spark, matches), seed=1),
        "team_id",
    )
    assert (
        keyed(
            estimates.goal_average_intervals(
                create_results_df(spark, matches[:12]), seed=1
            ),
            "team_id",
        )[0]
        == all_intervals[0]
    )


def test_large_sample_interval_matches_normal_approximation(spark):
    single_match_df = create_results_df(spark, [make_match(1, 1, 2, (0, 0))]).drop(
        "home_team_score"
    )
    large_df = single_match_df.selectExpr(
        "*", "explode(transform(sequence(1L, 90000L), n -> n % 3)) AS home_team_score"
    )
    row = keyed(estimates.goal_average_intervals(large_df, seed=1), "team_id")[1]
    margin = pytest.approx(1.645 * np.sqrt(2 / 3 / 90_000), rel=0.15)
    assert (1 - row["lower_bound"], row["upper_bound"] - 1) == (margin, margin)
