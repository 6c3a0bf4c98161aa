"""End-to-end tests on a four-team season with hand-calculated expected values."""

from datetime import date

import pytest

from tests.builders import (
    make_four_team_season,
    make_match,
    make_payload,
    make_response_body,
    make_team,
    write_tables,
)
from tests.support import parse_utc, keyed, to_records, values
from touchline.functions.expressions import literal_table
from touchline.operators import predictions, scorelines
from touchline.plans import base_models, match_model, steps
from touchline.plans.refresh import refresh_warehouse
from touchline.sources.warehouse import Warehouse

RUN_TIME = parse_utc("2025-09-15T12:00")
FIRST_TEAM_KEY = "c4ca4238a0b923820dcc509a6f75849b"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    teams = [make_team(team_id) for team_id in (1, 2, 3, 4)]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        raw_matches=make_four_team_season(),
        match_payloads=[
            make_payload(1, make_response_body("matches", make_four_team_season()))
        ],
        team_payloads=[make_payload(1, make_response_body("teams", teams))],
    )


@pytest.fixture(scope="module")
def warehouse(spark, data_dir, tmp_path_factory):
    warehouse_path = str(tmp_path_factory.mktemp("refreshed"))
    refresh_warehouse(spark, data_dir, warehouse_path, RUN_TIME)
    return Warehouse(spark, warehouse_path)


def test_standings(spark, data_dir):
    assert values(base_models.league_standings(spark, data_dir).drop("season_id")) == [
        (1, 5, 3, 1, 1, 8, 4, 4, 10, 1),
        (2, 5, 3, 0, 2, 7, 6, 1, 9, 2),
        (3, 5, 1, 3, 1, 6, 6, 0, 6, 3),
        (4, 5, 0, 2, 3, 5, 10, -5, 2, 4),
    ]


def test_goal_averages(warehouse):
    assert values(warehouse.read("team_goal_averages").drop("season_id")) == [
        (1, 2.0, 0.67, 1.0, 1.0),
        (2, 2.0, 1.33, 0.5, 1.0),
        (3, 0.5, 1.0, 1.67, 1.33),
        (4, 1.0, 1.5, 1.0, 2.33),
    ]


def test_features_are_sorted_by_fixture_with_home_side_first(spark, data_dir):
    actual = [
        (row["fixture_id"], row["team_id"])
        for row in to_records(base_models.match_features(spark, data_dir))
    ]
    assert actual == [(111, 3), (111, 1), (112, 4), (112, 2)]


def test_predictions(warehouse):
    assert values(
        warehouse.read("predict_matches").drop("season_id", "opponent_team_id")
    ) == [
        (111, 1, False, 1.0, 0.404, 0.331, 0.266, RUN_TIME),
        (111, 3, True, 0.75, 0.266, 0.331, 0.404, RUN_TIME),
        (112, 2, False, 1.0, 0.346, 0.309, 0.346, RUN_TIME),
        (112, 4, True, 1.0, 0.346, 0.309, 0.346, RUN_TIME),
    ]


def test_all_66_data_tests_pass_on_clean_data(warehouse):
    assert (
        values(warehouse.read("data_tests/warehouse/outcomes"), "passed")
        == [(True,)] * 66
    )


def test_score_grid_is_not_renormalised(spark):
    rate_pairs = [(0, 0), (1, 0), (1.5, 1), (5, 5), (1e300, 1)]
    rates = literal_table(spark, rate_pairs, "lambda_home DOUBLE, lambda_away DOUBLE")
    assert [
        tuple(round(value, 6) for value in row[2:])
        for row in values(scorelines.outcome_probabilities(rates))
    ] == [
        (0, 1, 0),
        (0.632121, 0.367879, 0),
        (0.487945, 0.259847, 0.252207),
        (0.422523, 0.127752, 0.422523),
        (0, 0, 0),
    ]


def test_probabilities_sum_to_one_with_higher_max_goals(spark):
    rates = literal_table(spark, [(5.0, 5.0)], "lambda_home DOUBLE, lambda_away DOUBLE")
    assert sum(
        values(scorelines.outcome_probabilities(rates, max_goals=25))[0][2:]
    ) == pytest.approx(1, abs=1e-9)


def test_validate_fixtures_assigns_skip_reasons(spark):
    def make_side(fixture_id, is_home, *averages):
        return (fixture_id, 1, 1 if is_home else 2, is_home, *averages)

    valid_avgs = (1.0, 1.0, 1.0, 1.0)
    rows = [
        make_side(1, True, *valid_avgs),
        make_side(2, True, *valid_avgs),
        make_side(2, True, *valid_avgs),
        make_side(None, True, *valid_avgs),
    ]
    for fixture_id, home_avgs in {
        3: (None, 1.0, 1.0, 1.0),
        4: (-3.0, 1.0, 1.0, 1.0),
        5: (float("inf"), 1.0, 1.0, 1.0),
        6: (-1.0, 1.0, None, None),
    }.items():
        rows += [
            make_side(fixture_id, True, *home_avgs),
            make_side(fixture_id, False, *valid_avgs),
        ]
    schema = """fixture_id BIGINT, season_id BIGINT, team_id BIGINT, is_home BOOLEAN, avg_home_goals_scored DOUBLE,
                avg_home_goals_against DOUBLE, avg_away_goals_scored DOUBLE, avg_away_goals_against DOUBLE"""
    validated = predictions.validate_fixtures(literal_table(spark, rows, schema))
    assert dict(values(validated, "fixture_id", "skip_reason")) == {
        None: "null_id",
        1: "row_count",
        2: "missing_side",
        3: "missing_statistics",
        4: "invalid_lambda",
        5: "invalid_lambda",
        6: None,
    }


def test_removes_stale_predictions_for_played_fixtures(
    spark, data_dir, tables, warehouse_dir
):
    assert match_model.predict_matches(spark, data_dir, warehouse_dir).count() == 4
    finished_season_dir = tables(
        raw_matches=[
            *make_four_team_season()[:10],
            make_match(111, 3, 1, (0, 0)),
            make_match(112, 4, 2, (0, 0)),
        ]
    )
    assert (
        match_model.predict_matches(spark, finished_season_dir, warehouse_dir).count()
        == 0
    )
