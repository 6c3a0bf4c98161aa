"""Tests for incremental mart updates from the change feed, per-season publishing and forecast evaluation."""

import math
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    make_four_team_season,
    make_match,
    make_goal_rates,
    make_team,
    update,
)
from tests.support import parse_utc, keyed, values
from touchline.plans import match_model, steps

TEAMS = [make_team(team_id) for team_id in (1, 2, 3, 4)]


def make_short_season(season):
    """Build a two-match season in which team 1 has won the first match and the second is unplayed."""
    return [
        make_match(10 * season, 1, 2, (2, 1), season=season),
        make_match(10 * season + 1, 1, 2, season=season),
    ]


def to_update_feed(states):
    return [update(update_id, state, 5) for update_id, state in enumerate(states)]


def test_forecasts_are_evaluated_only_against_valid_later_results(spark, tables):
    supplied_rates = [
        *make_goal_rates(111, 3, 1, 0.0, 0.0),
        *make_goal_rates(112, 4, 2, 0.0, 0.0),
        *make_goal_rates(999, 1, 2, 1.0, 1.0),
    ]

    def compare_forecasts(*states):
        data_dir = tables(
            raw_matches=make_four_team_season(),
            goal_rates=supplied_rates,
            match_updates=to_update_feed(states),
        )
        overall, season = values(match_model.compare_forecast_sources(spark, data_dir))
        assert (overall[0], season[0]) == (None, 2025) and overall[1:] == pytest.approx(
            season[1:]
        )
        return season[1:]

    predictions_df = match_model.predict_matches(
        spark, tables(raw_matches=make_four_team_season())
    )
    predictions = keyed(predictions_df, "fixture_id", "is_home")
    draw_forecast, win_forecast = (
        [
            predictions[fixture_id, True][f"{outcome}_probability"]
            for outcome in ("win", "draw", "loss")
        ]
        for fixture_id in (111, 112)
    )
    brier_scores = (
        math.dist(draw_forecast, (0, 1, 0)) ** 2,
        math.dist(win_forecast, (1, 0, 0)) ** 2,
    )
    metrics = compare_forecasts(
        make_match(111, 3, 1, (1, 1), day=300), make_match(112, 4, 2, (2, 0), day=300)
    )
    assert metrics == pytest.approx(
        (
            2,
            2,
            sum(brier_scores) / 2,
            1,
            abs(brier_scores[0] - (brier_scores[1] - 2)) / 2,
        )
    )
    assert compare_forecasts(
        make_match(111, 3, 1, (1, 1), day=9), make_match(112, 4, 2, (-1, 0), day=300)
    ) == (2, 0, None, None, None)
