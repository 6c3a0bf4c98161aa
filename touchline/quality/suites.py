"""The warehouse's 66 data tests, grouped by layer and relation."""

from touchline.functions.scores import IS_FINISHED, KNOWN_STATUSES
from touchline.operators.predictions import SIDE_COLUMNS, SIDE_PROBABILITIES
from touchline.quality.checks import (
    RowCheck,
    Suite,
    accepted_values,
    not_negative,
    not_null,
    relationship,
    row_count_per_value,
    unique,
    unique_combination,
)

_MATCH_COUNT_COLUMNS = ("matches_played", "wins", "draws", "losses")


def build_arithmetic_checks(points_col: str, *other_metrics: str) -> list[RowCheck]:
    """Build row-level consistency checks for a standings table with the given points column."""
    return [
        RowCheck("games_add_up", "matches_played <> wins + draws + losses"),
        RowCheck("points_add_up", f"{points_col} <> 3 * wins + draws"),
        not_negative(
            "metrics_not_negative", *_MATCH_COUNT_COLUMNS, points_col, *other_metrics
        ),
    ]


SOURCE_SUITE: Suite = {
    "raw_teams": [unique("id"), not_null("id"), not_null("name")],
    "raw_matches": [
        unique("id"),
        *map(not_null, ("id", "utcdate", "matchday")),
        accepted_values("status", KNOWN_STATUSES),
    ],
}

BASE_MODEL_SUITE: Suite = {
    "team_match_rows": [
        unique("match_team_key"),
        not_null("match_team_key"),
        not_null("team_id"),
        accepted_values("points", (0, 1, 3), among=IS_FINISHED),
        row_count_per_value("two_rows_per_fixture", "fixture_id", 2),
    ],
    "team_goal_averages": [
        not_null("season_id"),
        not_null("team_id"),
        unique_combination("season_id", "team_id"),
    ],
}

DIMENSION_SUITE: Suite = {
    "dim_team": [unique("team_key"), not_null("team_key"), not_null("team_id")],
    "dim_season": [
        unique("season_id"),
        not_null("start_date"),
        not_null("end_date"),
        RowCheck("valid_dates", "start_date >= end_date"),
    ],
}

MATCH_FACT_SUITE: Suite = {
    "predict_matches": [
        *map(not_null, (*SIDE_COLUMNS, "lambda", *SIDE_PROBABILITIES)),
        unique_combination("fixture_id", "team_id"),
    ],
    "fct_matches": [
        *map(
            not_null,
            (
                "match_team_key",
                "team_key",
                "opponent_team_key",
                "season_id",
                "fixture_id",
            ),
        ),
        *map(not_null, ("match_date", "is_home", "status")),
        unique("match_team_key"),
        unique_combination("fixture_id", "team_key"),
        relationship("team_key", "dim_team", "team_key"),
        relationship("opponent_team_key", "dim_team", "team_key"),
        relationship("season_id", "dim_season", "season_id"),
        RowCheck("no_self_matches", "team_key = opponent_team_key"),
    ],
}

SEASON_SUMMARY_SUITE: Suite = {
    "fct_season_summary": [
        *map(
            not_null,
            (
                "season_summary_key",
                "team_key",
                "season_id",
                "snapshot_date",
                *_MATCH_COUNT_COLUMNS,
            ),
        ),
        *map(
            not_null,
            (
                "title_probability",
                "cumulative_points",
                "league_position",
                "points_per_game",
            ),
        ),
        unique("season_summary_key"),
        unique_combination("season_id", "team_key", "snapshot_date"),
        relationship("team_key", "dim_team", "team_key"),
        relationship("season_id", "dim_season", "season_id"),
        *build_arithmetic_checks(
            "cumulative_points",
            "cumulative_goals_scored",
            "cumulative_goals_against",
            "points_per_game",
        ),
    ],
}

WAREHOUSE_SUITE: Suite = {
    **SOURCE_SUITE,
    **BASE_MODEL_SUITE,
    **DIMENSION_SUITE,
    **MATCH_FACT_SUITE,
    **SEASON_SUMMARY_SUITE,
}
