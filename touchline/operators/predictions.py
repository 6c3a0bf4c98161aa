"""Match prediction model: derives goal rates and outcome probabilities from season averages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from touchline.functions.dates import timestamp_literal
from touchline.functions.expressions import exprs
from touchline.functions.numbers import (
    are_valid_goal_rates,
    finite_or_null,
    round_prediction,
)
from touchline.operators.scorelines import outcome_probabilities
from touchline.operators.skew import attach
from touchline.operators.staging import open_fixtures, explode_sides
from touchline.operators.standings import SEASON_TEAM_KEYS, team_goal_averages

SIDE_COLUMNS = ("fixture_id", "season_id", "team_id", "opponent_team_id", "is_home")
SIDE_PROBABILITIES = ("win_probability", "draw_probability", "loss_probability")
FIXTURE_RATE_COLUMNS = (
    "fixture_id",
    "season_id",
    "home_team_id",
    "away_team_id",
    "lambda_home",
    "lambda_away",
)


def build_match_features(
    team_matches: DataFrame, goal_averages: DataFrame
) -> DataFrame:
    """Join each side of each open fixture to that team's season averages, leaving nulls if it has none."""
    sides = open_fixtures(team_matches).select(*SIDE_COLUMNS)
    return attach(
        sides,
        goal_averages.filter("season_id IS NOT NULL AND team_id IS NOT NULL"),
        SEASON_TEAM_KEYS,
    )


def sort_features(features: DataFrame) -> DataFrame:
    """Sort features by fixture, home side first. Scoring does not require sorted input."""
    return features.orderBy(["fixture_id", "is_home"], ascending=[True, False])


def count_features(features: DataFrame) -> DataFrame:
    """Return a single row with the number of feature rows and distinct fixtures to predict."""
    return features.selectExpr(
        "count(*) AS feature_rows", "count(DISTINCT fixture_id) AS fixtures"
    )


def with_goal_rates(fixtures: DataFrame) -> DataFrame:
    """Add each side's expected goals: the mean of its average goals scored and its opponent's average conceded."""
    return fixtures.selectExpr(
        "*",
        "(home_scored + away_conceded) / 2 AS lambda_home",
        "(away_scored + home_conceded) / 2 AS lambda_away",
    )


def validate_fixtures(features: DataFrame) -> DataFrame:
    """Return one row per fixture id, with its teams, goal rates and the first applicable ``skip_reason``."""
    fixtures = features.groupBy("fixture_id").agg(
        *exprs(
            "count(*) AS feature_rows",
            "count_if(is_home) > 0 AND count_if(NOT is_home) > 0 AS has_both_sides",
            "max(season_id) AS season_id",
            "max(team_id) FILTER (WHERE is_home) AS home_team_id",
            "max(avg_home_goals_scored) FILTER (WHERE is_home) AS home_scored",
            "max(avg_home_goals_against) FILTER (WHERE is_home) AS home_conceded",
            "max(team_id) FILTER (WHERE NOT is_home) AS away_team_id",
            "max(avg_away_goals_scored) FILTER (WHERE NOT is_home) AS away_scored",
            "max(avg_away_goals_against) FILTER (WHERE NOT is_home) AS away_conceded",
        )
    )
    fixture_rates = with_goal_rates(fixtures).withColumn(
        "has_usable_rates", are_valid_goal_rates("lambda_home", "lambda_away")
    )
    return fixture_rates.selectExpr(
        *FIXTURE_RATE_COLUMNS,
        "feature_rows",
        """CASE WHEN fixture_id IS NULL THEN 'null_id'
                WHEN feature_rows <> 2 THEN 'row_count'
                WHEN NOT has_both_sides THEN 'missing_side'
                WHEN lambda_home IS NULL OR lambda_away IS NULL THEN 'missing_statistics'
                WHEN NOT has_usable_rates THEN 'invalid_lambda'
           END AS skip_reason""",
    )


def get_skipped_fixtures(validated: DataFrame) -> DataFrame:
    """Return the fixtures that failed validation, with their skip reason. Rows with a null id are excluded."""
    return validated.select("fixture_id", "feature_rows", "skip_reason").dropna()


def round_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Round rate or probability columns to their stored precision of 3 decimal places."""
    return df.withColumns({name: round_prediction(name) for name in columns})


def get_predictable_fixtures(validated: DataFrame) -> DataFrame:
    """Return the fixtures that passed validation, with both teams and their rounded goal rates."""
    return round_columns(
        validated.filter("skip_reason IS NULL").select(*FIXTURE_RATE_COLUMNS),
        "lambda_home",
        "lambda_away",
    )


def compute_fixture_goal_rates(team_matches: DataFrame) -> DataFrame:
    """Compute expected goals for every predictable open fixture from the finished matches in ``team_matches``."""
    return get_predictable_fixtures(
        validate_fixtures(
            build_match_features(team_matches, team_goal_averages(team_matches))
        )
    )


def build_match_predictions(fixture_rates: DataFrame) -> DataFrame:
    """Return two rows per fixture, one per side, with its goal rate and win, draw and loss probabilities."""
    sides = explode_sides(
        round_columns(
            outcome_probabilities(fixture_rates), "home_win", "draw", "away_win"
        ),
        team_id=("home_team_id", "away_team_id"),
        opponent_team_id=("away_team_id", "home_team_id"),
        goal_rate=("lambda_home", "lambda_away"),
        win_probability=("home_win", "away_win"),
        loss_probability=("away_win", "home_win"),
    )
    return sides.selectExpr(
        *SIDE_COLUMNS,
        "goal_rate AS `lambda`",
        "win_probability",
        "draw AS draw_probability",
        "loss_probability",
    )


def with_prediction_timestamp(
    df: DataFrame, timestamp_col: str, run_time: datetime
) -> DataFrame:
    """Add a column with the timestamp of the prediction run."""
    return df.withColumn(timestamp_col, timestamp_literal(run_time))


def pivot_side_rates(sides: DataFrame, rate_col: str) -> DataFrame:
    """Pivot per-side goal rates into one row per fixture and season.

    Duplicate sides are merged by taking the maximum of each column. Non-finite rates are treated
    as null; negative rates are kept so that validation can detect them.
    """
    return (
        sides.withColumn("_rate", finite_or_null(f"`{rate_col}`"))
        .groupBy("fixture_id", "season_id")
        .agg(
            *exprs(
                "max(team_id) FILTER (WHERE is_home) AS home_team_id",
                "max(team_id) FILTER (WHERE NOT is_home) AS away_team_id",
                "max(_rate) FILTER (WHERE is_home) AS lambda_home",
                "max(_rate) FILTER (WHERE NOT is_home) AS lambda_away",
            )
        )
    )


def score_supplied_rates(fixture_rates: DataFrame) -> DataFrame:
    """Compute unrounded outcome probabilities and the scoreline grid's probability mass for fixtures with valid rates."""
    valid_df = fixture_rates.filter(are_valid_goal_rates("lambda_home", "lambda_away"))
    return outcome_probabilities(valid_df).selectExpr(
        "fixture_id",
        "season_id",
        "home_win",
        "draw",
        "away_win",
        "home_win + draw + away_win AS covered_mass",
    )
