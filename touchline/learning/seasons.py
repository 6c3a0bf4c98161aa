"""Predict a team's final points from the first half of its season."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from touchline.forecast.replay import split_seasons
from touchline.functions.expressions import exprs
from touchline.learning.linear import (
    linear_score_exprs,
    build_training_set,
    build_weight_table,
)
from touchline.operators.staging import to_match_sides
from touchline.operators.standings import SEASON_TEAM_KEYS

_TYPICAL_POINTS_PER_GAME = 1.37

# Early-season form per match, shrunk towards the average with a prior of six typical matches.
_FEATURES = {
    "points_form": f"(early_points - {_TYPICAL_POINTS_PER_GAME}D * early_matches) / (early_matches + 6)",
    "goal_form": "early_margin / (early_matches + 6)",
    "close_goal_form": "early_close_margin / (early_matches + 6)",
}
_RECORD_COLUMNS = ("early_matches", "early_points", "total_matches", "final_points")


def build_half_season_records(results_df: DataFrame) -> DataFrame:
    """Compute first-half totals, full-season totals and features per season and team.

    Teams with no match in the first half of the season are excluded.
    """

    def clipped_margin_sql(limit: int) -> str:
        return f"sum(greatest(-{limit}, least({limit}, goals_scored - goals_against))) FILTER (WHERE is_early)"

    records_df = (
        to_match_sides(split_seasons(results_df, Fraction(1, 2)))
        .groupBy(*SEASON_TEAM_KEYS, "season_ended_at")
        .agg(
            *exprs(
                "count_if(is_early) AS early_matches",
                "sum(points) FILTER (WHERE is_early) AS early_points",
                "count(*) AS total_matches",
                "sum(points) AS final_points",
                f"{clipped_margin_sql(8)} AS early_margin",
                f"{clipped_margin_sql(3)} AS early_close_margin",
            )
        )
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return records_df.filter("early_matches > 0").selectExpr("*", *feature_exprs)


def fit_points_model(records_df: DataFrame) -> DataFrame:
    """Fit a ridge regression of points per remaining match on early-season form and return its weight table.

    With no training data, the model falls back to each team's smoothed early-season points per game.
    """
    label = "(final_points - early_points) / (total_matches - early_matches)"
    training_df = build_training_set(
        records_df.filter("total_matches > early_matches"), list(_FEATURES), label
    )
    weights = [1.0, 0.0, 0.0, _TYPICAL_POINTS_PER_GAME]
    if not training_df.isEmpty():
        model = LinearRegression(solver="normal", regParam=0.01).fit(training_df)
        weights = [*model.coefficients.toArray(), model.intercept]
    return build_weight_table(
        records_df.sparkSession, list(_FEATURES), {"later_pace": weights}
    )


def predict_final_points(records_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return each record with ``predicted_points``, clipping the points per remaining match to [0, 3]."""
    points_per_match = (
        f"greatest(0, least(3, {linear_score_exprs(weights_df)['later_pace']}))"
    )
    return records_df.selectExpr(
        *SEASON_TEAM_KEYS,
        *_RECORD_COLUMNS,
        f"early_points + (total_matches - early_matches) * {points_per_match} AS predicted_points",
    )
