"""Forecast comparisons: two models on the same fixtures, or title probabilities on two dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.functions.keys import surrogate_key
from touchline.functions.scores import IS_FINISHED, match_outcome
from touchline.operators.predictions import SIDE_PROBABILITIES
from touchline.operators.skew import attach
from touchline.operators.standings import SEASON_TEAM_KEYS


def compute_paired_errors(
    predictions: DataFrame, supplied_predictions: DataFrame, match_states: DataFrame
) -> DataFrame:
    """Compute the Brier scores ``own_error`` and ``supplied_error`` for each fixture that both models forecast.

    Both are null unless the match's latest state is a valid result and it was played after the prediction was made.
    """
    valid_df = match_states.filter(
        f"{IS_FINISHED} AND home_team_score >= 0 AND away_team_score >= 0"
    )
    outcome = match_outcome("home_team_score", "away_team_score").alias("outcome")
    results = valid_df.select(*exprs("match_id AS fixture_id", "match_date"), outcome)

    def brier_score_sql(*probability_cols: str) -> str:
        pairs = zip(probability_cols, ("home", "draw", "away"), strict=True)
        squared_errors = " + ".join(
            f"pow({column} - int(outcome = '{label}'), 2)" for column, label in pairs
        )
        return f"IF(match_date > prediction_date, {squared_errors}, NULL)"

    paired = predictions.filter("is_home").join(
        supplied_predictions, ["fixture_id", "season_id"]
    )
    return paired.join(results, "fixture_id", "left").selectExpr(
        "fixture_id",
        "season_id",
        f"{brier_score_sql(*SIDE_PROBABILITIES)} AS own_error",
        f"{brier_score_sql('home_win', 'draw', 'away_win')} AS supplied_error",
    )


def summarise_errors(errors: DataFrame) -> DataFrame:
    """Compute both mean errors and the ``standard_error`` of their difference, per season and overall (null season)."""
    metrics = exprs(
        "count(*) AS paired",
        "count(own_error) AS settled",
        "avg(own_error) AS own_error",
        "avg(supplied_error) AS supplied_error",
        "try_divide(stddev_samp(own_error - supplied_error), sqrt(count(own_error))) AS standard_error",
    )
    return (
        errors.groupBy("season_id")
        .agg(*metrics)
        .unionByName(errors.agg(*metrics), allowMissingColumns=True)
    )


def compare_title_forecasts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the old and new title probability and the ``season_action`` for each team with a non-null id.

    A season is ``added`` or ``removed`` if it is in only one forecast, ``kept`` if the new forecast marks it
    ``reused``, and ``changed`` otherwise.
    """
    combined = old_df.selectExpr(
        *SEASON_TEAM_KEYS, "title_probability AS old_probability"
    ).unionByName(
        new_df.selectExpr(
            *SEASON_TEAM_KEYS, "title_probability AS new_probability", "reused"
        ),
        allowMissingColumns=True,
    )
    action = """CASE WHEN count(old_probability) = 0 THEN 'added' WHEN count(new_probability) = 0 THEN 'removed'
                     WHEN max(reused) THEN 'kept' ELSE 'changed' END AS season_action"""
    prob_cols = ("old_probability", "new_probability")
    teams = (
        combined.dropna(subset="team_id")
        .groupBy(*SEASON_TEAM_KEYS)
        .agg(*exprs(*(f"max({c}) AS {c}" for c in prob_cols)))
    )
    changes = attach(
        teams, combined.groupBy("season_id").agg(*exprs(action)), ["season_id"]
    )
    return changes.select(*SEASON_TEAM_KEYS, "season_action", *prob_cols)


def with_mart_metrics(
    teams: DataFrame, match_fact: DataFrame, snapshots: DataFrame, snapshot_date: date
) -> DataFrame:
    """Add each team's mart row counts (``predicted_rows``, ``snapshot_rows``) and ``new_points`` on ``snapshot_date``."""
    join_keys = ["season_id", "team_key"]
    fact_counts = (
        match_fact.dropna(subset="win_probability")
        .groupBy(*join_keys)
        .agg(*exprs("count(*) AS predicted_rows"))
    )
    points_sql = f"max(IF(snapshot_date = DATE '{snapshot_date}', cumulative_points, NULL)) AS new_points"
    snapshot_metrics = snapshots.groupBy(*join_keys).agg(
        *exprs("count(*) AS snapshot_rows", points_sql)
    )
    keyed_teams = teams.withColumn("team_key", surrogate_key("team_id"))
    joined = keyed_teams.join(fact_counts, join_keys, "left").join(
        snapshot_metrics, join_keys, "left"
    )
    return joined.drop("team_key").fillna(0, ["predicted_rows", "snapshot_rows"])
