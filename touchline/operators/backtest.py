"""Backtesting and evaluation metrics for the match model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.dates import utc_epoch_day
from touchline.functions.expressions import exprs
from touchline.functions.numbers import rounded_ratio, to_thousandths
from touchline.functions.scores import match_outcome
from touchline.operators.predictions import round_columns, with_goal_rates
from touchline.operators.scorelines import (
    MAX_GOALS,
    outcome_probabilities,
    scoreline_probabilities,
)
from touchline.operators.skew import top_n_per_key

BACKTEST_COLUMNS = (
    "match_id",
    "competition_id",
    "season_id",
    "lambda_home",
    "lambda_away",
    "home_win",
    "draw",
    "away_win",
    "home_goals",
    "away_goals",
    "outcome",
)

# Lower bound for log loss: stored probabilities can be 0, and one such match would dominate the mean.
MIN_PROBABILITY = 0.001


def with_venue_history(results: DataFrame) -> DataFrame:
    """Add the home team's home totals and the away team's away totals from earlier dates in the season.

    Adds ``<side>_matches``, ``<side>_scored`` and ``<side>_conceded``, all 0 without history. The running
    sums use one row per team and date, so window partitions are bounded by the number of days in the season.
    """
    matches = results.select(
        *exprs(
            "match_id", "competition_id", "season_id", "home_team_id", "away_team_id"
        ),
        *exprs("home_team_score AS home_goals", "away_team_score AS away_goals"),
        utc_epoch_day("match_date").alias("day"),
    )
    enriched = matches
    for side, opponent_side in (("home", "away"), ("away", "home")):
        keys = ["season_id", f"{side}_team_id", "day"]
        daily = matches.groupBy(*keys).agg(
            *exprs(
                "count(*) AS matches",
                f"sum({side}_goals) AS scored",
                f"sum({opponent_side}_goals) AS conceded",
            )
        )
        window = f"OVER (PARTITION BY season_id, {side}_team_id ORDER BY day ROWS UNBOUNDED PRECEDING)"
        prior_totals = (
            f"sum({name}) {window} - {name} AS {side}_{name}"
            for name in ("matches", "scored", "conceded")
        )
        history = daily.selectExpr(*keys, *prior_totals)
        enriched = enriched.join(history.hint("merge"), keys)
    return enriched


def backtest_predictions(results: DataFrame) -> DataFrame:
    """Return each result that has history for both teams, with the model's prediction as of the previous day."""
    averages = {
        f"{side}_{metric}": rounded_ratio(f"{side}_{metric}", f"{side}_matches")
        for side in ("home", "away")
        for metric in ("scored", "conceded")
    }
    features = (
        with_venue_history(results)
        .filter("least(home_matches, away_matches) > 0")
        .withColumns(averages)
    )
    predictions = outcome_probabilities(
        round_columns(with_goal_rates(features), "lambda_home", "lambda_away")
    )
    return (
        round_columns(predictions, "home_win", "draw", "away_win")
        .withColumn("outcome", match_outcome("home_goals", "away_goals"))
        .select(*BACKTEST_COLUMNS, "home_team_id", "away_team_id")
    )


def compute_scorecard(backtest: DataFrame) -> DataFrame:
    """Compute accuracy, Brier score, log loss and mean absolute goal error per season."""
    predicted_outcome = """CASE greatest(home_win, draw, away_win)
                       WHEN home_win THEN 'home' WHEN draw THEN 'draw' ELSE 'away'
                   END"""
    outcome_prob = (
        "CASE outcome WHEN 'home' THEN home_win WHEN 'draw' THEN draw ELSE away_win END"
    )
    return backtest.groupBy("season_id").agg(
        *exprs(
            "count(*) AS matches",
            f"avg(int(outcome = {predicted_outcome})) AS accuracy",
            f"avg(home_win * home_win + draw * draw + away_win * away_win - 2 * {outcome_prob} + 1) AS brier_score",
            f"avg(-ln(greatest({outcome_prob}, {MIN_PROBABILITY}D))) AS log_loss",
            "avg(abs(lambda_home - home_goals) + abs(lambda_away - away_goals)) / 2 AS goal_error",
        )
    )


def count_forecast_hits(backtest: DataFrame) -> DataFrame:
    """Count forecasts and hits per outcome and predicted probability. Returns at most 3 x 1,001 rows."""
    forecasts = backtest.selectExpr(
        "outcome AS happened",
        "stack(3, 'home', home_win, 'draw', draw, 'away', away_win) AS (predicted, probability)",
    )
    return forecasts.groupBy(
        *exprs("predicted AS outcome"),
        to_thousandths("probability").alias("thousandths"),
    ).agg(*exprs("count(*) AS forecasts", "count_if(predicted = happened) AS hits"))


def calibration(backtest: DataFrame) -> DataFrame:
    """Compare predicted probabilities with observed rates, in ten probability bins per outcome."""
    return (
        count_forecast_hits(backtest)
        .groupBy(*exprs("outcome", "least(thousandths DIV 100, 9) AS band"))
        .agg(
            *exprs(
                "sum(forecasts) AS forecasts",
                "sum(hits) AS hits",
                "sum(thousandths * forecasts) / sum(forecasts) / 1000 AS mean_probability",
                "sum(hits) / sum(forecasts) AS observed_rate",
            )
        )
    )


def compute_scoreline_fit(backtest: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Compute observed and expected counts for every scoreline in the grid, including those with zero counts."""
    matches = backtest.selectExpr(
        "lambda_home",
        "lambda_away",
        "home_goals AS home_scored",
        "away_goals AS away_scored",
    )
    scorelines = scoreline_probabilities(matches, max_goals).selectExpr(
        "home_goals",
        "away_goals",
        "home_goals = home_scored AND away_goals = away_scored AS happened",
        "probability",
    )
    grid_size = max_goals + 1
    zero_grid = backtest.sparkSession.range(
        grid_size * grid_size, numPartitions=1
    ).selectExpr(f"id DIV {grid_size}", f"id % {grid_size}", "false", "0D")
    return (
        scorelines.union(zero_grid)
        .groupBy("home_goals", "away_goals")
        .agg(*exprs("count_if(happened) AS observed", "sum(probability) AS expected"))
    )


def find_biggest_upsets(backtest: DataFrame, limit: int = 3) -> DataFrame:
    """Return each season's lowest-probability wins, breaking ties by the larger goal margin."""
    wins = backtest.filter("outcome <> 'draw'").selectExpr(
        "season_id",
        "match_id",
        "IF(outcome = 'home', home_team_id, away_team_id) AS winner_id",
        "IF(outcome = 'home', away_team_id, home_team_id) AS loser_id",
        "greatest(home_goals, away_goals) AS winner_goals",
        "least(home_goals, away_goals) AS loser_goals",
        "IF(outcome = 'home', home_win, away_win) AS win_probability",
    )
    ranked = top_n_per_key(
        wins,
        ["season_id"],
        "win_probability, loser_goals - winner_goals, match_id",
        limit,
        "upset_rank",
    )
    return ranked.selectExpr(
        "season_id", "bigint(upset_rank) AS upset_rank", *wins.columns[1:]
    )
