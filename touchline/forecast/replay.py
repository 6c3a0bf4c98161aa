"""Backtest the title forecast on completed seasons."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.forecast.season import DEFAULT_SEED, SeasonForecast
from touchline.functions.expressions import exprs
from touchline.operators.predictions import compute_fixture_goal_rates
from touchline.operators.skew import attach
from touchline.operators.staging import to_match_sides, team_match_rows
from touchline.operators.standings import (
    SEASON_TEAM_KEYS,
    season_totals,
    get_table_leaders,
)
from touchline.sources.scratch import materialize

REPLAY_SCENARIOS = 1_000


def split_seasons(results: DataFrame, cutoff: Fraction) -> DataFrame:
    """Add ``season_ended_at`` and ``is_early``, which flags the first ``cutoff`` fraction of a season's matchdays."""
    season_ends = results.groupBy("season_id").agg(
        *exprs("max(matchday) AS last_matchday", "max(match_date) AS season_ended_at")
    )
    is_early = f"{cutoff.denominator} * matchday <= {cutoff.numerator} * last_matchday AS is_early"
    return attach(results, season_ends, ["season_id"]).selectExpr(
        *results.columns, "season_ended_at", is_early
    )


def replay_title_odds(
    results: DataFrame,
    cutoff: Fraction = Fraction(3, 4),
    scenarios: int = REPLAY_SCENARIOS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each team's title probability as of the cutoff, with the actual outcome in ``came_first``."""
    flagged = materialize(
        split_seasons(results, cutoff).drop(
            "competition_id", "competition_type", "season_ended_at"
        )
    )
    matches_at_cutoff = team_match_rows(
        flagged.withColumn("status", F.expr("IF(is_early, 'FINISHED', 'SCHEDULED')"))
    )
    standings_at_cutoff = materialize(season_totals(matches_at_cutoff))
    fixtures = compute_fixture_goal_rates(matches_at_cutoff)
    titles = SeasonForecast(
        standings_at_cutoff, fixtures, scenarios, seed, require_fixtures=False
    ).title_probabilities()
    winners = get_table_leaders(season_totals(to_match_sides(flagged))).selectExpr(
        *SEASON_TEAM_KEYS, "true AS won"
    )
    return (
        titles.join(standings_at_cutoff, list(SEASON_TEAM_KEYS))
        .join(winners, list(SEASON_TEAM_KEYS), "left")
        .selectExpr(
            *SEASON_TEAM_KEYS,
            "total_points AS early_points",
            "title_probability",
            "won IS NOT NULL AS came_first",
        )
    )
