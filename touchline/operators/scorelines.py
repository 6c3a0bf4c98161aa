"""Scoreline probabilities that model home and away goals as independent Poisson variables.

Inputs must have valid rates in ``lambda_home`` and ``lambda_away``. The score grid is truncated at
``max_goals`` per side and is not renormalised, so its probabilities sum to slightly less than 1. Sums
over the grid are unrolled into arithmetic expressions, which Spark compiles and evaluates without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.functions.expressions import comma_separated

MAX_GOALS = 10


def _with_goal_probabilities(df: DataFrame, max_goals: int, **rates: str) -> DataFrame:
    """Add columns ``<side>_0`` to ``<side>_<max_goals>`` with the Poisson probability of each goal count.

    Each probability is a product that starts at exp(-rate), so it is correct for a rate of 0 and cannot
    overflow for a very large rate. Coalescing nulls first keeps null checks out of the generated code.
    """
    base_exprs, probability_exprs = [], []
    for side, rate in rates.items():
        base_exprs += [
            f"coalesce({rate}, double('NaN')) AS {side}",
            f"coalesce(exp(-{rate}), double('NaN')) AS {side}_0",
        ]
        for goals in range(1, max_goals + 1):
            factors = [f"{side}_0", *[side] * goals, f"{1 / math.factorial(goals)!r}D"]
            probability_exprs.append(f"{' * '.join(factors)} AS {side}_{goals}")
    return df.selectExpr("*", *base_exprs).selectExpr("*", *probability_exprs)


def _with_home_away_probabilities(rates: DataFrame, max_goals: int) -> DataFrame:
    return _with_goal_probabilities(
        rates, max_goals, _home="lambda_home", _away="lambda_away"
    )


def _probability_array_sql(side: str, max_goals: int) -> str:
    return (
        f"array({comma_separated(f'{side}_{goals}' for goals in range(max_goals + 1))})"
    )


def _grid_sum_sql(predicate: Callable[[int, int], bool], max_goals: int) -> str:
    """Build SQL for the total probability of the (home, away) scorelines that satisfy ``predicate``."""
    terms = []
    for home in range(max_goals + 1):
        away_cols = [
            f"_away_{away}" for away in range(max_goals + 1) if predicate(home, away)
        ]
        if away_cols:
            terms.append(f"_home_{home} * ({' + '.join(away_cols)})")
    return " + ".join(terms) or "0D"


def goal_distribution(sides: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Explode each row into one row per ``goals`` count, with its ``probability`` at the row's ``lambda``."""
    probabilities_df = _with_goal_probabilities(sides, max_goals, _side="`lambda`")
    exploded_df = probabilities_df.selectExpr(
        "*",
        f"posexplode({_probability_array_sql('_side', max_goals)}) AS (goals, probability)",
    )
    return exploded_df.selectExpr(
        *sides.columns, "bigint(goals) AS goals", "probability"
    )


def scoreline_probabilities(rates: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Explode each fixture into one row per (``home_goals``, ``away_goals``) pair, with its ``probability``."""
    return (
        _with_home_away_probabilities(rates, max_goals)
        .selectExpr(
            "*",
            f"posexplode({_probability_array_sql('_home', max_goals)}) AS (home_goals, home_chance)",
        )
        .selectExpr(
            "*",
            f"posexplode({_probability_array_sql('_away', max_goals)}) AS (away_goals, away_chance)",
        )
        .selectExpr(
            *rates.columns,
            "bigint(home_goals) AS home_goals",
            "bigint(away_goals) AS away_goals",
            "home_chance * away_chance AS probability",
        )
    )


def outcome_probabilities(rates: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Add the ``home_win``, ``draw`` and ``away_win`` probabilities."""
    return _with_home_away_probabilities(rates, max_goals).selectExpr(
        *rates.columns,
        f"{_grid_sum_sql(lambda home, away: home > away, max_goals)} AS home_win",
        f"{_grid_sum_sql(lambda home, away: home == away, max_goals)} AS draw",
        f"{_grid_sum_sql(lambda home, away: home < away, max_goals)} AS away_win",
    )


def outcome_probabilities_from_lead(
    rates: DataFrame, lead: str, max_goals: int = MAX_GOALS
) -> DataFrame:
    """Like :func:`outcome_probabilities`, for a home side that is already ``lead`` goals ahead."""
    margins = range(-max_goals, max_goals + 1)

    def build_margin_sql(margin: int) -> str:
        return f"{_grid_sum_sql(lambda home, away: away - home == margin, max_goals)} AS _margin_{margin + max_goals}"

    def build_sum_sql(comparison: str) -> str:
        return " + ".join(
            f"IF({lead} {comparison} {margin}, _margin_{margin + max_goals}, 0D)"
            for margin in margins
        )

    margins_df = _with_home_away_probabilities(rates, max_goals).selectExpr(
        *rates.columns, *map(build_margin_sql, margins)
    )
    return margins_df.selectExpr(
        *rates.columns,
        f"{build_sum_sql('>')} AS home_win",
        f"{build_sum_sql('=')} AS draw",
        f"{build_sum_sql('<')} AS away_win",
    )


def with_goal_outlook(rates: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Add the most likely score and the probabilities of 3+ goals, both teams scoring and clean sheets."""

    def build_mode_sql(rate: str) -> str:
        # A Poisson distribution with a positive integer rate has two modes; use the smaller one.
        return f"least(greatest(ceil({rate}) - 1, 0), {max_goals})"

    def build_max_probability_sql(side: str) -> str:
        return f"array_max({_probability_array_sql(side, max_goals)})"

    return _with_home_away_probabilities(rates, max_goals).selectExpr(
        *rates.columns,
        f"{_grid_sum_sql(lambda home, away: home + away >= 3, max_goals)} AS three_plus_goals",
        f"{_grid_sum_sql(lambda home, away: home > 0 and away > 0, max_goals)} AS both_score",
        f"{_grid_sum_sql(lambda home, away: away == 0, max_goals)} AS home_clean_sheet",
        f"{_grid_sum_sql(lambda home, away: home == 0, max_goals)} AS away_clean_sheet",
        f"{build_mode_sql('lambda_home')} AS likeliest_home_goals",
        f"{build_mode_sql('lambda_away')} AS likeliest_away_goals",
        f"{build_max_probability_sql('_home')} * {build_max_probability_sql('_away')} AS likeliest_probability",
    )
