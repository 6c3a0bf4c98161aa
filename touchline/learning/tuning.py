"""Tune and calibrate the match model against its historical performance."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs, comma_separated
from touchline.functions.numbers import to_thousandths
from touchline.learning.matches import OUTCOMES, TYPICAL_GOALS
from touchline.operators.backtest import count_forecast_hits, with_venue_history
from touchline.operators.predictions import with_goal_rates
from touchline.operators.skew import attach
from touchline.sources.scratch import materialize

PRIOR_WEIGHTS = (1, 2, 4, 8, 16)
RHO_LIMIT = 0.3

_ERROR_TOLERANCE = 1e-9
_GRID_STEPS = 32


def tune_shrinkage(
    results_df: DataFrame, prior_weights: Sequence[int] = PRIOR_WEIGHTS
) -> DataFrame:
    """Compute the goal MSE per competition when averages are smoothed with ``prior_weight`` typical matches.

    ``is_best`` flags the smallest weight whose error is within tolerance of the minimum.
    """
    prior_goals = f"{TYPICAL_GOALS}D * prior_weight"
    smoothed_cols = {
        f"{side}_{metric}": F.expr(
            f"({side}_{metric} + {prior_goals}) / ({side}_matches + prior_weight)"
        )
        for side in ("home", "away")
        for metric in ("scored", "conceded")
    }
    weight_grid = f"explode(array({comma_separated(f'{weight}L' for weight in prior_weights)})) AS prior_weight"
    trials_df = (
        with_venue_history(results_df)
        .selectExpr("*", weight_grid)
        .withColumns(smoothed_cols)
    )
    errors_df = (
        with_goal_rates(trials_df)
        .groupBy("competition_id", "prior_weight")
        .agg(
            *exprs(
                "count(*) AS matches",
                "avg(pow(lambda_home - home_goals, 2) + pow(lambda_away - away_goals, 2)) / 2 AS mean_squared_error",
            )
        )
    )
    min_error_df = errors_df.selectExpr(
        "*", "min(mean_squared_error) OVER (PARTITION BY competition_id) AS least_error"
    )
    order_by = f"mean_squared_error - least_error > {_ERROR_TOLERANCE}, prior_weight"
    is_best = f"row_number() OVER (PARTITION BY competition_id ORDER BY {order_by}) = 1 AS is_best"
    return min_error_df.selectExpr(*errors_df.columns, is_best)


def fit_low_score_dependence(backtest_df: DataFrame) -> DataFrame:
    """Estimate ``rho`` of Dixon and Coles (1997) per competition by maximum likelihood.

    A negative ``rho`` means more low-scoring draws. Each low score contributes a factor of
    1 + slope * rho, so the log-likelihood is concave. A coarse and a fine grid search each count the
    grid points where its derivative is positive, narrowing the optimum to 1/1024 of the range.
    """
    slope = """CASE WHEN home_goals + away_goals = 0 THEN -lambda_home * lambda_away
                    WHEN home_goals = 0 THEN lambda_home
                    WHEN away_goals = 0 THEN lambda_away
                    ELSE -1 END AS slope"""
    low_scores_df = backtest_df.filter(
        "greatest(home_goals, away_goals) <= 1 AND least(lambda_home, lambda_away) > 0"
    )
    slopes_df = materialize(
        low_scores_df.groupBy(*exprs("competition_id", slope)).agg(
            *exprs("count(*) AS matches")
        )
    )

    def narrow_interval(interval_df: DataFrame, step: float) -> DataFrame:
        # Clamping a non-positive factor produces a very large derivative that points back to the feasible region.
        num_increasing = " + ".join(
            f"int(sum(matches * slope / greatest(1 + slope * (low + {index * step!r}D), 1e-100)) > 0)"
            for index in range(1, _GRID_STEPS)
        )
        return interval_df.groupBy("competition_id").agg(
            *exprs(
                "sum(matches) AS low_score_matches",
                f"min(low) + {step!r}D * ({num_increasing}) AS low",
            )
        )

    coarse_step = 2 * RHO_LIMIT / _GRID_STEPS
    fine_step = coarse_step / _GRID_STEPS
    coarse_df = narrow_interval(
        slopes_df.selectExpr("*", f"-{RHO_LIMIT}D AS low"), coarse_step
    )
    fine_df = narrow_interval(
        attach(
            slopes_df, coarse_df.select("competition_id", "low"), ["competition_id"]
        ),
        fine_step,
    )
    return fine_df.selectExpr(
        "competition_id", "low_score_matches", f"low + {fine_step / 2!r}D AS rho"
    )


def fit_recalibration(backtest_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression of observed hit rate on predicted probability for each outcome.

    The input is pre-aggregated to counts per thousandth of probability, so each outcome has at most 1,001 rows.
    """
    counts = count_forecast_hits(backtest_df)
    schema = f"{counts.schema.toDDL()}, calibrated_probability DOUBLE"
    return counts.groupBy("outcome").applyInArrow(_pool_adjacent_violators, schema)


def _pool_adjacent_violators(counts: pa.Table) -> pa.Table:
    sorted_counts = counts.sort_by("thousandths")
    pools: list[tuple[int, int, int]] = []
    for hits, forecasts in zip(
        sorted_counts["hits"].to_pylist(),
        sorted_counts["forecasts"].to_pylist(),
        strict=True,
    ):
        pool_size = 1
        while pools and pools[-1][0] * forecasts > hits * pools[-1][1]:
            prev_hits, prev_forecasts, prev_size = pools.pop()
            hits, forecasts, pool_size = (
                hits + prev_hits,
                forecasts + prev_forecasts,
                pool_size + prev_size,
            )
        pools.append((hits, forecasts, pool_size))
    hit_rates = [
        hits / forecasts
        for hits, forecasts, pool_size in pools
        for _ in range(pool_size)
    ]
    return sorted_counts.append_column(
        "calibrated_probability", pa.array(hit_rates, pa.float64())
    )


def recalibrate(predictions_df: DataFrame, calibration_df: DataFrame) -> DataFrame:
    """Replace ``home_win``, ``draw`` and ``away_win`` with their calibrated probabilities.

    A probability not seen during fitting uses the calibration of the nearest lower one that was,
    or of the lowest one if there is none below it.
    """
    window = "OVER (PARTITION BY outcome ORDER BY thousandths)"
    ranges_df = calibration_df.selectExpr(
        "outcome",
        "calibrated_probability",
        f"nvl2(lag(thousandths) {window}, thousandths, 0) AS first",
        f"coalesce(lead(thousandths) {window} - 1, 1000) AS last",
    )
    calibrated_df = predictions_df
    for outcome, column in OUTCOMES.items():
        lookup_df = ranges_df.filter(f"outcome = '{outcome}'").selectExpr(
            "explode(sequence(first, last)) AS _stated",
            f"calibrated_probability AS {column}",
        )
        calibrated_df = calibrated_df.withColumn(
            "_stated", to_thousandths(column)
        ).drop(column)
        calibrated_df = calibrated_df.join(lookup_df, "_stated", "left").drop("_stated")
    return calibrated_df.select(*predictions_df.columns)
