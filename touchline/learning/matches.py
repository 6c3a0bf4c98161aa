"""Match models that predict outcome probabilities and expected goals from both teams' previous results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from touchline.functions.dates import utc_epoch_day
from touchline.functions.expressions import exprs, comma_separated
from touchline.functions.scores import IS_FINISHED, match_outcome
from touchline.learning.linear import (
    fit_to_convergence,
    linear_score_exprs,
    build_training_set,
    build_weight_table,
)
from touchline.operators.skew import attach
from touchline.operators.staging import explode_sides

OUTCOMES = {"home": "home_win", "draw": "draw", "away": "away_win"}
TYPICAL_GOALS = 1.35

# Each horizon is (lookback in days, prior weight). The prior weight is the number of typical matches used for smoothing.
_TEAM_HORIZONS = {"recent": (240, 6), "lasting": (1_100, 8)}
_COMPETITION_HORIZONS = {"usual": (1_100, 40)}

_TEAM_FEATURES = tuple(
    f"{horizon}_{metric}"
    for horizon in _TEAM_HORIZONS
    for metric in ("scored", "conceded")
)
MATCH_FEATURES = (
    *(f"home_{name}" for name in _TEAM_FEATURES),
    *(f"away_{name}" for name in _TEAM_FEATURES),
    "usual_home",
    "usual_away",
)

# The same features from one side's perspective, as (home side, away side) expression pairs.
_SIDE_FEATURES = {
    **{f"own_{name}": (f"home_{name}", f"away_{name}") for name in _TEAM_FEATURES},
    **{f"other_{name}": (f"away_{name}", f"home_{name}") for name in _TEAM_FEATURES},
    "own_usual": ("usual_home", "usual_away"),
    "other_usual": ("usual_away", "usual_home"),
    "at_home": ("1D", "0D"),
}


def _compute_log_averages(
    df: DataFrame, key: str, horizons: Mapping[str, tuple[int, int]], **goal_cols: str
) -> DataFrame:
    """Compute, per key and day, the log ratio of smoothed mean goals on earlier days to ``TYPICAL_GOALS``.

    Rows are pre-aggregated by day, so even a skewed key's window partition has at most one row per day.
    """
    aggregations = {
        name: f"sum(double(coalesce({column}, 0)))"
        for name, column in goal_cols.items()
    }
    aggregations["played"] = "count(home_goals)"
    daily_df = df.groupBy(key, "day").agg(
        *exprs(*(f"{expr} AS {name}" for name, expr in aggregations.items()))
    )

    def rolling_sum_sql(name: str, days: int) -> str:
        frame = f"PARTITION BY {key} ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND"
        return " - ".join(
            f"coalesce(sum({name}) OVER ({frame} {lag} PRECEDING), 0)"
            for lag in (1, days + 1)
        )

    def log_ratio_sql(name: str, days: int, prior: int) -> str:
        return f"ln((({rolling_sum_sql(name, days)}) / {TYPICAL_GOALS}D + {prior}) / ({rolling_sum_sql('played', days)} + {prior}))"

    feature_exprs = (
        f"{log_ratio_sql(name, *params)} AS {horizon}_{name}"
        for horizon, params in horizons.items()
        for name in goal_cols
    )
    return daily_df.selectExpr(key, "day", *feature_exprs)


def build_match_features(matches_df: DataFrame) -> DataFrame:
    """Return each validated match with its result, if finished, and features computed from earlier dates only."""
    base_df = matches_df.select(
        *exprs(
            "match_id", "competition_id", "home_team_id", "away_team_id", "match_date"
        ),
        *exprs(
            *(
                f"IF({IS_FINISHED}, {side}_team_score, NULL) AS {side}_goals"
                for side in ("home", "away")
            )
        ),
        utc_epoch_day("match_date").alias("day"),
    )
    sides_df = explode_sides(
        base_df,
        team_id=("home_team_id", "away_team_id"),
        own_goals=("home_goals", "away_goals"),
        other_goals=("away_goals", "home_goals"),
    )
    team_avg_df = _compute_log_averages(
        sides_df, "team_id", _TEAM_HORIZONS, scored="own_goals", conceded="other_goals"
    )
    competition_avg_df = _compute_log_averages(
        base_df,
        "competition_id",
        _COMPETITION_HORIZONS,
        home="home_goals",
        away="away_goals",
    )
    features_df = attach(base_df, competition_avg_df, ["competition_id", "day"])
    for side in ("home", "away"):
        history_df = team_avg_df.toDF(
            f"{side}_team_id", "day", *(f"{side}_{name}" for name in _TEAM_FEATURES)
        )
        features_df = features_df.join(
            history_df.hint("merge"), [f"{side}_team_id", "day"]
        )
    outcome = match_outcome("home_goals", "away_goals").alias("outcome")
    return features_df.select(
        "match_id", "match_date", "home_goals", "away_goals", outcome, *MATCH_FEATURES
    )


def _with_prior_results(results_df: DataFrame) -> DataFrame:
    """Append one synthetic result per outcome between typical teams, as a prior that lets tiny datasets be fitted."""
    prior_df = results_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "stack(3, 2L, 1L, 'home', 1L, 1L, 'draw', 1L, 2L, 'away') AS (home_goals, away_goals, outcome)",
        *(f"0D AS {name}" for name in MATCH_FEATURES),
    )
    return results_df.select(*prior_df.columns).union(prior_df)


def fit_outcome_model(results_df: DataFrame) -> DataFrame:
    """Fit a multinomial logistic regression of the outcome on the features and return its weight table."""
    label = (
        f"array_position(array({comma_separated(map(repr, OUTCOMES))}), outcome) - 1"
    )
    estimator = LogisticRegression(family="multinomial", regParam=0.001, tol=1e-6)
    model = fit_to_convergence(
        estimator,
        build_training_set(_with_prior_results(results_df), MATCH_FEATURES, label),
    )
    rows = zip(
        OUTCOMES,
        model.coefficientMatrix.toArray(),
        model.interceptVector.toArray(),
        strict=True,
    )
    return build_weight_table(
        results_df.sparkSession,
        MATCH_FEATURES,
        {name: [*coefs, intercept] for name, coefs, intercept in rows},
    )


def predict_outcomes(features_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return each match's actual outcome and its predicted home win, draw and away win probabilities."""
    # Clip the logits to keep every probability strictly between 0 and 1.
    odds = (
        f"exp(greatest(-15, least(15, {logit}))) AS {name}_odds"
        for name, logit in linear_score_exprs(weights_df).items()
    )
    total_odds = " + ".join(f"{name}_odds" for name in OUTCOMES)
    probabilities = (
        f"{name}_odds / ({total_odds}) AS {column}" for name, column in OUTCOMES.items()
    )
    return features_df.selectExpr("match_id", "outcome", *odds).selectExpr(
        "match_id", "outcome", *probabilities
    )


def compute_outcome_log_loss(
    predictions_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Return one row with the log loss of the predictions and of a baseline using the training class frequencies."""
    class_priors = training_df.selectExpr(
        *(f"coalesce(avg(int(outcome = '{name}')), 1 / 3)" for name in OUTCOMES)
    ).first()

    def log_loss_sql(probabilities: Iterable[str]) -> str:
        cases = comma_separated(
            f"'{name}', {prob}"
            for name, prob in zip(OUTCOMES, probabilities, strict=True)
        )
        return f"avg(-ln(greatest(decode(outcome, {cases}), 1e-15)))"

    return predictions_df.selectExpr(
        "count(*) AS matches",
        f"{log_loss_sql(OUTCOMES.values())} AS log_loss",
        f"{log_loss_sql(f'{prior!r}D' for prior in class_priors)} AS baseline_log_loss",
    )


def fit_goal_model(results_df: DataFrame) -> DataFrame:
    """Fit a Poisson regression of each side's goals on its side-relative features and return the weight table."""
    sides_df = explode_sides(
        _with_prior_results(results_df),
        goals=("home_goals", "away_goals"),
        **_SIDE_FEATURES,
    )
    feature_cols = list(_SIDE_FEATURES)
    estimator = GeneralizedLinearRegression(family="poisson", regParam=0.0001, tol=1e-3)
    model = estimator.fit(build_training_set(sides_df, feature_cols, "goals"))
    if model.summary.numIterations >= estimator.getMaxIter():
        raise RuntimeError("The goal model did not converge")
    return build_weight_table(
        results_df.sparkSession,
        feature_cols,
        {"log_rate": [*model.coefficients, model.intercept]},
    )


def predict_goal_rates(features_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return each match's actual score, if any, and the expected goals for both sides."""
    log_rate = linear_score_exprs(weights_df)["log_rate"]
    rates_df = features_df
    for index, side in enumerate(("home", "away")):
        side_exprs = (
            f"{pair[index]} AS {name}" for name, pair in _SIDE_FEATURES.items()
        )
        rate_expr = f"exp(greatest(-15, least(15, {log_rate}))) AS lambda_{side}"
        rates_df = rates_df.selectExpr("*", *side_exprs).selectExpr(
            *rates_df.columns, rate_expr
        )
    return rates_df.select(
        "match_id", "home_goals", "away_goals", "lambda_home", "lambda_away"
    )


def compute_goal_rate_mse(
    predictions_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Return one row with the mean squared error of the predicted rates and of a baseline using the training means."""
    means = (
        training_df.selectExpr("avg(home_goals)", "avg(away_goals)")
        .fillna(TYPICAL_GOALS)
        .first()
    )

    def mse_sql(home_rate: str, away_rate: str) -> str:
        return f"avg(pow({home_rate} - home_goals, 2) + pow({away_rate} - away_goals, 2)) / 2"

    return predictions_df.selectExpr(
        "count(home_goals) AS matches",
        f"{mse_sql('lambda_home', 'lambda_away')} AS squared_error",
        f"{mse_sql(*(f'{mean!r}D' for mean in means))} AS baseline_squared_error",
    )
