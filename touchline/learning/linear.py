"""Linear models trained with MLlib, stored as small weight tables and scored in plain SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.expressions import comma_separated, literal_table

INTERCEPT = "intercept"

# Distributed floating-point sums vary slightly between runs. Rounding the weights makes retraining reproducible.
_WEIGHT_DECIMALS = 5


def build_training_set(
    df: DataFrame, feature_cols: Sequence[str], label: str
) -> DataFrame:
    """Select the ``features`` vector and ``label`` columns that MLlib estimators expect."""
    vector = array_to_vector(
        F.expr(f"CAST(array({comma_separated(feature_cols)}) AS ARRAY<DOUBLE>)")
    )
    return df.select(vector.alias("features"), F.expr(f"double({label}) AS label"))


def fit_to_convergence(
    estimator: Estimator, training_df: DataFrame, iterations: int = 100
) -> Model:
    """Fit the estimator until it converges.

    MLlib stops silently at ``maxIter``, so refit with a higher limit whenever it is reached.
    """
    while (
        model := estimator.fit(training_df, {estimator.maxIter: iterations})
    ).summary.totalIterations >= iterations:
        iterations *= 4
    return model


def build_weight_table(
    spark: SparkSession,
    feature_cols: Sequence[str],
    weights: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Build a table of ``score``, ``feature`` and ``weight`` rows. Each score's last weight is its intercept."""
    rows = [
        (score, feature, round(float(weight), _WEIGHT_DECIMALS))
        for score, score_weights in weights.items()
        for feature, weight in zip(
            [*feature_cols, INTERCEPT], score_weights, strict=True
        )
    ]
    return literal_table(
        spark, rows, "score STRING, feature STRING, weight DOUBLE"
    ).coalesce(1)


def linear_score_exprs(weights_df: DataFrame) -> dict[str, str]:
    """Return the SQL expression for each score in a weight table, which has one row per score and feature."""
    terms_by_score: dict[str, list[str]] = {}
    for score, feature, weight in sorted(weights_df.collect()):
        terms_by_score.setdefault(score, []).append(
            f"{weight!r}D" + ("" if feature == INTERCEPT else f" * `{feature}`")
        )
    return {score: f"({' + '.join(terms)})" for score, terms in terms_by_score.items()}
