"""Jobs that train models on historical results. Models are written to the warehouse and read back for scoring."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline import clock
from touchline.forecast.season import DEFAULT_SEED
from touchline.functions.dates import timestamp_literal
from touchline.learning import matches, neighbours, seasons, styles, tuning
from touchline.operators.predictions import round_columns
from touchline.operators.scorelines import outcome_probabilities
from touchline.plans import inputs
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def get_training_cutoff(seasons_ago: int = 0) -> datetime:
    """Return the default training cutoff: the most recent 1 July, minus ``seasons_ago`` years."""
    today = clock.now()
    return datetime(today.year - (today.month < 7) - seasons_ago, 7, 1, tzinfo=UTC)


def _split_at_cutoff(
    df: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = df[column] < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _get_train_test_split(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    features = materialize(
        matches.build_match_features(inputs.read_valid_matches(spark, data_dir))
    )
    train_df, test_df = _split_at_cutoff(features, "match_date", cutoff)
    return train_df.filter("outcome IS NOT NULL"), test_df


def _report(warehouse: Warehouse, model_name: str, metrics: DataFrame) -> None:
    """Write and log a single-row report comparing the model's error with its baseline's."""
    log.info(
        "%s: %s",
        model_name,
        warehouse.replace(f"{model_name}_report", metrics).first().asDict(),
    )


def learn_match_outcomes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Train a home/draw/away classifier on results before the cutoff, and score the later results."""
    warehouse = Warehouse(spark, warehouse_dir)
    train_df, test_df = _get_train_test_split(
        spark, data_dir, cutoff or get_training_cutoff()
    )
    model = warehouse.replace(
        "models/match_outcomes", matches.fit_outcome_model(train_df)
    )
    predictions = matches.predict_outcomes(test_df.filter("outcome IS NOT NULL"), model)
    _report(
        warehouse,
        "models/match_outcomes",
        matches.compute_outcome_log_loss(predictions, train_df),
    )
    return predictions


def learn_goal_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Train an expected goals model on results before the cutoff, and predict both goal rates of every later match."""
    warehouse = Warehouse(spark, warehouse_dir)
    train_df, test_df = _get_train_test_split(
        spark, data_dir, cutoff or get_training_cutoff()
    )
    model = warehouse.replace("models/goal_rates", matches.fit_goal_model(train_df))
    predictions = matches.predict_goal_rates(test_df, model)
    _report(
        warehouse,
        "models/goal_rates",
        matches.compute_goal_rate_mse(predictions, train_df),
    )
    return predictions


def learn_final_points(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime | None = None,
    complete_before: datetime | None = None,
) -> DataFrame:
    """Train a final points model on first halves of league seasons that ended before the cutoff, and score later ones.

    Seasons with results on or after ``complete_before`` (default: 1 January this year) may be incomplete and are skipped.
    """
    half_season_records = materialize(
        seasons.build_half_season_records(inputs.read_league_results(spark, data_dir))
    )
    train_df, test_df = _split_at_cutoff(
        half_season_records,
        "season_ended_at",
        cutoff or get_training_cutoff(seasons_ago=1),
    )
    model = Warehouse(spark, warehouse_dir).replace(
        "models/final_points", seasons.fit_points_model(train_df)
    )
    completed_seasons, _ = _split_at_cutoff(
        test_df,
        "season_ended_at",
        complete_before or datetime(clock.now().year, 1, 1, tzinfo=UTC),
    )
    return seasons.predict_final_points(completed_seasons, model)


def learn_probability_recalibration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and write a monotonic calibration mapping from the match model's probabilities to observed frequencies."""
    calibration_model = tuning.fit_recalibration(
        inputs.read_backtest_results(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).replace(
        "models/recalibration", calibration_model
    )


def recalibrated_predictions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict every open fixture and recalibrate the probabilities using the backtest results."""
    uncalibrated = round_columns(
        outcome_probabilities(inputs.read_predicted_rates(spark, data_dir)),
        *matches.OUTCOMES.values(),
    )
    return tuning.recalibrate(
        uncalibrated, learn_probability_recalibration(spark, data_dir, warehouse_dir)
    )


def learn_low_score_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dependence between home and away goals in low-scoring matches, per competition."""
    return tuning.fit_low_score_dependence(
        inputs.read_backtest_results(spark, data_dir)
    )


def tune_average_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the shrinkage of team goal averages towards a prior, per competition."""
    return tuning.tune_shrinkage(inputs.read_match_results(spark, data_dir))


def learn_team_styles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster team seasons into six styles by goals scored and conceded, and write the cluster centroids."""
    clustered_profiles = styles.with_styles(
        materialize(
            styles.build_scoring_profiles(inputs.read_match_results(spark, data_dir))
        ),
        seed,
    )
    Warehouse(spark, warehouse_dir).replace(
        "models/team_styles", styles.compute_style_centroids(clustered_profiles)
    )
    return clustered_profiles


def similar_team_seasons(
    spark: SparkSession, data_dir: str, count: int = neighbours.DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Find each team season's nearest neighbours by scoring profile among the seasons of other teams."""
    return neighbours.find_similar_team_seasons(
        styles.build_scoring_profiles(inputs.read_match_results(spark, data_dir)), count
    )
