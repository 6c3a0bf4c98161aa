"""Jobs that predict individual matches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import comparison, feed, predictions, scorelines
from touchline.plans import inputs, steps
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse


def predict_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Predict and write each side's win, draw and loss probabilities for every open fixture."""
    warehouse = Warehouse(spark, warehouse_dir)
    steps.publish_match_views(warehouse, inputs.read_staged_matches(spark, data_dir))
    return steps.store_predictions(warehouse, run_time)


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature rows and the fixtures that need a prediction."""
    return predictions.count_features(inputs.features(spark, data_dir))


def fixture_skip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open fixtures that have no prediction, with the reason each was skipped."""
    return predictions.get_skipped_fixtures(
        predictions.validate_fixtures(inputs.features(spark, data_dir))
    )


def expected_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's expected goals for every predictable fixture."""
    return inputs.read_predicted_rates(spark, data_dir)


def goal_distributions(
    spark: SparkSession, data_dir: str, max_goals: int = scorelines.MAX_GOALS
) -> DataFrame:
    """Compute the probability distribution of goals scored for each side of every predicted fixture."""
    sides = predictions.build_match_predictions(
        inputs.read_predicted_rates(spark, data_dir)
    )
    distributions = scorelines.goal_distribution(
        sides.select("fixture_id", "is_home", "team_id", "lambda"), max_goals
    )
    return distributions.select(
        "fixture_id", "is_home", "goals", "team_id", "lambda", "probability"
    )


def scoreline_probabilities(
    spark: SparkSession, data_dir: str, max_goals: int = scorelines.MAX_GOALS
) -> DataFrame:
    """Compute the probability of each scoreline for every predicted fixture."""
    scoreline_grid = scorelines.scoreline_probabilities(
        inputs.read_predicted_rates(spark, data_dir), max_goals
    )
    return scoreline_grid.select(
        "fixture_id", "home_goals", "away_goals", "season_id", "probability"
    )


def fixture_goal_outlook(
    spark: SparkSession, data_dir: str, max_goals: int = scorelines.MAX_GOALS
) -> DataFrame:
    """Summarise each predicted fixture: most likely score, over 2.5 goals, both teams to score and clean sheets."""
    outlook = scorelines.with_goal_outlook(
        inputs.read_predicted_rates(spark, data_dir), max_goals
    )
    return outlook.drop("home_team_id", "away_team_id", "lambda_home", "lambda_away")


def pair_goal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the supplied goal rates from one row per side to one row per fixture."""
    return inputs.read_supplied_rates(spark, data_dir)


def outcomes_from_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the supplied goal rates to outcome probabilities, reporting the probability mass lost to the goal cap."""
    return predictions.score_supplied_rates(inputs.read_supplied_rates(spark, data_dir))


def compare_forecast_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Evaluate the stored predictions and the supplied goal rates against later results from the update feed.

    If the warehouse has no predictions, they are first computed from the raw matches, which the feed never modifies.
    Per-fixture errors are written to ``forecast_errors``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has("predict_matches"):
        predict_matches(spark, data_dir, warehouse.root.path, run_time)
    latest_match_states = feed.stage_updates(
        feed.latest_updates(read_table(spark, data_dir, "match_updates"))
    )
    errors = comparison.compute_paired_errors(
        warehouse.read("predict_matches"),
        outcomes_from_rates(spark, data_dir),
        latest_match_states,
    )
    return comparison.summarise_errors(warehouse.replace("forecast_errors", errors))
