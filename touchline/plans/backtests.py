"""Jobs that backtest the match model and the title forecast against actual results."""

from pyspark.sql import DataFrame, SparkSession

from touchline.forecast.replay import REPLAY_SCENARIOS, replay_title_odds
from touchline.forecast.season import DEFAULT_SEED
from touchline.operators import backtest
from touchline.plans import inputs


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each finished match using only results from earlier dates in the same season."""
    return inputs.read_backtest_results(spark, data_dir).select(
        *backtest.BACKTEST_COLUMNS
    )


def backtest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each season's backtest predictions by accuracy, Brier score, log loss and goal error."""
    return backtest.compute_scorecard(inputs.read_backtest_results(spark, data_dir))


def backtest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed outcome frequencies."""
    return backtest.calibration(inputs.read_backtest_results(spark, data_dir))


def backtest_scoreline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the independent Poisson assumption by comparing expected and observed counts of each scoreline."""
    return backtest.compute_scoreline_fit(inputs.read_backtest_results(spark, data_dir))


def biggest_upsets(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """List each season's wins with the lowest predicted probability."""
    return backtest.find_biggest_upsets(
        inputs.read_backtest_results(spark, data_dir), count
    )


def backtest_title_odds(
    spark: SparkSession,
    data_dir: str,
    scenarios: int = REPLAY_SCENARIOS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Forecast title odds three quarters of the way through each league season, alongside the actual winner."""
    return replay_title_odds(
        inputs.read_league_results(spark, data_dir), scenarios=scenarios, seed=seed
    )
