"""Readers for the input DataFrames shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import backtest, predictions, staging, standings, validation
from touchline.sources.tables import read_table


def read_staged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the raw matches."""
    return staging.stage_matches(read_table(spark, data_dir, "raw_matches"))


def read_staged_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the raw teams."""
    return staging.stage_teams(read_table(spark, data_dir, "raw_teams"))


def read_staged_matches_and_teams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`read_staged_matches` and :func:`read_staged_teams`."""
    return read_staged_matches(spark, data_dir), read_staged_teams(spark, data_dir)


def read_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per raw match, one for each team."""
    return staging.team_match_rows(read_staged_matches(spark, data_dir))


def read_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's unranked totals per season."""
    return standings.season_totals(read_team_matches(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides of each open fixture with their goal averages."""
    team_matches = read_team_matches(spark, data_dir)
    return predictions.build_match_features(
        team_matches, standings.team_goal_averages(team_matches)
    )


def read_predicted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match model's goal rates, one row per fixture."""
    return predictions.compute_fixture_goal_rates(read_team_matches(spark, data_dir))


def read_totals_and_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Equivalent to :func:`read_season_totals` and :func:`read_predicted_rates`, but sharing one eager aggregation."""
    team_matches = read_team_matches(spark, data_dir)
    team_totals, averages = standings.compute_totals_and_averages(team_matches)
    validated_fixtures = predictions.validate_fixtures(
        predictions.build_match_features(team_matches, averages)
    )
    return team_totals, predictions.get_predictable_fixtures(validated_fixtures)


def read_supplied_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external model's goal rates, one row per fixture."""
    return predictions.pivot_side_rates(
        read_table(spark, data_dir, "goal_rates"), "goal_rate"
    )


def read_valid_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, validated matches of any status."""
    return validation.validated_matches(read_table(spark, data_dir, "raw_matches"))


def read_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated matches that are finished."""
    return validation.get_validated_results(read_table(spark, data_dir, "raw_matches"))


def read_league_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league results only, excluding friendlies."""
    return read_match_results(spark, data_dir).filter(validation.IS_LEAGUE)


def read_backtest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that have prior match history, each with its backtest prediction."""
    return backtest.backtest_predictions(read_match_results(spark, data_dir))
