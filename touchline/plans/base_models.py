"""Jobs for the staging and intermediate layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import predictions, staging, standings
from touchline.plans import inputs, steps
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse

# Maps each published relation to its team id column.
BASE_RELATIONS = {
    "stage_matches": "home_team_id",
    "stage_teams": "team_id",
    "team_match_rows": "team_id",
    "team_goal_averages": "team_id",
    "league_standings": "team_id",
    "match_features": "team_id",
}


def stage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw matches, casting scores to integers without failing on malformed values."""
    return inputs.read_staged_matches(spark, data_dir)


def stage_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw teams."""
    return inputs.read_staged_teams(spark, data_dir)


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into two rows, one per team, each with a surrogate key."""
    return inputs.read_team_matches(spark, data_dir)


def finished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team-match rows of finished matches, which count towards standings and averages."""
    return staging.finished_matches(inputs.read_team_matches(spark, data_dir))


def open_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team-match rows of open fixtures, which need a prediction."""
    return staging.open_fixtures(inputs.read_team_matches(spark, data_dir))


def team_goal_averages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each team's average home and away goals scored and conceded per season."""
    return steps.store_goal_averages(
        Warehouse(spark, warehouse_dir), read_table(spark, data_dir, "raw_matches")
    )


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's finished matches per season, without ranking the teams."""
    return inputs.read_season_totals(spark, data_dir)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current league table of every season."""
    return standings.league_standings(inputs.read_team_matches(spark, data_dir))


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides of each open fixture with their season averages, sorted by fixture with the home side first."""
    return predictions.sort_features(inputs.features(spark, data_dir))


def publish_base_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the six base relations in the catalog, then query each one and return its summary statistics."""
    raw_matches, raw_teams = (
        read_table(spark, data_dir, name) for name in ("raw_matches", "raw_teams")
    )
    warehouse = Warehouse(spark, warehouse_dir)
    steps.store_goal_averages(warehouse, raw_matches)
    steps.publish_base_models(warehouse, raw_matches, raw_teams)

    def describe_relation(name: str, team_column: str) -> DataFrame:
        relation = spark.table(name)
        return relation.selectExpr(
            f"'{name}' AS relation",
            f"'{'view' if spark.catalog.getTable(name).isTemporary else 'table'}' AS kind",
            f"{len(relation.columns)}L AS column_count",
            "count(*) AS row_count",
            f"count(DISTINCT {team_column}) AS distinct_teams",
        )

    return reduce(
        DataFrame.union,
        (describe_relation(name, column) for name, column in BASE_RELATIONS.items()),
    )
