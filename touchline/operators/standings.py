"""League tables and goal averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from touchline.functions.expressions import exprs, comma_separated
from touchline.functions.numbers import exact_sum_sql, double_sum_sql, rounded_ratio
from touchline.operators.skew import first_row_per_key, with_position
from touchline.operators.staging import finished_matches
from touchline.sources.scratch import materialize_lookup

# League table ranking criteria, in priority order. The lowest team id breaks any remaining tie.
TABLE_CRITERIA = ("total_points", "goal_difference", "goals_scored")
TABLE_ORDER = comma_separated(
    [*(f"{name} DESC" for name in TABLE_CRITERIA), "team_id NULLS LAST"]
)

SEASON_TEAM_KEYS = ("season_id", "team_id")

TOTAL_AGGREGATES = {
    "matches_played": "count(*)",
    "wins": "count_if(points = 3)",
    "draws": "count_if(points = 1)",
    "losses": "count_if(points = 0)",
    "goals_scored": f"try_cast({exact_sum_sql('goals_scored')} AS BIGINT)",
    "goals_against": f"try_cast({exact_sum_sql('goals_against')} AS BIGINT)",
    "goal_difference": f"try_cast({exact_sum_sql('goals_scored')} - {exact_sum_sql('goals_against')} AS BIGINT)",
    "total_points": "sum(points)",
}


def _total_columns() -> list[Column]:
    return exprs(*(f"{value} AS {name}" for name, value in TOTAL_AGGREGATES.items()))


def _goal_average_columns() -> list[Column]:
    averages = []
    for venue, venue_condition in (("home", "is_home"), ("away", "NOT is_home")):
        for goals_col in ("goals_scored", "goals_against"):
            goals_sql = f"CASE WHEN {venue_condition} THEN {goals_col} END"
            averages.append(
                rounded_ratio(double_sum_sql(goals_sql), f"count({goals_sql})").alias(
                    f"avg_{venue}_{goals_col}"
                )
            )
    return averages


def aggregate_team_totals(sides: DataFrame, *keys: str) -> DataFrame:
    """Aggregate matches played, outcomes, goals and points per key.

    A match without a score counts only towards matches played. A total that overflows BIGINT is null.
    """
    return sides.groupBy(*keys).agg(*_total_columns())


def season_totals(team_matches: DataFrame) -> DataFrame:
    """Aggregate finished matches into totals per team and season."""
    return aggregate_team_totals(finished_matches(team_matches), "team_id", "season_id")


def with_table_position(
    totals: DataFrame, position_col: str, keys: Sequence[str] = ("season_id",)
) -> DataFrame:
    """Add each team's league position, partitioned by ``keys``."""
    return with_position(totals, position_col, keys, TABLE_CRITERIA)


def get_table_leaders(
    totals: DataFrame, keys: Sequence[str] = ("season_id",)
) -> DataFrame:
    """Return the top row of each league table without ranking the remaining rows."""
    return first_row_per_key(totals, keys, TABLE_ORDER)


def league_standings(team_matches: DataFrame) -> DataFrame:
    """Compute the current league table for each season. Teams with no finished matches are omitted."""
    return with_table_position(season_totals(team_matches), "current_position")


def team_goal_averages(team_matches: DataFrame) -> DataFrame:
    """Compute average home and away goals for and against per team and season, rounded to 2 decimal places."""
    return (
        finished_matches(team_matches)
        .groupBy("team_id", "season_id")
        .agg(*_goal_average_columns())
    )


def compute_totals_and_averages(team_matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute :func:`season_totals` and :func:`team_goal_averages` in a single aggregation."""
    grouped = finished_matches(team_matches).groupBy("team_id", "season_id")
    aggregated_df = materialize_lookup(
        grouped.agg(*_total_columns(), *_goal_average_columns())
    )
    return aggregated_df.select(
        "team_id", "season_id", *TOTAL_AGGREGATES
    ), aggregated_df.drop(*TOTAL_AGGREGATES)
