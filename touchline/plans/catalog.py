"""Publish the warehouse as permanent views in the Spark catalog, for SQL clients that do not have this library.

Each table is exposed as a view over its Parquet directory. Unlike an external table, a view needs no refresh after an
overwrite or a new partition. The base models are views on top of those and use the same SQL expressions as the jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchline.functions.expressions import comma_separated, literal_table
from touchline.functions.keys import surrogate_key_sql
from touchline.functions.scores import IS_FINISHED, match_points_sql
from touchline.operators.predictions import SIDE_COLUMNS
from touchline.operators.skew import ranking_window
from touchline.operators.staging import (
    MATCH_SIDES,
    STAGED_MATCH_EXPRS,
    STAGED_TEAM_EXPRS,
    TEAM_MATCH_COLUMNS,
    side_select_exprs,
)
from touchline.operators.standings import TABLE_CRITERIA, TOTAL_AGGREGATES
from touchline.sources.warehouse import Warehouse

STORED_TABLES = (
    "raw_matches",
    "raw_teams",
    "team_goal_averages",
    "predict_matches",
    "forecast_titles",
    "dim_team",
    "dim_season",
    "fct_matches",
    "fct_season_summary",
)

_RANKING_WINDOW = ranking_window(["season_id"], TABLE_CRITERIA)

_TEAM_MATCH_ROWS_SQL = f"""
    WITH sides AS (
        SELECT *, match_id AS fixture_id, {comma_separated(side_select_exprs(**MATCH_SIDES))}
        FROM {{stage_matches}} LATERAL VIEW explode(array(true, false)) AS is_home
    ), scored AS (
        SELECT *, {surrogate_key_sql("team_id", "fixture_id")} AS match_team_key,
            {match_points_sql("goals_scored", "goals_against", IS_FINISHED)} AS points
        FROM sides
    )
    SELECT {comma_separated(TEAM_MATCH_COLUMNS)} FROM scored"""

# To avoid skew, rank within blocks of equal totals and offset by cumulative block size, so no task holds a whole season.
_LEAGUE_STANDINGS_SQL = f"""
    WITH totals AS (
        SELECT team_id, season_id, {comma_separated(f"{agg_expr} AS {name}" for name, agg_expr in TOTAL_AGGREGATES.items())}
        FROM {{team_match_rows}} WHERE {IS_FINISHED} GROUP BY team_id, season_id
    ), teams AS (
        SELECT *, struct(season_id, {comma_separated(_RANKING_WINDOW.blocks)}) AS block FROM totals
    ), blocks AS (
        SELECT block, sum(size) OVER (PARTITION BY block.season_id ORDER BY block DESC) - size AS ahead
        FROM (SELECT block, count(*) AS size FROM teams GROUP BY block)
    )
    SELECT team_id, season_id, {comma_separated(TOTAL_AGGREGATES)},
        ahead + row_number() OVER (PARTITION BY block ORDER BY {_RANKING_WINDOW.order}) AS current_position
    FROM teams JOIN blocks USING (block)"""

_MATCH_FEATURES_SQL = f"""
    SELECT {comma_separated(SIDE_COLUMNS)},
        avg_home_goals_scored, avg_home_goals_against, avg_away_goals_scored, avg_away_goals_against
    FROM {{team_match_rows}} LEFT JOIN {{team_goal_averages}} USING (season_id, team_id)
    WHERE NOT ({IS_FINISHED})"""


class _ViewDefinition(NamedTuple):
    """A view name and its query template, which has a ``{placeholder}`` for each relation in ``inputs``."""

    name: str
    inputs: tuple[str, ...]
    query: str


_VIEW_DEFINITIONS = (
    _ViewDefinition(
        "stage_matches",
        ("raw_matches",),
        f"SELECT {comma_separated(STAGED_MATCH_EXPRS)} FROM {{raw_matches}}",
    ),
    _ViewDefinition(
        "stage_teams",
        ("raw_teams",),
        f"SELECT {comma_separated(STAGED_TEAM_EXPRS)} FROM {{raw_teams}}",
    ),
    _ViewDefinition("team_match_rows", ("stage_matches",), _TEAM_MATCH_ROWS_SQL),
    _ViewDefinition("league_standings", ("team_match_rows",), _LEAGUE_STANDINGS_SQL),
    _ViewDefinition(
        "match_features", ("team_match_rows", "team_goal_averages"), _MATCH_FEATURES_SQL
    ),
)


def publish_catalog_views(warehouse: Warehouse, database: str) -> DataFrame:
    """Create or replace the views in ``database``, and return each ``relation`` with an ``is_stored`` flag.

    Tables without data files are skipped, as are the models that depend on them. No data is written. If the database
    already has a table with the same name as a view, an error is raised and the table is not replaced.
    """
    spark = warehouse.spark
    quoted_database = _quote_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_database}")
    published_views: dict[str, str] = {}
    for name, query in _iter_stored_table_queries(warehouse):
        published_views[name] = f"{quoted_database}.{name}"
        spark.sql(f"CREATE OR REPLACE VIEW {published_views[name]} AS {query}")
    for name, dependencies, query in _VIEW_DEFINITIONS:
        if published_views.keys() >= set(dependencies):
            published_views[name] = f"{quoted_database}.{name}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {published_views[name]} AS {query.format_map(published_views)}"
            )
    rows = [(name, name in STORED_TABLES) for name in published_views]
    return literal_table(spark, rows, "relation STRING, is_stored BOOLEAN")


def _iter_stored_table_queries(warehouse: Warehouse) -> Iterator[tuple[str, str]]:
    for name in filter(warehouse.has, STORED_TABLES):
        table_dir = warehouse.root / name
        if table_dir.data_names():
            yield name, f"SELECT * FROM parquet.{_quote_identifier(table_dir.uri())}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
