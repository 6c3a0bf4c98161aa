"""Staging transformations that flatten nested raw records and explode matches into one row per side."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.keys import surrogate_key
from touchline.functions.scores import IS_FINISHED, match_points, safe_integer_sql

TEAM_ATTRIBUTES = ("name", "coach", "stadium", "foundation_year", "badge_url")

TEAM_MATCH_COLUMNS = (
    "match_team_key",
    "team_id",
    "opponent_team_id",
    "season_id",
    "fixture_id",
    "is_home",
    "match_date",
    "goals_scored",
    "goals_against",
    "matchday",
    "status",
    "points",
)

STAGED_MATCH_EXPRS = (
    "id AS match_id",
    "season.id AS season_id",
    "season.startdate AS season_start_date",
    "season.enddate AS season_end_date",
    "season.winner AS season_winner",
    "hometeam.id AS home_team_id",
    "awayteam.id AS away_team_id",
    "utcdate AS match_date",
    "matchday",
    f"{safe_integer_sql('score.fulltime.home')} AS home_team_score",
    f"{safe_integer_sql('score.fulltime.away')} AS away_team_score",
    "status",
)

STAGED_TEAM_EXPRS = (
    "id AS team_id",
    "name",
    "coach.name AS coach",
    "venue AS stadium",
    "founded AS foundation_year",
    "crest AS badge_url",
)

# Maps each team-relative column to its source columns for the (home, away) team.
MATCH_SIDES = {
    "team_id": ("home_team_id", "away_team_id"),
    "opponent_team_id": ("away_team_id", "home_team_id"),
    "goals_scored": ("home_team_score", "away_team_score"),
    "goals_against": ("away_team_score", "home_team_score"),
}


def stage_matches(raw_matches: DataFrame, *extra_exprs: str) -> DataFrame:
    """Flatten each raw match into one row and append any ``extra_exprs``. Invalid scores become null."""
    return raw_matches.selectExpr(*STAGED_MATCH_EXPRS, *extra_exprs)


def stage_teams(raw_teams: DataFrame, *extra_exprs: str) -> DataFrame:
    """Flatten each raw team into one row and append any ``extra_exprs``."""
    return raw_teams.selectExpr(*STAGED_TEAM_EXPRS, *extra_exprs)


def side_select_exprs(**column_pairs: tuple[str, str]) -> list[str]:
    """Build SQL expressions that select one column from each (home, away) pair based on ``is_home``."""
    return [
        f"IF(is_home, {home}, {away}) AS {name}"
        for name, (home, away) in column_pairs.items()
    ]


def explode_sides(matches: DataFrame, **column_pairs: tuple[str, str]) -> DataFrame:
    """Explode each match into two rows in a single scan, adding ``is_home`` and a column per (home, away) pair."""
    exploded_df = matches.selectExpr("*", "explode(array(true, false)) AS is_home")
    return exploded_df.selectExpr("*", *side_select_exprs(**column_pairs))


def to_match_sides(matches: DataFrame) -> DataFrame:
    """Convert flattened matches to one row per side, with team, opponent, goals for and against, and points."""
    sides_df = explode_sides(matches, **MATCH_SIDES)
    return sides_df.withColumn(
        "points", match_points("goals_scored", "goals_against", IS_FINISHED)
    )


def team_match_rows(matches: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert staged matches to team-relative rows with a surrogate key, and append any ``extra_exprs``."""
    sides_df = to_match_sides(matches).withColumnRenamed("match_id", "fixture_id")
    keyed_df = sides_df.withColumn(
        "match_team_key", surrogate_key("team_id", "fixture_id")
    )
    return keyed_df.selectExpr(*TEAM_MATCH_COLUMNS, *extra_exprs)


def finished_matches(df: DataFrame) -> DataFrame:
    """Return the rows whose status is exactly FINISHED."""
    return df.filter(IS_FINISHED)


def open_fixtures(df: DataFrame) -> DataFrame:
    """Return the rows whose status is not FINISHED, including cancelled matches but excluding null statuses."""
    return df.filter(f"NOT ({IS_FINISHED})")
