"""Dashboard datasets built from the four marts and enriched with display names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.operators.skew import attach


def _with_team_name(
    df: DataFrame, teams: DataFrame, join_key: str, name_col: str
) -> DataFrame:
    """Add the team name, deduplicating to one name per team first so the join does not fan out."""
    return attach(
        df,
        teams.groupBy(*exprs(f"team_key AS {join_key}")).agg(
            *exprs(f"max(name) AS {name_col}")
        ),
        [join_key],
    )


def _with_display_names(
    df: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    named_df = _with_team_name(df.distinct(), teams, "team_key", "team")
    return attach(named_df, seasons.select("season_id", "season_name"), ["season_id"])


def build_league_tables(
    summary: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return each season's league table as of its latest snapshot."""
    latest_dates = summary.groupBy("season_id").agg(
        *exprs("max(snapshot_date) AS snapshot_date")
    )
    standings = attach(
        summary, latest_dates, ["season_id", "snapshot_date"], "semi"
    ).selectExpr(
        "season_id",
        "team_key",
        "snapshot_date",
        "league_position",
        "matches_played",
        "wins",
        "draws",
        "losses",
        "cumulative_goal_difference AS goal_difference",
        "cumulative_points AS points",
        "points_per_game",
        "title_probability",
    )
    return _with_display_names(standings, teams, seasons)


def build_match_outlooks(
    match_fact: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return one row per predicted fixture, from the home team's perspective."""
    fixtures = match_fact.filter("is_home AND win_probability IS NOT NULL").select(
        "season_id",
        "team_key",
        "opponent_team_key",
        "fixture_id",
        "match_date",
        "status",
        "win_probability",
        "draw_probability",
        "loss_probability",
    )
    return _with_team_name(
        _with_display_names(fixtures, teams, seasons),
        teams,
        "opponent_team_key",
        "opponent",
    )


def build_title_races(
    summary: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return title probabilities per snapshot for teams with a nonzero probability at any point in the season."""
    contenders = summary.filter("title_probability > 0").select("season_id", "team_key")
    history = summary.join(contenders, ["season_id", "team_key"], "semi").selectExpr(
        "season_id",
        "team_key",
        "snapshot_date",
        "cumulative_points AS points",
        "title_probability",
    )
    return _with_display_names(history, teams, seasons)
