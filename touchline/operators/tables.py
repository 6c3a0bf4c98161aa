"""League table variants: daily snapshots, per matchday, head-to-head, all-time and title race status.

Throughout this module, ``results`` holds finished, validated matches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from touchline.functions.dates import utc_date
from touchline.functions.expressions import exprs
from touchline.functions.scores import IS_FINISHED
from touchline.operators.skew import (
    attach,
    first_row_per_key,
    semi_join_skewed,
    top_n_per_key,
    with_position,
)
from touchline.operators.staging import to_match_sides, open_fixtures
from touchline.operators.standings import (
    SEASON_TEAM_KEYS,
    TABLE_CRITERIA,
    get_table_leaders,
    aggregate_team_totals,
    with_table_position,
)
from touchline.sources.scratch import materialize

_TOTAL_COLUMNS = ("matches_played", *TABLE_CRITERIA)


def _aggregate_totals(results: DataFrame, *keys: str) -> DataFrame:
    return aggregate_team_totals(to_match_sides(results), *keys).select(
        *keys, *_TOTAL_COLUMNS
    )


def _team_season_window(order_col: str) -> str:
    """Build an OVER clause partitioned by season and team.

    Inputs are pre-aggregated by ``order_col``, so partition size does not depend on the number of matches played.
    """
    return f"OVER (PARTITION BY season_id, team_id ORDER BY {order_col})"


def _running_total_exprs(order_col: str) -> list[str]:
    return [
        f"sum({name}) {_team_season_window(order_col)} AS {name}"
        for name in _TOTAL_COLUMNS
    ]


def daily_standings(results: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Compute an end-of-day league table snapshot for each date, for seasons with a result in the range."""
    start_sql = f"DATE '{first_date}'"
    end_sql = f"DATE '{last_date}'"
    dated_df = results.withColumn("played_on", utc_date("match_date")).filter(
        f"played_on <= {end_sql}"
    )
    active_df = semi_join_skewed(
        dated_df, dated_df.filter(f"played_on >= {start_sql}"), "season_id"
    )
    # Results before the range are aggregated into its first day.
    deltas_df = _aggregate_totals(
        active_df.selectExpr("*", f"greatest(played_on, {start_sql}) AS since"),
        *SEASON_TEAM_KEYS,
        "since",
    )
    until_sql = f"coalesce(date_sub(lead(since) {_team_season_window('since')}, 1), {end_sql}) AS until"
    cumulative_df = deltas_df.selectExpr(
        *SEASON_TEAM_KEYS, "since", until_sql, *_running_total_exprs("since")
    )
    snapshots_df = cumulative_df.selectExpr(
        "explode(sequence(since, until)) AS snapshot_date",
        *SEASON_TEAM_KEYS,
        *_TOTAL_COLUMNS,
    )
    return with_table_position(
        snapshots_df, "league_position", ["snapshot_date", "season_id"]
    ).selectExpr(
        "snapshot_date",
        *SEASON_TEAM_KEYS,
        "matches_played",
        "total_points AS cumulative_points",
        "goals_scored AS cumulative_goals_scored",
        "goal_difference AS cumulative_goal_difference",
        "league_position",
    )


def standings_by_matchday(results: DataFrame) -> DataFrame:
    """Compute each team's running totals, position and places gained after every matchday of its season."""
    keys = ("season_id", "matchday", "team_id")
    totals_df = materialize(_aggregate_totals(results, *keys))
    teams_df = totals_df.select(*SEASON_TEAM_KEYS).distinct()
    matchdays_df = totals_df.select("season_id", "matchday").distinct()
    zero_exprs = (f"0L AS {name}" for name in _TOTAL_COLUMNS)
    spine_df = attach(teams_df, matchdays_df, ["season_id"], "inner").selectExpr(
        *keys, *zero_exprs, "true AS is_listed"
    )
    # A spine row and its matchday's totals are peers in the window's RANGE frame, so the running sum includes both.
    cumulative_df = (
        spine_df.unionByName(totals_df, allowMissingColumns=True)
        .selectExpr(*keys, *_running_total_exprs("matchday"), "is_listed")
        .filter("is_listed")
        .drop("is_listed")
    )
    ranked_df = with_table_position(
        cumulative_df, "league_position", ["season_id", "matchday"]
    )
    return ranked_df.selectExpr(
        "*",
        f"lag(league_position) {_team_season_window('matchday')} - league_position AS places_gained",
    )


def head_to_head_standings(results: DataFrame) -> DataFrame:
    """Rank each season by the standard criteria and with a head-to-head tie-breaker for teams level on points."""
    standings_df = materialize(
        with_table_position(
            _aggregate_totals(results, *SEASON_TEAM_KEYS), "plain_position"
        )
    )

    with_points_df = results
    for side in ("home", "away"):
        points_df = standings_df.selectExpr(
            "season_id", f"team_id AS {side}_team_id", f"total_points AS {side}_points"
        )
        with_points_df = attach(
            with_points_df, points_df, ["season_id", f"{side}_team_id"]
        )
    head_to_head_df = _aggregate_totals(
        with_points_df.filter("home_points = away_points"), *SEASON_TEAM_KEYS
    ).selectExpr(
        *SEASON_TEAM_KEYS,
        "total_points AS mini_points",
        "goal_difference AS mini_goal_difference",
    )
    ties_df = standings_df.groupBy("season_id", "total_points").agg(
        *exprs("count(*) AS tied_teams")
    )
    head_to_head_cols = ["mini_points", "mini_goal_difference"]
    joined_df = attach(standings_df, ties_df, ["season_id", "total_points"]).join(
        head_to_head_df, list(SEASON_TEAM_KEYS), "left"
    )
    criteria = ["total_points", *head_to_head_cols, "goal_difference", "goals_scored"]
    return with_position(
        joined_df.fillna(0, head_to_head_cols),
        "head_to_head_position",
        ["season_id"],
        criteria,
    ).select(
        *SEASON_TEAM_KEYS,
        "total_points",
        "tied_teams",
        *head_to_head_cols,
        "plain_position",
        "head_to_head_position",
    )


def all_time_tables(results: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Compute each competition's table across all seasons, with each team's first-place count and latest name."""
    season_totals_df = materialize(
        _aggregate_totals(results, "competition_id", *SEASON_TEAM_KEYS)
    )
    leaders_df = get_table_leaders(
        season_totals_df, ["competition_id", "season_id"]
    ).selectExpr("competition_id", "team_id", "true AS came_first")
    totals_df = (
        season_totals_df.unionByName(leaders_df, allowMissingColumns=True)
        .groupBy("competition_id", "team_id")
        .agg(
            *exprs(
                "count(season_id) AS seasons",
                "count(came_first) AS first_places",
                *(f"sum({name}) AS {name}" for name in _TOTAL_COLUMNS),
            )
        )
    )
    team_names_df = first_row_per_key(
        raw_teams, ["id"], "lastupdated DESC, name DESC"
    ).selectExpr("id AS team_id", "name")
    return (
        with_table_position(totals_df, "all_time_position", ["competition_id"])
        .join(team_names_df, "team_id", "left")
        .select(
            "competition_id",
            "team_id",
            "name",
            "seasons",
            "matches_played",
            "total_points",
            "goal_difference",
            "first_places",
            "all_time_position",
        )
    )


def compute_points_range(sides: DataFrame) -> DataFrame:
    """Compute each team's points, remaining matches, maximum possible points and points per finished match."""
    return (
        sides.groupBy(*SEASON_TEAM_KEYS)
        .agg(
            *exprs(
                "coalesce(sum(points), 0) AS total_points",
                f"count_if(NOT ({IS_FINISHED})) AS remaining",
                "avg(points) AS strength",
            )
        )
        .selectExpr("*", "total_points + 3 * remaining AS max_points")
    )


def title_race_status(matches: DataFrame) -> DataFrame:
    """Compute each team's title race status on points alone, and the average strength of its remaining opponents.

    ``matches`` holds validated matches of any status; cancelled matches are excluded.
    """
    sides_df = to_match_sides(matches.filter("status <> 'CANCELLED'"))
    teams_df = materialize(compute_points_range(sides_df))
    opponents_df = teams_df.selectExpr(
        "season_id", "team_id AS opponent_team_id", "strength"
    )
    schedule_strength_df = (
        attach(open_fixtures(sides_df), opponents_df, ["season_id", "opponent_team_id"])
        .groupBy(*SEASON_TEAM_KEYS)
        .agg(*exprs("avg(strength) AS opponent_strength"))
    )
    # Only the team with the highest max_points can have more points than the second-highest max_points.
    runners_up_df = top_n_per_key(
        teams_df, ["season_id"], "max_points DESC", 2, "place"
    ).filter("place = 2")
    thresholds_df = (
        teams_df.select("season_id", "total_points")
        .unionByName(
            runners_up_df.select("season_id", "max_points"), allowMissingColumns=True
        )
        .groupBy("season_id")
        .agg(
            *exprs(
                "max(total_points) AS leader_points",
                "max(max_points) AS second_ceiling",
            )
        )
    )
    return (
        attach(teams_df, thresholds_df, ["season_id"])
        .join(schedule_strength_df, list(SEASON_TEAM_KEYS), "left")
        .selectExpr(
            *SEASON_TEAM_KEYS,
            "total_points",
            "remaining",
            "max_points",
            """CASE WHEN total_points > second_ceiling THEN 'clinched'
                    WHEN max_points < leader_points THEN 'eliminated'
                    ELSE 'open'
               END AS race_status""",
            "opponent_strength",
        )
    )
