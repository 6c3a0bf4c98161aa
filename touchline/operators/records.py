"""Team form, streaks, head-to-head records and scoring statistics from finished, validated matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.dates import utc_epoch_day
from touchline.functions.expressions import exprs, comma_separated
from touchline.operators.skew import (
    SplitWindow,
    row_number,
    running_sum,
    trailing_values,
)
from touchline.operators.staging import to_match_sides

FORM_LENGTH = 5

_TEAM_RESULTS_WINDOW = SplitWindow.over_time(["team_id"], "match_date", "match_id")


def compute_team_form(results: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Compute each team's recent form and rest days before each match, using only earlier matches."""
    dated_df = to_match_sides(results).withColumn("day", utc_epoch_day("match_date"))
    sides_df = dated_df.select(
        "match_id",
        "team_id",
        "match_date",
        "points",
        "goals_scored",
        "goals_against",
        "day",
    )
    recent_df = _TEAM_RESULTS_WINDOW.apply(
        sides_df,
        recent=trailing_values(
            "struct(points, goals_scored, goals_against, day)", length
        ),
    )

    def build_sum_sql(field: str) -> str:
        return " + ".join(
            f"coalesce(get(recent, {index}).{field}, 0)" for index in range(length)
        )

    result_codes_sql = comma_separated(
        f"decode(get(recent, {index}).points, 3, 'W', 1, 'D', 0, 'L', '')"
        for index in range(length)
    )
    return recent_df.selectExpr(
        "match_id",
        "team_id",
        "match_date",
        "points",
        f"concat({result_codes_sql}) AS form",
        f"{build_sum_sql('points')} AS form_points",
        f"{build_sum_sql('goals_scored')} AS form_goals_scored",
        f"{build_sum_sql('goals_against')} AS form_goals_against",
        "bigint(day - try_element_at(recent, -1).day) AS rest_days",
    )


def compute_team_streaks(results: DataFrame) -> DataFrame:
    """Compute each team's longest and current winning, unbeaten, winless and losing streaks."""
    numbered_df = _TEAM_RESULTS_WINDOW.apply(
        to_match_sides(results).select("team_id", "match_date", "match_id", "points"),
        number=row_number(),
        wins=running_sum("int(points = 3)"),
        losses=running_sum("int(points = 0)"),
    )
    # Gaps and islands: each result belongs to two streak types. The streak id is the running count of
    # results that break that type.
    streak_matches_df = numbered_df.selectExpr(
        "team_id",
        "match_date",
        "number",
        """stack(2, IF(points = 3, 'winning', 'winless'), IF(points = 3, number - wins, wins),
                    IF(points = 0, 'losing', 'unbeaten'), IF(points = 0, number - losses, losses)) AS (kind, run)""",
    )
    streaks_df = streak_matches_df.groupBy("team_id", "kind", "run").agg(
        *exprs(
            "count(*) AS length",
            "min(match_date) AS started_at",
            "max(match_date) AS ended_at",
            "max(number) AS last",
        )
    )
    summary_df = streaks_df.groupBy("team_id", "kind").agg(
        *exprs(
            "max(struct(length, -last, started_at, ended_at)) AS longest",
            "max(struct(last, length)) AS latest",
        )
    )
    return summary_df.selectExpr(
        "team_id",
        "kind",
        "longest.length AS longest_run",
        "longest.started_at",
        "longest.ended_at",
        "IF(latest.last = max(latest.last) OVER (PARTITION BY team_id), latest.length, 0) AS current_run",
    )


def head_to_head_records(results: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of teams that have met. Team A has the lower id."""
    team_a_df = to_match_sides(results).filter("team_id < opponent_team_id")
    last_match_sql = "max(struct(match_date, match_id, points))"
    return team_a_df.groupBy(
        *exprs("team_id AS team_a_id", "opponent_team_id AS team_b_id")
    ).agg(
        *exprs(
            "count(*) AS meetings",
            "count_if(points = 3) AS a_wins",
            "count_if(points = 1) AS draws",
            "count_if(points = 0) AS b_wins",
            "sum(goals_scored) AS a_goals",
            "sum(goals_against) AS b_goals",
            f"{last_match_sql}.match_id AS last_match_id",
            f"decode({last_match_sql}.points, 3, team_id, 0, opponent_team_id) AS last_winner_id",
        )
    )


def scoring_rollup(results: DataFrame) -> DataFrame:
    """Roll up goal and home advantage metrics by season, competition, competition type and overall."""
    rollup_cols = ("competition_type", "competition_id", "season_id")
    measures = {
        "home_goals_per_match": "goals_scored",
        "away_goals_per_match": "goals_against",
        "home_win_share": "int(points = 3)",
        "draw_share": "int(points = 1)",
        "away_win_share": "int(points = 0)",
    }
    # Rollup duplicates each row once per grouping set, so pre-aggregate to one row per team and season.
    team_totals_df = (
        to_match_sides(results)
        .groupBy(*rollup_cols, "team_id")
        .agg(
            *exprs(
                "count_if(is_home) AS hosted",
                *(
                    f"sum(IF(is_home, {value}, 0)) AS {name}"
                    for name, value in measures.items()
                ),
            )
        )
    )
    rollup_df = team_totals_df.rollup(*rollup_cols).agg(
        *exprs(
            "elt(bit_count(grouping_id()) + 1, 'season', 'competition', 'type', 'all') AS grain",
            "sum(hosted) AS matches",
            "count(DISTINCT team_id) AS teams",
            *(f"sum({name}) / sum(hosted) AS {name}" for name in measures),
        )
    )
    return rollup_df.select("grain", *rollup_cols, "matches", "teams", *measures)
