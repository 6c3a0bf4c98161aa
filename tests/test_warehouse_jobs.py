"""Test the output of jobs that write to the warehouse, including after reruns and interruptions."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    make_four_team_season,
    create_input_df,
    make_match,
    make_team,
    update,
)
from tests.support import parse_utc, values
from touchline.operators import validation
from touchline.plans import base_models, quality, reports, steps
from touchline.plans.refresh import refresh_warehouse
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


def stop(*_):
    raise SimulatedCrash


def test_republishing_overwrites_base_models(spark, odd_dir, tables, warehouse_dir):
    base_models.publish_base_models(spark, odd_dir, warehouse_dir)
    assert spark.table("team_goal_averages").count() > 4
    base_models.publish_base_models(
        spark,
        tables(raw_matches=make_four_team_season(), raw_teams=[make_team(1)]),
        warehouse_dir,
    )
    leader_df = spark.sql(
        """SELECT name, avg_home_goals_scored
           FROM league_standings JOIN team_goal_averages USING (season_id, team_id) JOIN stage_teams USING (team_id)"""
    )
    assert values(leader_df) == [("Team 1", 2.0)]


def test_score_overflow_does_not_fail_season_aggregates(spark, tables):
    games = [
        make_match(1, 1, 2, (2**63 - 1, 0)),
        make_match(2, 1, 2, (2**63 - 1, -5)),
        make_match(3, 3, 4, (2, 1), season=7),
    ]
    data_dir = tables(raw_matches=games)
    standings = values(
        base_models.league_standings(spark, data_dir),
        "team_id",
        "goals_scored",
        "goal_difference",
    )
    assert standings == [(1, None, None), (2, -5, None), (3, 2, 1), (4, 1, -1)]
    averages = values(
        base_models.team_goal_averages(spark, data_dir),
        "team_id",
        "avg_home_goals_scored",
    )
    assert averages == [(1, 2.0**63), (2, None), (3, 2), (4, None)]


def test_valid_and_quarantined_rows_reconcile_with_input(spark, odd_dir, warehouse_dir):
    valid_df = quality.validated_matches(spark, odd_dir, warehouse_dir)
    raw_df = read_table(spark, odd_dir, "raw_matches")
    quarantined_df = Warehouse(spark, warehouse_dir).read("quarantined_matches")
    exploded_df = quarantined_df.selectExpr(
        "*", "explode(sequence(1, row_count))"
    ).select(*raw_df.columns)
    assert values(raw_df.exceptAll(exploded_df), "id") == values(valid_df, "match_id")


def test_backfill_overwrites_only_requested_dates(spark, tables, warehouse_dir):
    def backfill(games, first_day, last_day):
        dates = date(2025, 8, first_day), date(2025, 8, last_day)
        reports.backfill_daily_standings(
            spark, tables(raw_matches=games), warehouse_dir, *dates
        )

    backfill([make_match(1, 1, 2, (1, 0))], 14, 17)
    backfill([make_match(1, 1, 2, (1, 0)), make_match(2, 2, 1, (4, 0), day=1)], 16, 16)
    leaders_df = (
        Warehouse(spark, warehouse_dir)
        .read("daily_standings")
        .filter("league_position = 1")
    )
    assert values(leaders_df.selectExpr("day(snapshot_date)", "team_id")) == [
        (15, 1),
        (16, 2),
        (17, 1),
    ]


def test_quarantine_groups_full_rows_only_for_invalid_or_duplicate_matches(
    spark, monkeypatch
):
    row_counts = []
    original_attach = validation.attach

    def attach_spy(df, *args):
        row_counts.append(df.count())
        return original_attach(df, *args)

    monkeypatch.setattr(validation, "attach", attach_spy)
    games = [
        *(make_match(match_id, 1, 2) for match_id in (*range(60), 7, None)),
        make_match(99, 1, 1),
    ]
    raw_df = create_input_df(spark, "raw_matches", games)
    quarantined_df = validation.get_quarantined_rows(
        raw_df, validation.validate_matches(raw_df)
    )
    assert values(quarantined_df, "id", "reason", "row_count") == [
        (None, "null_id", 1),
        (7, "copy", 1),
        (99, "self_match", 1),
    ]
    assert max(row_counts) == 3
