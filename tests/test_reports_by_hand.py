"""Test reports against hand-calculated results on small inputs."""

import math
from datetime import timedelta

import pytest

from tests.builders import (
    KICKOFF,
    make_four_team_season,
    make_match,
    make_payload,
    make_response_body,
    make_team,
    update,
)
from tests.support import values
from touchline.plans import backtests, ingestion, quality, reports
from touchline.sources.warehouse import Warehouse


def day(offset):
    return KICKOFF + timedelta(days=offset)


@pytest.fixture
def season(tables):
    """Write a season in which team 1 wins 2-0 and 1-0, draws 1-1, loses 1-2 and wins 3-1, at weekly intervals."""
    return tables(raw_matches=make_four_team_season())


def test_team_form(spark, season):
    form_df = (
        reports.team_form(spark, season)
        .filter("team_id = 1 AND match_id IN (101, 110)")
        .drop("match_date")
    )
    assert values(form_df) == [
        (101, 1, 3, "", 0, 0, 0, None),
        (110, 1, 3, "WWDL", 7, 5, 3, 7),
    ]


def test_team_streaks(spark, season):
    assert values(reports.team_streaks(spark, season).filter("team_id = 1")) == [
        (1, "losing", 1, day(21), day(21), 0),
        (1, "unbeaten", 3, day(0), day(14), 1),
        (1, "winless", 2, day(14), day(21), 0),
        (1, "winning", 2, day(0), day(7), 1),
    ]


def test_standings_by_matchday(spark, season):
    team_df = reports.standings_by_matchday(spark, season).filter("team_id = 2")
    actual = values(
        team_df, "matchday", "total_points", "league_position", "places_gained"
    )
    assert actual == [
        (1, 0, 4, None),
        (2, 0, 4, 0),
        (3, 3, 3, 1),
        (4, 6, 3, 0),
        (5, 9, 2, 1),
    ]


def test_title_race_status(spark, season):
    actual = values(
        reports.title_race_status(spark, season),
        "team_id",
        "max_points",
        "race_status",
        "opponent_strength",
    )
    assert actual == [
        (1, 13, "open", 1.2),
        (2, 12, "open", 0.4),
        (3, 9, "eliminated", 2),
        (4, 5, "eliminated", 1.8),
    ]


def test_head_to_head_takes_precedence_over_goal_difference(spark, tables):
    standings_df = reports.standings_head_to_head(
        spark,
        tables(raw_matches=[make_match(1, 1, 3, (9, 0)), make_match(2, 2, 1, (1, 0))]),
    )
    assert values(standings_df.drop("season_id")) == [
        (1, 3, 2, 0, -1, 1, 2),
        (2, 3, 2, 3, 1, 2, 1),
        (3, 0, 1, 0, 0, 3, 3),
    ]


def test_season_audit(spark, tables):
    games = [
        make_match(1, 1, 2, (1, 0)),
        make_match(2, 1, 2, day=7),
        make_match(3, 3, 1, day=7),
    ]
    games[0]["season"]["winner"] = '{"id": 2}'
    assert values(quality.season_audit(spark, tables(raw_matches=games))) == [
        (2025, 3, 3, 4, 1, 1, 2, 1, False)
    ]


def test_coach_spells(spark, tables):
    coaches = {-1: "First", 10: "Second", 25: "First"}
    payloads = [
        make_payload(
            start, make_response_body("teams", [make_team(1, coach)]), day=start
        )
        for start, coach in coaches.items()
    ]
    spells_df = reports.coach_spells(
        spark, tables(raw_matches=make_four_team_season(), team_payloads=payloads)
    )
    assert values(spells_df.drop("team_id", "ended_at")) == [
        (day(-1), "First", 2, 2, 0, 0, 3),
        (day(10), "Second", 2, 0, 1, 1, 0.5),
        (day(25), "First", 1, 1, 0, 0, 3),
    ]


def test_payload_changes(spark, tables):
    unchanged = make_match(2, 3, 4)
    snapshots = [make_match(1, 1, 2), unchanged, make_match(3, 5, 6)], [
        make_match(1, 1, 2, (1, 0)),
        unchanged,
        make_match(4, 7, 8),
    ]
    payloads = [
        make_payload(index, make_response_body("matches", games), day=index)
        for index, games in enumerate(snapshots)
    ]
    assert values(
        ingestion.payload_changes(spark, tables(match_payloads=payloads))
    ) == [
        (1, 1, 1, "changed", "TIMED", "FINISHED", False, True),
        (1, 3, 1, "removed", "TIMED", None, None, None),
        (1, 4, 1, "added", None, "TIMED", None, None),
    ]


def test_backtest_scorecard(spark, tables):
    # After a 0-0 draw the model predicts another with probability 1. The first prediction is correct; the second is not.
    games = [
        make_match(index, 1, 2, (goals, 0), day=index)
        for index, goals in enumerate([0, 0, 2])
    ]
    metrics = values(backtests.backtest_scorecard(spark, tables(raw_matches=games)))
    assert metrics == [(2025, 2, 0.5, 1, pytest.approx(math.log(1000) / 2), 0.5)]


def test_reconcile_match_sources(spark, tables, warehouse_dir):
    load_matches = [
        make_match(1, 1, 2),
        make_match(2, 1, 2),
        make_match(3, 1, 2, (1, 0)),
        make_match(4, 1, 2, (1, 0)),
        make_match(5, 1, 2),
    ]
    response_matches = [
        make_match(2, 1, 2),
        make_match(3, 1, 2),
        make_match(4, 1, 2, (2, 0)),
    ]
    feed_matches = [
        make_match(3, 1, 2, (1, 0)),
        make_match(4, 1, 2, (3, 0)),
        make_match(5, 1, 2, day=1),
    ]
    data_dir = tables(
        raw_matches=load_matches,
        match_payloads=[
            make_payload(1, make_response_body("matches", response_matches)),
            make_payload(2, make_response_body("matches", load_matches), day=9),
        ],
        match_updates=[
            *(update(state["id"], state, 0) for state in feed_matches),
            update(9, load_matches[0], 0, delay=9000),
        ],
    )
    assert values(
        quality.reconcile_match_sources(
            spark, data_dir, warehouse_dir, load_time=day(1)
        )
    ) == [
        (1, "load", "", "single", None),
        (2, "load,responses", "", "agreed", None),
        (
            3,
            "load,responses,feed",
            "status,home_team_score,away_team_score",
            "outvoted",
            "responses",
        ),
        (4, "load,responses,feed", "home_team_score", "disputed", None),
        (5, "load,feed", "match_date", "disputed", None),
    ]
    disputed_df = Warehouse(spark, warehouse_dir).read("disputed_matches")
    assert values(disputed_df.select("match_id", "feed.home_team_score")) == [
        (3, 1),
        (4, 3),
        (5, None),
    ]
