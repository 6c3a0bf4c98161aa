"""Compare the distributed ratings with dense, single-machine reference solutions of the same equations."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.builders import make_match, create_results_df
from tests.support import get_final_plan, keyed, to_records, run_sql, values
from touchline.functions.expressions import literal_table
from touchline.plans import inputs, ratings
from touchline.plans.sql import build_query
from touchline.ratings import elo, network, pools, solver, strengths
from touchline.sources.scratch import materialize


@pytest.fixture(scope="module")
def sides(odd_dir):
    return to_records(run_sql(build_query("result_sides"), odd_dir))


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    return materialize(inputs.read_match_results(spark, odd_dir))


def build_team_matrix(sides, weight_by_points):
    teams = sorted({side["team_id"] for side in sides})
    matrix = np.zeros((len(teams), len(teams)))
    for side in sides:
        matrix[
            teams.index(side["team_id"]), teams.index(side["opponent_team_id"])
        ] += weight_by_points[side["points"]]
    return teams, matrix


def solve_colley_exactly(sides):
    teams, meetings = build_team_matrix(sides, {3: 1, 1: 1, 0: 1})
    net_wins = build_team_matrix(sides, {3: 1, 1: 0, 0: -1})[1].sum(axis=1)
    return dict(
        zip(
            teams,
            np.linalg.solve(
                np.diag(2 + meetings.sum(axis=1)) - meetings, 1 + net_wins / 2
            ),
            strict=True,
        )
    )


def test_cross_league_ratings_match_exact_colley_solution(spark, small_dir):
    expected = solve_colley_exactly(
        to_records(run_sql(build_query("result_sides"), small_dir))
    )
    actual = dict(
        values(ratings.cross_league_ratings(spark, small_dir), "team_id", "rating")
    )
    assert actual == pytest.approx(expected, abs=0.001)


def test_colley_ratings_are_unchanged_by_shuffle_join_and_hub_splitting(results, sides):
    solution = network.compute_colley_ratings(
        results, links_per_task=8, broadcast_nodes=0
    )
    assert solution.error < 0.001
    assert dict(values(solution.nodes, "team_id", "rating")) == pytest.approx(
        solve_colley_exactly(sides), abs=0.001
    )
    assert dict(values(solution.nodes, "team_id", "matches_played")) == Counter(
        side["team_id"] for side in sides
    )


def test_solver_raises_when_convergence_stalls(results):
    with pytest.raises(RuntimeError, match="stalled"):
        network.compute_colley_ratings(results, patience=0)


def test_pagerank_matches_stationary_distribution(spark, tables):
    rng = random.Random(4)
    games = [
        make_match(
            match_id, *rng.sample(range(12), 2), (rng.randrange(3), rng.randrange(2))
        )
        for match_id in range(40)
    ]
    # Add a dangling node (a team that never dropped a point) and a disconnected pair of teams.
    data_dir = tables(
        raw_matches=[
            *games,
            make_match(50, 20, 0, (1, 0)),
            make_match(51, 30, 31, (0, 0)),
        ]
    )
    teams, adjacency = build_team_matrix(
        to_records(run_sql(build_query("result_sides"), data_dir)), {3: 0, 1: 1, 0: 2}
    )
    out_weight = adjacency.sum(axis=1, keepdims=True)
    transition = np.where(
        out_weight > 0,
        0.85 * adjacency / np.maximum(out_weight, 1) + 0.15 / len(teams),
        1 / len(teams),
    )
    stationary = np.linalg.matrix_power(transition, 500)[0]
    assert values(ratings.result_graph_rank(spark, data_dir)) == [
        (
            team,
            adjacency[:, index].sum(),
            adjacency[index].sum(),
            pytest.approx(stationary[index], rel=0.001),
        )
        for index, team in enumerate(teams)
    ]


def test_team_pools_are_connected_components(spark, tables):
    pairs = [(1, 2), (2, 1), (2, 3), (9, -4), (7, 7)]
    games = [
        make_match(match_id, *pair, (1, 0)) for match_id, pair in enumerate(pairs)
    ] + [make_match(9, 3, 9)]
    pools_df = ratings.connected_team_pools(spark, tables(raw_matches=games))
    assert values(pools_df) == [
        (-4, -4, 2, 1),
        (1, 1, 3, 1),
        (2, 1, 3, 2),
        (3, 1, 3, 1),
        (9, -4, 2, 1),
    ]


def test_connected_components_handles_long_chains(spark):
    edges_df = literal_table(
        spark,
        [(node, node + 1) for node in range(300) if node != 199],
        "a BIGINT, b BIGINT",
    )
    labels = dict(
        values(
            pools.connected_components(
                pools.build_bidirectional_edges(edges_df, "a", "b"), 100
            ),
            "node",
            "component",
        )
    )
    assert [
        len({labels[node] for node in chain})
        for chain in (range(200), range(200, 301), range(301))
    ] == [1, 1, 2]


@pytest.mark.parametrize("matches_per_task", [10_000, 100])
def test_elo_matches_sequential_reference(results, sides, matches_per_task):
    rating_history = {}
    home_sides = [side for side in sides if side["is_home"]]
    for side in sorted(
        home_sides, key=lambda side: (side["match_date"], side["match_id"])
    ):
        home = rating_history.setdefault(
            (side["competition_id"], side["team_id"]), [1500]
        )
        away = rating_history.setdefault(
            (side["competition_id"], side["opponent_team_id"]), [1500]
        )
        delta = 20 * (
            {3: 1, 1: 0.5, 0: 0}[side["points"]]
            - 1 / (1 + 10 ** ((away[-1] - home[-1] - 60) / 400))
        )
        home.append(home[-1] + delta)
        away.append(away[-1] - delta)
    assert values(elo.compute_elo_ratings(results, matches_per_task)) == [
        (
            *key,
            len(team_ratings) - 1,
            pytest.approx(team_ratings[-1]),
            pytest.approx(max(team_ratings[1:])),
        )
        for key, team_ratings in sorted(rating_history.items())
    ]


def test_strengths_match_fixed_point_iteration(results, sides):
    actual = keyed(
        strengths.fit_attack_defence_strengths(results).nodes, "season_id", "team_id"
    )
    match_counts = Counter((side["season_id"], side["team_id"]) for side in sides)
    assert {key: row["matches_played"] for key, row in actual.items()} == match_counts
    for season in {side["season_id"] for side in sides}:
        season_sides = [side for side in sides if side["season_id"] == season]
        teams = sorted({side["team_id"] for side in season_sides})
        baseline, goals = np.zeros((2, len(teams), len(teams)))
        for side in season_sides:
            cell = teams.index(side["team_id"]), teams.index(side["opponent_team_id"])
            baseline[cell] += np.mean(
                [
                    other["scored"]
                    for other in season_sides
                    if other["is_home"] == side["is_home"]
                ]
            )
            goals[cell] += side["scored"]
        defence = np.ones(len(teams))
        for _ in range(2000):
            attack = (goals.sum(axis=1) + 5) / (baseline @ defence + 5)
            defence = (goals.sum(axis=0) + 5) / (attack @ baseline + 5)
        fitted = [actual[season, team] for team in teams]
        assert [row["attack"] for row in fitted] == pytest.approx(attack, rel=0.001)
        assert [row["defence"] for row in fitted] == pytest.approx(defence, rel=0.001)


def test_strengths_converge_when_two_teams_play_most_of_the_matches(spark):
    results_df = spark.range(50_000).selectExpr(
        "1L AS season_id",
        "IF(id < 60, id % 6, 0) AS home_team_id",
        "IF(id < 60, (id + 1 + id DIV 12) % 6, 1) AS away_team_id",
        "id % 5 AS home_team_score",
        "id % 3 AS away_team_score",
    )
    solution = strengths.fit_attack_defence_strengths(results_df)
    assert solution.error <= strengths.TOLERANCE and solution.nodes.count() == 6


def test_strengths_are_one_in_a_season_without_goals(spark):
    solution = strengths.fit_attack_defence_strengths(
        create_results_df(spark, [make_match(1, 1, 2, (0, 0))])
    )
    assert values(solution.nodes, "attack", "defence") == [(1, 1), (1, 1)]


@pytest.fixture
def stored_states(monkeypatch):
    """Capture the state DataFrame that the solver writes at each iteration."""
    states = []
    original_stage_bucketed = solver.stage_bucketed

    def stage_bucketed_spy(*args):
        states.append(original_stage_bucketed(*args))
        return states[-1]

    monkeypatch.setattr(solver, "stage_bucketed", stage_bucketed_spy)
    return states


def test_only_large_seasons_are_staged_per_iteration_and_strengths_match(
    spark, stored_states
):
    results_df = spark.range(300).selectExpr(
        "IF(id < 100, 0, id DIV 20) AS season_id",
        "id % 7 AS home_team_id",
        "(id + 1 + id % 3) % 7 AS away_team_id",
        "id % 5 AS home_team_score",
        "id % 4 AS away_team_score",
    )
    in_task_rows = values(strengths.fit_attack_defence_strengths(results_df).nodes)
    assert not stored_states
    hybrid_solution = strengths.fit_attack_defence_strengths(
        results_df, matches_per_task=50, broadcast_nodes=0
    )
    assert values(hybrid_solution.nodes) == [
        pytest.approx(row, rel=0.001) for row in in_task_rows
    ]
    assert {state.count() for state in stored_states} == {2 * 7}


def test_colley_solver_retains_three_iterations_and_drops_temp_tables(
    spark, results, stored_states
):
    assert network.compute_colley_ratings(results).steps > 3
    assert {
        len(changes) for (changes,) in stored_states[-1].select("changes").collect()
    } == {3}
    assert not spark.catalog.listTables(pattern="touchline_*")


def test_solver_iteration_does_not_shuffle_nodes_or_edges(spark):
    nodes_df = spark.range(50).selectExpr("id AS node", "1 AS degree")
    edges_df = spark.range(49).selectExpr(
        "id AS source", "id + 1 AS target", "2 AS weight"
    )
    with solver.Graph(nodes_df, edges_df, broadcast_nodes=0) as graph:
        inflow_df = graph.with_inflow(graph.nodes, "node")
        assert values(inflow_df, "node", "inflow") == [
            (node, 2 * max(node - 1, 0)) for node in range(50)
        ]
        shuffle_inputs = re.findall(
            r"Exchange hashpartitioning.*ENSURE_REQUIREMENTS.*\n(.*)",
            get_final_plan(inflow_df),
        )
    assert len(shuffle_inputs) == 1 and "partial_sum(flow" in shuffle_inputs[0]
