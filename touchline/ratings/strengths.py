"""Opponent-adjusted attack and defence strengths per team and season.

A team's expected goals are its attack times the opponent's defence times the season's home or away
mean. The fit matches expected to observed goals for every team, both scored and conceded, after
adding ``PRIOR_GOALS`` to both sides of the equation, which shrinks teams with few matches towards 1.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.operators.groups import Batches, map_groups, group_start_mask
from touchline.operators.skew import attach
from touchline.operators.staging import MATCH_SIDES, explode_sides
from touchline.operators.standings import SEASON_TEAM_KEYS
from touchline.ratings.solver import MAX_STALLED_ITERATIONS, Equations, Graph, Solution
from touchline.sources.scratch import (
    store_with_metrics,
    materialize_lookup_with_metrics,
    stage,
    stage_with_metrics,
)

PRIOR_GOALS = 5
TOLERANCE = 0.0005

# Each Newton step is solved to this relative tolerance, and changes each log-strength by at most 1.
# The step limit is therefore enough to reach any strength that 64-bit goal counts can produce.
_STEP_ACCURACY = 0.02
_MAX_NEWTON_STEPS = 200

# In-task iterations are cheap, so converge tightly enough that results do not depend on how seasons are batched.
_TASK_TOLERANCE = 1e-9

_TEAMS = MATCH_SIDES["team_id"]
_SCORES = MATCH_SIDES["goals_scored"]
_FIT_SCHEMA = """season_id BIGINT, team_id BIGINT, matches_played BIGINT, attack DOUBLE, defence DOUBLE,
                 steps BIGINT, error DOUBLE"""


def fit_attack_defence_strengths(
    results: DataFrame, matches_per_task: int = 10_000, **solver_options: int
) -> Solution:
    """Fit each team's ``attack`` and ``defence`` (higher means more goals conceded) from validated results.

    Uses Newton's method on log-strengths, since alternating updates converge slowly when two teams meet very often.
    Each step is solved on a graph linking every attack to the defences it faced. Seasons are independent, so those
    with at most ``matches_per_task`` matches are fitted in a single pass. Only larger ones use the distributed solver.
    """
    results = stage(
        results.selectExpr(
            *(f"bigint({name}) AS {name}" for name in ("season_id", *_TEAMS, *_SCORES))
        )
    )
    season_stats = results.groupBy("season_id").agg(
        *exprs(
            "count(*) AS matches",
            "avg(home_team_score) AS home_mean",
            "avg(away_team_score) AS away_mean",
        )
    )
    large_seasons, lookup_metrics = materialize_lookup_with_metrics(
        season_stats.filter(f"matches > {matches_per_task}").drop("matches")
    )
    fitted_df, fit_metrics = stage_with_metrics(
        map_groups(
            attach(results, large_seasons, ["season_id"], "anti"),
            ["season_id"],
            _fit_in_task,
            _FIT_SCHEMA,
        ),
        "coalesce(max(steps), 0) AS steps",
        "coalesce(max(error), 0D) AS error",
    )
    if not fit_metrics["error"] <= TOLERANCE:
        raise _make_convergence_error(fit_metrics["error"])
    small_fit = Solution(
        fitted_df.drop("steps", "error"), fit_metrics["steps"], fit_metrics["error"]
    )
    if not lookup_metrics["rows"]:
        return small_fit
    large_fit = _fit_distributed(
        attach(results, large_seasons, ["season_id"], "inner"), **solver_options
    )
    return Solution(
        small_fit.nodes.unionByName(large_fit.nodes),
        max(small_fit.steps, large_fit.steps),
        max(small_fit.error, large_fit.error),
    )


def _make_convergence_error(error: float) -> RuntimeError:
    return RuntimeError(f"The strengths stalled with an error of up to {error:.2g}")


def _fit_distributed(
    results: DataFrame, patience: int = MAX_STALLED_ITERATIONS, **graph_options: int
) -> Solution:
    """Fit seasons of any size. A team's attack has the even node ID ``number``, and its defence ``number + 1``."""
    sides = explode_sides(results, **MATCH_SIDES, usual=("home_mean", "away_mean"))
    team_totals = sides.groupBy(*SEASON_TEAM_KEYS).agg(
        *exprs(
            "count(*) AS degree",
            "sum(double(goals_scored)) AS scored",
            "sum(double(goals_against)) AS conceded",
        )
    )
    teams = stage(
        team_totals.selectExpr("*", "2 * monotonically_increasing_id() AS number")
    )
    matchups = sides.groupBy(*SEASON_TEAM_KEYS, "opponent_team_id").agg(
        *exprs("sum(usual) AS weight")
    )
    for team_col, node_expr in (
        ("team_id", "number AS attack"),
        ("opponent_team_id", "number + 1 AS defence"),
    ):
        matchups = attach(
            matchups,
            teams.selectExpr("season_id", f"team_id AS {team_col}", node_expr),
            ["season_id", team_col],
            "inner",
        )
    edges = matchups.selectExpr(
        "stack(2, attack, defence, defence, attack) AS (source, target)", "weight"
    )
    nodes = teams.selectExpr(
        "stack(2, number, scored, number + 1, conceded) AS (node, goals)", "degree"
    )
    with Graph(nodes, edges, **graph_options) as graph:
        solution = _run_newton_iterations(graph, patience)
    strengths = solution.nodes.groupBy(*exprs("node - node % 2 AS number")).agg(
        *exprs(
            "max(degree) AS matches_played",
            "max(strength) FILTER (WHERE node % 2 = 0) AS attack",
            "max(strength) FILTER (WHERE node % 2 = 1) AS defence",
        )
    )
    return solution._replace(
        nodes=teams.select(*SEASON_TEAM_KEYS, "number")
        .join(strengths, "number")
        .drop("number")
    )


def _run_newton_iterations(graph: Graph, patience: int) -> Solution:
    current_df = graph.nodes.selectExpr("*", "1D AS strength")
    for iteration in range(_MAX_NEWTON_STEPS):
        expected_df = graph.with_inflow(current_df, "strength").selectExpr(
            *current_df.columns, f"strength * (inflow + {PRIOR_GOALS}) AS reached"
        )
        residual_expr = f"(goals + {PRIOR_GOALS} - reached)"
        error_expr = f"coalesce(max(abs({residual_expr}) / strength / {PRIOR_GOALS}), 0D) AS error"
        expected_df, fit_metrics = store_with_metrics(
            graph.store, expected_df, error_expr
        )
        if fit_metrics["error"] <= TOLERANCE:
            return Solution(expected_df, iteration, fit_metrics["error"])
        equations = Equations(
            start=f"{residual_expr} / reached / 2",
            sent="strength * value",
            update=f"({residual_expr} - strength * inflow) / reached",
            error=f"abs(change) * reached / strength / {PRIOR_GOALS}",
            tolerance=max(_STEP_ACCURACY * fit_metrics["error"], TOLERANCE / 2),
            importance="reached",
            symmetric=True,
        )
        deltas_df = graph.solve(expected_df, equations, patience).nodes
        damping = deltas_df.selectExpr("greatest(max(abs(value)), 1D)").first()[0]
        current_df = deltas_df.selectExpr(
            *graph.nodes.columns, f"strength * exp(value / {damping!r}D) AS strength"
        )
    raise _make_convergence_error(fit_metrics["error"])


def _fit_in_task(results: pa.RecordBatch) -> Batches:
    """Fit a batch of complete seasons in memory. Per-side arrays hold all home sides, then all away sides."""
    team_ids, goals = (
        np.concatenate([results[name].to_numpy() for name in col_pair])
        for col_pair in (_TEAMS, _SCORES)
    )
    season_idx = np.tile(np.cumsum(group_start_mask(results, ["season_id"])) - 1, 2)
    venue_idx = 2 * season_idx + np.repeat([0, 1], len(results))
    edge_weights = np.tile(
        (np.bincount(venue_idx, goals) / np.bincount(venue_idx))[venue_idx], 2
    )
    season_team_keys = (
        season_idx * len(team_ids) + np.unique(team_ids, return_inverse=True)[1]
    )
    _, first_idx, attack_nodes, matches_played = np.unique(
        season_team_keys, return_index=True, return_inverse=True, return_counts=True
    )
    defence_nodes = len(first_idx) + np.roll(attack_nodes, len(results))
    source = np.concatenate([attack_nodes, defence_nodes])
    target = np.concatenate([defence_nodes, attack_nodes])

    def compute_inflow(node_values: np.ndarray) -> np.ndarray:
        return np.bincount(target, edge_weights * node_values[source])

    observed = np.bincount(target, np.tile(goals, 2)) + PRIOR_GOALS
    strength, error = np.ones(len(observed)), np.inf
    for iteration in range(_MAX_NEWTON_STEPS + 1):
        expected = strength * (compute_inflow(strength) + PRIOR_GOALS)
        prev_error = error
        error = np.max(abs(observed - expected) / strength / PRIOR_GOALS)
        if (
            error <= _TASK_TOLERANCE
            or prev_error <= error <= TOLERANCE
            or iteration == _MAX_NEWTON_STEPS
        ):
            break
        deltas = _solve_newton_step(
            compute_inflow, strength, expected, observed - expected
        )
        strength = strength * np.exp(deltas / max(abs(deltas).max(), 1))
    yield pa.record_batch(
        {
            "season_id": results["season_id"].take(first_idx % len(results)),
            "team_id": team_ids[first_idx],
            "matches_played": matches_played,
            "attack": strength[: len(first_idx)],
            "defence": strength[len(first_idx) :],
            "steps": np.full(len(first_idx), iteration),
            "error": np.full(len(first_idx), error),
        }
    )


def _solve_newton_step(
    compute_inflow: Callable[[np.ndarray], np.ndarray],
    strength: np.ndarray,
    expected: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    """Solve for the log-strength deltas that cancel the goal ``residual``, using preconditioned conjugate gradients."""
    deltas = np.zeros(len(residual))
    direction = residual / expected
    initial_sq_norm = sq_norm = np.sum(residual * direction)
    for _ in range(len(residual)):
        if not sq_norm > _STEP_ACCURACY**2 * initial_sq_norm:
            break
        jacobian_product = expected * direction + strength * compute_inflow(
            strength * direction
        )
        step_size = sq_norm / np.sum(direction * jacobian_product)
        deltas = deltas + step_size * direction
        residual = residual - step_size * jacobian_product
        prev_sq_norm = sq_norm
        sq_norm = np.sum(residual**2 / expected)
        direction = residual / expected + sq_norm / prev_sq_norm * direction
    return deltas
