"""Graph-based ratings (Colley and PageRank) that put all teams on a common scale."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.operators.staging import to_match_sides
from touchline.ratings.solver import Equations, Solution, solve
from touchline.sources.scratch import stage

DAMPING = 0.85


def _aggregate_head_to_head(results: DataFrame) -> DataFrame:
    """Aggregate results into one head-to-head record per team (``source``) and opponent (``target``)."""
    return stage(
        to_match_sides(results)
        .groupBy(*exprs("team_id AS source", "opponent_team_id AS target"))
        .agg(
            *exprs(
                "count(*) AS meetings",
                "count_if(points = 3) AS wins",
                "count_if(points = 0) AS losses",
            )
        )
    )


def compute_colley_ratings(
    results: DataFrame, tolerance: float = 0.0009, **solver_options: int
) -> Solution:
    """Compute Colley ratings: each team's win rate, adjusted for its opponents' ratings.

    Ratings average 0.5 in each connected component. The matrix is diagonally dominant by a margin
    of 2 in every row, so each rating's error is at most half the largest residual.
    """
    edges = _aggregate_head_to_head(results)
    teams = edges.groupBy(*exprs("source AS node")).agg(
        *exprs(
            "count(*) AS degree",
            "sum(meetings) AS matches_played",
            "sum(wins) AS wins",
            "sum(losses) AS losses",
        )
    )
    equations = Equations(
        start="0.5 + (wins - losses) / 2 / (2 + matches_played)",
        update="(1 + (wins - losses) / 2 + inflow) / (2 + matches_played)",
        error="abs(change) * (2 + matches_played) / 2",
        tolerance=tolerance,
        importance="2 + matches_played",
        symmetric=True,
    )
    solution = solve(
        teams,
        edges.selectExpr("source", "target", "meetings AS weight"),
        equations,
        **solver_options,
    )
    ratings = solution.nodes.selectExpr(
        "node AS team_id", "matches_played", "wins", "losses", "value AS rating"
    )
    return solution._replace(nodes=ratings)


def compute_pagerank(
    results: DataFrame, tolerance: float = 0.0009, **solver_options: int
) -> Solution:
    """Compute PageRank with a loser-to-winner edge of weight 2 per loss and weight 1 in each direction per draw.

    Teleportation is uniform, so it only scales the solution: each team gets a constant term of 1 and
    the scores are normalized at the end. The largest residual then bounds each score's relative
    error, and normalization at most doubles it.
    """
    edges = _aggregate_head_to_head(results).selectExpr(
        "source",
        "target",
        "meetings - wins + losses AS weight",
        "meetings + wins - losses AS returned",
    )
    teams = edges.groupBy(*exprs("source AS node")).agg(
        *exprs(
            "count(*) AS degree",
            "sum(returned) AS in_weight",
            "sum(weight) AS out_weight",
        )
    )
    equations = Equations(
        start=f"1 + {2 * DAMPING / (1 - DAMPING)}D * in_weight / (in_weight + out_weight)",
        sent="value / greatest(out_weight, 1)",
        update=f"1 + {DAMPING}D * inflow",
        error="2 * abs(change)",
        tolerance=tolerance,
        importance="1 / (in_weight + out_weight)",
    )
    solution = solve(teams, edges.filter("weight > 0"), equations, **solver_options)
    total = solution.nodes.selectExpr("coalesce(sum(value), 1D)").first()[0]
    normalized = solution.nodes.selectExpr(
        "node AS team_id", "in_weight", "out_weight", f"value / {total!r}D AS prestige"
    )
    return solution._replace(nodes=normalized)
