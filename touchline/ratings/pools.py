"""Team pools: connected components of the match graph. Ratings are only comparable within a pool."""

from __future__ import annotations

from collections.abc import Hashable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.operators.skew import attach
from touchline.sources.scratch import materialize, stage, stage_with_metrics


def build_bidirectional_edges(
    pairs: DataFrame, src_expr: str, dst_expr: str
) -> DataFrame:
    """Return the distinct (``node``, ``neighbour``) edges in both directions. IDs may be numeric or strings."""
    return pairs.selectExpr(
        f"stack(2, {src_expr}, {dst_expr}, {dst_expr}, {src_expr}) AS (node, neighbour)"
    ).distinct()


def connected_components(edges: DataFrame, edges_per_task: int = 200_000) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and ``component`` label. Edges must be bidirectional.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each node is assigned to the node with
    the lowest hash among itself and its neighbours, and these groups become the nodes of a smaller graph.
    The number of iterations is logarithmic regardless of graph diameter. Once at most ``edges_per_task``
    edges remain, a single task merges the remaining groups with union-find.
    """
    edges = stage(edges)
    assignment_history = []
    for iteration in count():
        assignments = stage(_assign_components(edges, iteration))
        assignment_history.append(assignments)
        contracted_edges = (
            edges.join(assignments.select("node", "component"), "node")
            .join(
                assignments.selectExpr("node AS neighbour", "component AS other"),
                "neighbour",
            )
            .filter("component <> other")
            .selectExpr("component AS node", "other AS neighbour")
        )
        edges, metrics = stage_with_metrics(
            contracted_edges.distinct(), "count(*) AS links"
        )
        if metrics["links"] <= edges_per_task:
            break

    labels = edges.coalesce(1).mapInArrow(
        _union_find_components, edges.toDF("node", "component").schema
    )
    for assignments in reversed(assignment_history):
        label_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = assignments.join(label_mapping, "component", "left").selectExpr(
            "node", "neighbours", "coalesce(merged_into, component) AS component"
        )
    return materialize(labels)


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    nodes = edges.groupBy("node").agg(
        *exprs(
            f"min_by(neighbour, xxhash64({seed}, neighbour)) AS lowest",
            "count(*) AS neighbours",
        )
    )
    return nodes.selectExpr(
        "node",
        "neighbours",
        f"IF(xxhash64({seed}, node) < xxhash64({seed}, lowest), node, lowest) AS component",
    )


def _union_find_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for node, neighbour in zip(
            batch["node"].to_pylist(), batch["neighbour"].to_pylist(), strict=True
        ):
            parent[find_root(node)] = find_root(neighbour)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )


def find_team_pools(results: DataFrame) -> DataFrame:
    """Return each team's pool ID (the minimum team ID in the pool), pool size and number of distinct opponents."""
    teams = connected_components(
        build_bidirectional_edges(results, "home_team_id", "away_team_id")
    )
    pools = teams.groupBy("component").agg(
        *exprs("min(node) AS pool_id", "count(*) AS pool_size")
    )
    with_pool = attach(teams, pools, ["component"])
    return with_pool.selectExpr(
        "node AS team_id", "pool_id", "pool_size", "neighbours AS opponents"
    )
