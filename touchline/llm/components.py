"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.llm.grouping import salted_join_by_count
from touchline.llm.scratch import ScratchSpace
from touchline.operators.skew import find_hot_ids, salted_join


def connected_components(scratch: ScratchSpace, links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component, given edges between ``one`` and ``other``.

    Roots have no output row of their own. Edges always point from the larger node to the smaller, and the
    two steps alternate until the graph is a star forest. Every join salts hot keys to handle skew.
    """
    directed = links.filter("one <> other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = scratch.store(directed.distinct())
    while not _is_star_forest(edges):
        hot_ids = find_hot_ids(edges, "node", "root")
        edges = scratch.store(
            _small_star(_large_star(edges, hot_ids["root"]), hot_ids["node"])
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, points_on)"
    )
    return (
        endpoints.groupBy("end")
        .agg(F.expr("any(points_on) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, hot_ids: Sequence[int]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return salted_join(edges, min_neighbours, ["root"], hot_ids, "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame, hot_ids: Sequence[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["node"], hot_ids, "inner")
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def with_component_roots(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Add ``component``, the root of the node in ``node_col``. The join is unsalted, so there must be no hot keys."""
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component", F.coalesce("root", node_col)).drop("root")


def assign_component_ids(
    scratch: ScratchSpace, nodes: DataFrame, id_col: str
) -> DataFrame:
    """Replace ``component`` with ``component_id``, the minimum ``id_col`` value in the component."""
    min_ids = nodes.groupBy("component").agg(
        *exprs(f"min({id_col}) AS least_id", "count(*) AS nodes")
    )
    joined = salted_join_by_count(
        nodes,
        scratch.store(min_ids.filter("nodes > 1")),
        ["component"],
        "nodes",
        "left",
    )
    return joined.withColumn("component_id", F.coalesce("least_id", id_col)).drop(
        "component", "least_id", "nodes"
    )
