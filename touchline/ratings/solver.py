"""Distributed fixed-point solver with one equation per node, for graphs too large for a single machine.

Each iteration joins the current values to the edges, sums the incoming messages per node and writes the new
values to shared storage. Recent iterates are then mixed to minimize the residual, as in Anderson acceleration, and
the mixed iterate is kept in the history (Ziółkowski et al., 2008). This needs only a few dot products,
and converges like conjugate gradients while also supporting nonsymmetric and nonlinear equations.
Nodes and edges keep their partitioning across iterations, so only the aggregated messages are shuffled.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs, comma_separated
from touchline.sources.partitions import get_task_slots
from touchline.sources.scratch import (
    store_with_metrics,
    stage_bucketed,
    stage_with_metrics,
)

log = logging.getLogger(__name__)

# Number of iterates to mix. For symmetric equations, three give the same result as any longer history.
_MEMORY, _SYMMETRIC_MEMORY = 12, 3
_WORKING_COLUMNS = ("value", "updates", "changes")
_MIN_EDGES_PER_TASK = 100_000

MAX_STALLED_ITERATIONS = 200


@dataclass(frozen=True)
class Equations:
    """The fixed-point equation ``value = update``, as SQL over each node's columns, ``value`` and ``inflow``.

    ``inflow`` is the sum, over the node's incoming edges, of the edge weight times the source's ``sent``
    expression. ``error`` bounds the distance to the solution; it may also reference ``change``, the
    residual ``update - value``. ``importance`` is the node's weight when iterates are mixed. Ideally,
    any two nodes' influences on each other are equal once multiplied by their importance.
    Linear equations with that property are ``symmetric``.
    """

    start: str
    update: str
    error: str
    tolerance: float
    importance: str
    sent: str = "value"
    symmetric: bool = False


class Solution(NamedTuple):
    """The nodes with their solved ``value``, the iteration count and the error bound."""

    nodes: DataFrame
    steps: int
    error: float


class _EdgeJoinPlan(NamedTuple):
    """The outgoing edges of nodes matching the ``senders`` predicate, and the ``strategy`` hint for joining them."""

    senders: str
    strategy: str
    links: DataFrame


class Graph:
    """A graph of ``nodes`` (node, degree, ...) and ``links`` (source, target, weight).

    The graph is partitioned once, and its edges are cached for the duration of a ``with`` block.
    ``degree`` must be at least the node's out-degree, and edges must be unique by (source, target).
    """

    def __init__(
        self,
        nodes: DataFrame,
        links: DataFrame,
        links_per_task: int = 2_000_000,
        broadcast_nodes: int = 100_000,
    ):
        is_hub = f"degree > {links_per_task}"
        nodes, graph_stats = stage_with_metrics(
            nodes,
            "count(*) AS nodes",
            "coalesce(sum(degree), 0) AS links",
            f"count_if({is_hub}) AS hubs",
        )
        links = links.select("source", "target", "weight")
        num_partitions = max(2, math.ceil(graph_stats["links"] / links_per_task))
        # Broadcast small node sets (hubs are always few) to edges partitioned by target, ready for aggregation.
        # Co-partition large node sets with their outgoing edges; each extra partition then adds partial sums to shuffle.
        if graph_stats["nodes"] <= broadcast_nodes:
            num_partitions = max(
                num_partitions,
                min(
                    get_task_slots(nodes.sparkSession),
                    math.ceil(graph_stats["links"] / _MIN_EDGES_PER_TASK),
                ),
            )
            self._routes = [
                _EdgeJoinPlan(
                    "true", "broadcast", links.repartition(num_partitions, "target")
                )
            ]
        else:
            self._routes = []
            if graph_stats["hubs"]:
                hubs = F.broadcast(nodes.filter(is_hub).selectExpr("node AS source"))
                hub_edges, links = (
                    links.join(hubs, "source", how) for how in ("semi", "anti")
                )
                self._routes.append(
                    _EdgeJoinPlan(
                        is_hub,
                        "broadcast",
                        hub_edges.repartition(num_partitions, "target"),
                    )
                )
            self._routes.append(
                _EdgeJoinPlan(
                    "true", "shuffle_hash", links.repartition(num_partitions, "source")
                )
            )
        self._tasks = num_partitions
        self.nodes = self.store(nodes.repartition(num_partitions, "node"))

    def __enter__(self) -> Graph:
        # Spark only knows a cached table's partitioning once the cache is materialized.
        for join_plan in self._routes:
            join_plan.links.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        for join_plan in self._routes:
            join_plan.links.unpersist()

    def store(self, nodes: DataFrame) -> DataFrame:
        """Write a DataFrame derived from :attr:`nodes` to shared storage, preserving its partitioning."""
        return stage_bucketed(nodes, "node", self._tasks)

    def with_inflow(self, nodes: DataFrame, sent: str) -> DataFrame:
        """Add ``inflow``: the weighted sum of the sources' ``sent`` expression over each node's incoming edges."""
        message_dfs = []
        for source_filter, join_hint, edges in self._routes:
            source_values = (
                nodes.filter(source_filter)
                .selectExpr("node AS source", f"{sent} AS sent")
                .hint(join_hint)
            )
            message_dfs.append(
                edges.join(source_values, "source").selectExpr(
                    "target AS node", "weight * sent AS flow"
                )
            )
        message_sums = (
            reduce(DataFrame.union, message_dfs)
            .groupBy("node")
            .agg(*exprs("sum(flow) AS inflow"))
        )
        inflow_df = message_sums.repartition(self._tasks, "node").hint("shuffle_hash")
        return nodes.join(inflow_df, "node", "left").withColumn(
            "inflow", F.expr("coalesce(inflow, 0D)")
        )

    def solve(
        self,
        nodes: DataFrame,
        equations: Equations,
        patience: int = MAX_STALLED_ITERATIONS,
    ) -> Solution:
        """Solve the equations for :attr:`nodes`, or for a DataFrame derived from it.

        Iterates until the tolerance is met. Raises ``RuntimeError`` after ``patience`` consecutive iterations
        without improvement.
        """
        history_size = _SYMMETRIC_MEMORY if equations.symmetric else _MEMORY
        initial_exprs = (
            f"array(double({equations.start})) AS updates",
            "CAST(array() AS ARRAY<DOUBLE>) AS changes",
        )
        state = nodes.selectExpr("*", *initial_exprs)
        max_error_expr = (
            "coalesce(max(coalesce(error, double('Infinity'))), 0D) AS error"
        )
        dot_product_exprs = comma_separated(
            f"sum(({equations.importance}) * changes[0] * get(changes, {lag}))"
            for lag in range(history_size)
        )
        weights, gram = np.ones(1), np.zeros((0, 0))
        best_error, best_iteration = math.inf, 0
        for iteration in count(1):
            current_df = self.with_inflow(
                _apply_mixing_weights(state, weights, len(gram)), equations.sent
            )
            state, metrics = store_with_metrics(
                lambda df: self.store(df.drop("error")),
                _run_iteration(current_df, nodes.columns, equations, history_size),
                max_error_expr,
                f"array({dot_product_exprs}) AS products",
            )
            error = metrics["error"]
            log.debug("Step %d: error at most %g", iteration, error)
            if error <= equations.tolerance:
                break
            if error < best_error:
                best_error, best_iteration = error, iteration
            if iteration - best_iteration >= patience:
                raise RuntimeError(
                    f"The solver stalled after {iteration} steps with an error of up to {best_error:.2g}"
                )
            weights, gram = _compute_mixing_weights(gram, metrics["products"])
        return Solution(state.select(*nodes.columns, "value"), iteration, error)


def solve(
    nodes: DataFrame,
    links: DataFrame,
    equations: Equations,
    patience: int = MAX_STALLED_ITERATIONS,
    **graph_options: int,
) -> Solution:
    """Build a :class:`Graph` with the given ``graph_options`` and solve one system of equations on it."""
    with Graph(nodes, links, **graph_options) as graph:
        return graph.solve(graph.nodes, equations, patience)


def _apply_mixing_weights(
    state: DataFrame, weights: np.ndarray, history_size: int
) -> DataFrame:
    """Set ``value`` to the weighted sum of the updates (newest first), and replace the newest iterate with the mix."""
    weights_expr = (
        f"array({comma_separated(f'{weight!r}D' for weight in weights.tolist())})"
    )

    def weighted_sum(history_col: str) -> str:
        return f"reduce(zip_with({history_col}, {weights_expr}, (x, w) -> coalesce(x * w, 0D)), 0D, (a, b) -> a + b)"

    def update_history(history_col: str) -> str:
        return f"slice(array({weighted_sum(history_col)}) || slice({history_col}, 2, {_MEMORY}), 1, {history_size}) AS {history_col}"

    static_cols = [name for name in state.columns if name not in _WORKING_COLUMNS]
    return state.selectExpr(
        *static_cols,
        f"{weighted_sum('updates')} AS value",
        update_history("updates"),
        update_history("changes"),
    )


def _run_iteration(
    current_df: DataFrame,
    static_cols: list[str],
    equations: Equations,
    history_size: int,
) -> DataFrame:
    """Evaluate the equations at the current values, and prepend the update and residual to the history."""
    return current_df.selectExpr(
        "*", f"({equations.update}) - value AS change"
    ).selectExpr(
        *static_cols,
        "value",
        f"{equations.error} AS error",
        f"slice(array(value + change) || updates, 1, {history_size}) AS updates",
        f"slice(array(change) || changes, 1, {history_size}) AS changes",
    )


def _compute_mixing_weights(
    gram: np.ndarray, dot_products: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the weights, summing to 1, that minimize the norm of the mixed residual.

    Also returns the Gram matrix of the residual history after the mixed residual replaces the newest entry.
    """
    # Restart if the residual is far larger than the previous mix predicted, because the history is then unreliable.
    should_restart = len(gram) > 0 and dot_products[0] > 4 * gram[0, 0]
    history_size = 1 if should_restart else min(len(gram) + 1, len(dot_products))
    gram = np.pad(gram[: history_size - 1, : history_size - 1], (1, 0))
    gram[0] = gram[:, 0] = dot_products[:history_size]
    scale = 1 / np.sqrt(gram.diagonal())
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-10 * np.eye(history_size), scale
    )
    weights /= weights.sum()
    mixing_matrix = np.vstack([weights, np.eye(history_size)[1:]])
    return weights, mixing_matrix @ gram @ mixing_matrix.T
