"""Exact k-nearest-neighbour search over scoring profiles, without a cross join.

A k-d tree partitions the feature space into cells with roughly equal row counts. Each profile first
searches its own cell, which gives an upper bound on the distance to its neighbours, and then only the
other cells within that radius. The tree is built from a sample and affects only load balancing,
never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.functions.expressions import exprs
from touchline.learning.styles import PROFILE_COLUMNS, squared_distances
from touchline.operators.skew import attach, top_n_per_key
from touchline.operators.standings import SEASON_TEAM_KEYS
from touchline.sources.partitions import repartition_by_key
from touchline.sources.scratch import materialize, materialize_with_metrics

DEFAULT_NEIGHBOURS = 5

_COLUMNS = (*SEASON_TEAM_KEYS, *PROFILE_COLUMNS)
_SEEKERS_PER_TASK = 8_192
_DISTANCE_BATCH_SIZE = 1_000_000

# Together these cap the sample at about one million points.
_MAX_TREE_DEPTH = 16
_SAMPLE_PER_CELL = 16


class _KDTree(NamedTuple):
    """A complete k-d tree in heap order: node n splits ``axes[n]`` at ``values[n]`` into children 2n and 2n + 1."""

    levels: int
    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def balancing(cls, sample: np.ndarray, levels: int) -> _KDTree:
        axes = np.zeros(2**levels, int)
        values = np.zeros(2**levels)
        node_points = {1: sample}
        for node in range(1, 2**levels):
            points = node_points.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                values[node] = np.median(points[:, axes[node]])
            is_left = points[:, axes[node]] <= values[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[is_left],
                points[~is_left],
            )
        return cls(levels, axes, values)

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cells that may lie within each point's radius.

        A radius of 0 matches exactly one cell.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            split_offsets = points[rows, self.axes[nodes]] - self.values[nodes]
            left = split_offsets <= radii[rows]
            right = split_offsets > -radii[rows]
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes


def find_similar_team_seasons(
    profiles_df: DataFrame, count: int = DEFAULT_NEIGHBOURS, cell_size: int = 512
) -> DataFrame:
    """Find each profile's ``count`` nearest profiles from other teams, by Euclidean distance."""
    profiles_df = materialize(profiles_df.select(*_COLUMNS))
    # Cap duplicate profiles at 2 * ``count``, with at most ``count`` per team. This leaves enough
    # candidates for any query after its own team is excluded.
    per_team_df = top_n_per_key(
        profiles_df, [*PROFILE_COLUMNS, "team_id"], "season_id", count
    ).select(*_COLUMNS)
    candidates_df, metrics = materialize_with_metrics(
        top_n_per_key(
            per_team_df, PROFILE_COLUMNS, "team_id, season_id", 2 * count
        ).select(*_COLUMNS),
        "count(*) AS rows",
    )
    tree = _build_tree_from_sample(candidates_df, max(metrics["rows"], 1), cell_size)

    indexed_df = materialize(
        _replicate_to_cells(candidates_df.selectExpr("*", "0D AS radius"), tree)
    )
    same_cell_df = materialize(
        _search(
            _replicate_to_cells(profiles_df.selectExpr("*", "0D AS radius"), tree),
            indexed_df,
            count,
        )
    )
    kth_neighbour_df = same_cell_df.filter(f"place = {count} AND distance > 0")
    range_queries_df = _replicate_to_cells(
        kth_neighbour_df.selectExpr(*_COLUMNS, "distance AS radius", "cell AS home"),
        tree,
    )
    other_cells_df = _search(range_queries_df.filter("cell <> home"), indexed_df, count)

    neighbours_df = same_cell_df.union(other_cells_df).filter(
        "distance < double('Infinity')"
    )
    ranked_df = top_n_per_key(
        neighbours_df,
        SEASON_TEAM_KEYS,
        "distance, similar_team_id, similar_season_id",
        count,
        "similarity_rank",
    )
    return ranked_df.selectExpr(
        *SEASON_TEAM_KEYS,
        "bigint(similarity_rank) AS similarity_rank",
        "similar_season_id",
        "similar_team_id",
        "distance",
    )


def _points(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in PROFILE_COLUMNS])


def _build_tree_from_sample(
    candidates_df: DataFrame, num_rows: int, cell_size: int
) -> _KDTree:
    levels = min(_MAX_TREE_DEPTH, max(0, math.ceil(math.log2(num_rows / cell_size))))
    fraction = min(1.0, _SAMPLE_PER_CELL * 2**levels / num_rows)
    sample_df = candidates_df.filter(
        f"shiftrightunsigned(xxhash64(season_id, team_id), 1) < {fraction * 2**63!r}D"
    )
    return _KDTree.balancing(
        np.unique(_points(sample_df.select(*PROFILE_COLUMNS).toArrow()), axis=0), levels
    )


def _replicate_to_cells(df: DataFrame, tree: _KDTree) -> DataFrame:
    """Replicate each row once for every ``cell`` within its ``radius``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, cells = tree.cells_within(
                _points(batch), batch["radius"].to_numpy()
            )
            yield batch.take(row_indices).append_column("cell", cells)

    return df.mapInArrow(assign_cells, StructType(list(df.schema)).add("cell", "long"))


def _search(queries_df: DataFrame, candidates_df: DataFrame, count: int) -> DataFrame:
    """Find each query's ``count`` nearest candidates within its cell, numbered by ``place``.

    Missing neighbours are padded with an infinite distance. To handle skew, a cell with many queries
    is salted into several buckets, and its candidates are replicated to each of them.
    """
    queries_df = materialize(queries_df.select(*_COLUMNS, "cell"))
    salt_counts_df = queries_df.groupBy("cell").agg(
        *exprs(f"ceil(count(*) / {_SEEKERS_PER_TASK}) AS shares")
    )
    salted_queries_df = attach(
        queries_df, salt_counts_df, ["cell"], "inner"
    ).selectExpr(
        *queries_df.columns,
        "true AS seeks",
        "pmod(xxhash64(season_id, team_id), shares) AS share",
    )
    replicated_candidates_df = attach(
        candidates_df, salt_counts_df, ["cell"], "inner"
    ).selectExpr(
        *queries_df.columns,
        "false AS seeks",
        "explode(sequence(0L, shares - 1)) AS share",
    )
    neighbour_schema = "place BIGINT, similar_season_id BIGINT, similar_team_id BIGINT, distance DOUBLE"
    groups = repartition_by_key(
        salted_queries_df.union(replicated_candidates_df), "cell", "share"
    ).groupBy("cell", "share")
    return groups.applyInArrow(
        lambda group: _find_nearest_neighbours(group, count),
        f"{queries_df.schema.toDDL()}, {neighbour_schema}",
    )


def _find_nearest_neighbours(group: pa.Table, count: int) -> pa.Table:
    """Run a brute-force search within one group.

    The last ``place`` holds the farthest of each query's ``count`` neighbours; the others are unordered.
    """
    is_query = group["seeks"].to_numpy()
    queries = group.filter(is_query)
    candidates = group.filter(~is_query).sort_by(
        [("team_id", "ascending"), ("season_id", "ascending")]
    )
    season_ids, team_ids = (
        np.pad(candidates[name].to_numpy(), (0, count)) for name in SEASON_TEAM_KEYS
    )
    candidate_points = np.pad(
        _points(candidates), ((0, count), (0, 0)), constant_values=np.inf
    )

    top_k_indices, top_k_sq_distances = [], []
    for batch in queries.to_batches(
        max(1, _DISTANCE_BATCH_SIZE // len(candidate_points))
    ):
        sq_distances = squared_distances(_points(batch), candidate_points)
        sq_distances[batch["team_id"].to_numpy()[:, None] == team_ids] = np.inf
        top_k_indices.append(sq_distances.argpartition(count - 1, axis=1)[:, :count])
        top_k_sq_distances.append(
            np.take_along_axis(sq_distances, top_k_indices[-1], axis=1)
        )
    neighbour_indices = np.concatenate(top_k_indices).ravel()
    query_indices, positions = np.divmod(np.arange(len(neighbour_indices)), count)
    return pa.table(
        {
            **{name: queries[name].take(query_indices) for name in (*_COLUMNS, "cell")},
            "place": positions + 1,
            "similar_season_id": season_ids[neighbour_indices],
            "similar_team_id": team_ids[neighbour_indices],
            "distance": np.sqrt(np.concatenate(top_k_sq_distances).ravel()),
        }
    )
