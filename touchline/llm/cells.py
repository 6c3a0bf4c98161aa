"""Voronoi partitioning of large vector spaces, so that a similarity search can safely prune most cells.

Each vector is assigned to the cell of its nearest pivot. If two linked vectors lie in different cells, the
hyperplane bisecting the two pivots separates them, so one of them is within half the maximum link distance of it.
Only such a vector *borders* on the other cell and needs to search it for links.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.text import lengths_to_offsets
from touchline.operators.groups import Batches, iter_groups, map_groups

CELL_ASSIGNMENT_SCHEMA = "space BIGINT, node BIGINT, copies BIGINT, vector ARRAY<DOUBLE>, cell SMALLINT, borders ARRAY<SMALLINT>"

# Approximate cap on the pivots sampled per space. Spaces that reach it get larger cells.
_MAX_PIVOTS = 2048

_ASSIGNMENT_BATCH_SIZE = 1024
_CHUNK_KEYS = ["space", "chunk"]

# Well above the floating-point error of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


def assign_cells(
    nodes: DataFrame, threshold: float, target_cell_size: int, seed: int
) -> DataFrame:
    """Assign each ``node`` its ``cell`` and the other cells it ``borders`` on at the given cosine threshold.

    Each input row carries the number of ``vectors`` in its ``space``. One in ``target_cell_size`` vectors is sampled
    as a pivot. Each space is hash-partitioned into chunks of that size, and its pivots are replicated to every
    chunk to avoid a broadcast.
    """
    num_chunks = f"ceil(vectors / {target_cell_size})"
    members = nodes.selectExpr(
        "space",
        f"pmod(xxhash64(node), {num_chunks}) AS chunk",
        "node",
        "copies",
        "vector",
    )
    pivots = nodes.filter(
        f"pmod(xxhash64(vector, {seed}), vectors) < least({num_chunks}, {_MAX_PIVOTS})"
    )
    replicated_pivots = pivots.selectExpr(
        "space", f"explode(sequence(0L, {num_chunks} - 1)) AS chunk", "node", "vector"
    )
    combined = members.unionByName(replicated_pivots, allowMissingColumns=True)
    return map_groups(
        combined,
        _CHUNK_KEYS,
        partial(_assign_chunk_cells, threshold),
        CELL_ASSIGNMENT_SCHEMA,
    )


def normalize_vectors(rows: pa.RecordBatch) -> np.ndarray:
    """L2-normalize the ``vector`` column, rescaling first to avoid overflow and underflow."""
    vectors = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class VoronoiCells:
    """A Voronoi partition defined by unit-length pivots."""

    def __init__(self, pivots: np.ndarray, threshold: float):
        self._pivots = pivots
        distances = np.sqrt(2 - 2 * pivots @ pivots.T + _ROUNDING_TOLERANCE)
        self._margins = np.sqrt(2 - 2 * threshold) / 2 * distances + _ROUNDING_TOLERANCE

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and a boolean [vector, cell] mask of the other cells it borders on."""
        cosines = vectors @ self._pivots.T
        cell_ids = cosines.argmax(axis=1)
        borders = (
            cosines.max(axis=1, keepdims=True) - cosines <= self._margins[cell_ids]
        )
        borders[np.arange(len(vectors)), cell_ids] = False
        return cell_ids, borders


def _assign_chunk_cells(threshold: float, batch: pa.RecordBatch) -> Batches:
    for chunk in iter_groups(batch, _CHUNK_KEYS):
        members = chunk.filter(chunk["copies"].is_valid()).drop_columns("chunk")
        pivots = chunk.filter(chunk["copies"].is_null()).sort_by("node")
        # If no pivot was sampled, the space is a single cell and any vector can serve as its pivot.
        cells = VoronoiCells(
            normalize_vectors(pivots if len(pivots) else members[:1]), threshold
        )
        for start in range(0, len(members), _ASSIGNMENT_BATCH_SIZE):
            rows = members[start : start + _ASSIGNMENT_BATCH_SIZE]
            cell_ids, borders = cells.of(normalize_vectors(rows))
            offsets = lengths_to_offsets(borders.sum(axis=1)).astype(np.int32)
            border_ids = np.nonzero(borders)[1].astype(np.int16)
            rows = rows.append_column("cell", pa.array(cell_ids, pa.int16()))
            yield rows.append_column(
                "borders", pa.ListArray.from_arrays(offsets, border_ids)
            )
