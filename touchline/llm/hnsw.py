"""Hierarchical navigable small world (HNSW) index for a single shard (Malkov and Yashunin, 2018).

Vectors are L2-normalized, so the dot product equals the cosine similarity. Inserts and searches are batched.
Each layer is an adjacency table with one row of neighbours per node, padded with -1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from touchline.llm.text import RaggedArray, expand_ranges

_BATCH_SIZE = 256

# A query with more candidates than this is in a dense region, which is traversed once for all of its queries.
_CANDIDATE_LIMIT = 128


class HNSWIndex:
    """Layered proximity graphs over randomly ordered vectors. Each layer's nodes are a prefix of the layer below."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HNSWIndex:
        """Index all vectors. Nodes have up to ``degree`` neighbours, or twice as many in the base layer."""
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        index, num_inserted = cls(vectors, layers), 1
        for layer in reversed(layers):
            while num_inserted < len(layer):
                stop = min(len(layer), 2 * num_inserted, num_inserted + _BATCH_SIZE)
                index._insert(np.arange(num_inserted, stop), degree, beam)
                num_inserted = stop
        return index

    def within(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> list[np.ndarray]:
        """Return each query's candidates from :meth:`neighbourhoods` that meet the cosine similarity threshold."""
        results = [np.zeros(0, np.int32)] * len(queries)
        for query_ids, candidates in self.neighbourhoods(queries, min_similarity, beam):
            for query_id, similarities in zip(
                query_ids, queries[query_ids] @ self.vectors[candidates].T, strict=True
            ):
                results[query_id] = candidates[similarities >= min_similarity]
        return results

    def neighbourhoods(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam: int,
        query_nodes: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of query indices, each with candidate nodes that include every match found for the group.

        Beam search finds entry points, and a flood fill expands them as far as ``min_similarity`` allows. In a dense
        region the angular radius is doubled, which also covers every other query within the original radius.
        If the queries are themselves indexed, ``query_nodes`` gives their node IDs as additional entry points.
        """
        queries, is_pending = queries.astype(np.float32), np.ones(len(queries), bool)
        while len(batch := np.flatnonzero(is_pending)[:_BATCH_SIZE]):
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nodes, _ = self._search(layer, queries[batch], nodes, 1)
            for query_id, nearest, similarities in zip(
                batch, *self._search(self.layers[0], queries[batch], nodes, beam)
            ):
                if not is_pending[query_id]:
                    continue
                query_ids = np.array([query_id])
                query = queries[query_id]
                entry_points = nearest[similarities >= min_similarity]
                candidates = self._flood(
                    query,
                    (
                        entry_points
                        if query_nodes is None
                        else np.append(entry_points, query_nodes[query_id])
                    ),
                    min_similarity,
                )
                if len(candidates) > _CANDIDATE_LIMIT and min_similarity > 0:
                    query_ids = np.union1d(
                        query_ids,
                        np.flatnonzero(
                            is_pending & (queries @ query >= min_similarity)
                        ),
                    )
                    candidates = self._flood(
                        query,
                        (
                            candidates
                            if query_nodes is None
                            else np.append(candidates, query_nodes[query_ids])
                        ),
                        2 * min_similarity**2 - 1,
                    )
                is_pending[query_ids] = False
                yield query_ids, candidates

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes >= 0, np.einsum("qnd,qd->qn", self.vectors[nodes], queries), -np.inf
        )

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, ...]:
        """Run a batched best-first search and return the ``beam`` nearest nodes found, with their similarities."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=-1,
        )
        similarities = self._cosines(queries, nodes)
        is_unexpanded = nodes >= 0
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active[:, None], nodes] = True
        while len(active):
            best = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            similarities[active], nodes[active], is_unexpanded[active] = (
                _top_k_by_cosine(
                    beam,
                    np.hstack(
                        [
                            similarities[active],
                            self._cosines(queries[active], neighbours),
                        ]
                    ),
                    np.hstack([nodes[active], neighbours]),
                    np.hstack([is_unexpanded[active], neighbours >= 0]),
                )
            )
            active = active[is_unexpanded[active].any(axis=1)]
        return nodes, similarities

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        vectors = self.vectors[new_nodes]
        # Nodes in the same batch are not reachable through the graph yet, so compare them by brute force.
        batch_neighbours = np.where(
            new_nodes == new_nodes[:, None], -1, new_nodes
        ).astype(np.int32)
        _, batch_neighbours = _top_k_by_cosine(
            degree,
            np.where(batch_neighbours >= 0, vectors @ vectors.T, -np.inf),
            batch_neighbours,
        )
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers):
            is_in_layer = new_nodes[0] < len(layer)
            nearest, _ = self._search(
                layer, vectors, nearest, beam if is_in_layer else 1
            )
            if is_in_layer:
                layer[new_nodes, :degree] = self._diverse(
                    vectors, np.hstack([nearest, batch_neighbours]), degree
                )
                self._link_back(layer, new_nodes)

    def _diverse(
        self, vectors: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping candidates closer to a selected neighbour than to the node."""
        similarities, candidates = _top_k_by_cosine(
            candidates.shape[1], self._cosines(vectors, candidates), candidates
        )
        candidate_vectors = self.vectors[candidates]
        pairwise_similarities = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        rows = np.arange(len(vectors))
        is_eligible = candidates >= 0
        selected = np.full((len(vectors), max_neighbours), -1, np.int32)
        for slot in range(max_neighbours):
            best = is_eligible.argmax(axis=1)
            selected[:, slot] = np.where(
                is_eligible[rows, best], candidates[rows, best], -1
            )
            is_eligible &= pairwise_similarities[rows, best] <= similarities
            is_eligible[rows, best] = False
        return selected

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, and prune neighbour lists that exceed the maximum degree."""
        max_degree = layer.shape[1]
        sources = np.repeat(new_nodes, max_degree)
        targets = layer[new_nodes].ravel()
        sources = sources[targets >= 0]
        targets = targets[targets >= 0]
        missing = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        missing = missing[np.argsort(targets[missing], kind="stable")]
        updated_nodes, group_starts, row = np.unique(
            targets[missing], return_index=True, return_inverse=True
        )
        slot = np.arange(len(missing)) - group_starts[row]
        candidates = np.pad(
            layer[updated_nodes],
            ((0, 0), (0, slot.max(initial=0) + 1)),
            constant_values=-1,
        )
        candidates[row, max_degree + slot] = sources[missing]
        candidates = -np.sort(-candidates, axis=1)
        layer[updated_nodes] = candidates[:, :max_degree]

        counts = (candidates >= 0).sum(axis=1)
        rows_to_prune = np.argsort(counts, kind="stable")[
            np.count_nonzero(counts <= max_degree) :
        ]
        for start in range(0, len(rows_to_prune), _BATCH_SIZE):
            rows = rows_to_prune[start : start + _BATCH_SIZE]
            nodes = updated_nodes[rows]
            max_count = counts[rows[-1]]
            layer[nodes] = self._diverse(
                self.vectors[nodes], candidates[rows, :max_count], max_degree
            )

    @cached_property
    def _both_ways(self) -> RaggedArray:
        """Undirected adjacency lists for the base layer, so that nodes without incoming edges stay reachable."""
        sources, slots = np.nonzero(self.layers[0] >= 0)
        targets = self.layers[0][sources, slots]
        sources, targets = np.concatenate([sources, targets]), np.concatenate(
            [targets, sources]
        )
        order = np.argsort(sources)
        return RaggedArray(
            targets[order],
            np.searchsorted(sources[order], np.arange(len(self.vectors) + 1)),
        )

    def _flood(
        self, query: np.ndarray, entry_points: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        adjacency, offsets = self._both_ways
        visited = np.zeros(len(self.vectors), bool)
        frontiers = [np.unique(entry_points)]
        visited[entry_points] = True
        while len(frontier := frontiers[-1]):
            neighbours = adjacency[
                expand_ranges(offsets[frontier], offsets[frontier + 1]).values
            ]
            neighbours = np.unique(neighbours[~visited[neighbours]])
            visited[neighbours] = True
            frontiers.append(
                neighbours[self.vectors[neighbours] @ query >= min_similarity]
            )
        return np.concatenate(frontiers)


def _top_k_by_cosine(
    k: int, similarities: np.ndarray, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return each row's top ``k`` similarities in descending order, and the matching entries of ``aligned_arrays``."""
    order = np.argsort(-similarities, axis=1)[:, :k]
    return [
        np.take_along_axis(values, order, axis=1)
        for values in (similarities, *aligned_arrays)
    ]
