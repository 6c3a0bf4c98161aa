"""Near-duplicate vector detection with one HNSW index per shard.

A shard is a Voronoi cell of nearby vectors, or one part of an oversized cell. Its index is built once and stored.
Every vector then queries every shard of its label, except where :mod:`touchline.llm.cells` guarantees that any link
would be found from its other endpoint. A shard with many queries or a dense cluster of near duplicates is queried in
batches (``turn``), each a separate task. Links are counted and merged within each task, so pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.llm.cells import CELL_ASSIGNMENT_SCHEMA, assign_cells, normalize_vectors
from touchline.llm.components import (
    connected_components,
    with_component_roots,
    assign_component_ids,
)
from touchline.llm.grouping import salted_join_by_count
from touchline.llm.hnsw import HNSWIndex
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.scratch import ScratchSpace, create_app_scratch, working_scratch
from touchline.operators.groups import Batches, iter_groups, map_groups

_GRAPH_SCHEMA = f"{CELL_ASSIGNMENT_SCHEMA}, part BIGINT, place BIGINT, crowd DOUBLE, neighbours ARRAY<ARRAY<INT>>"
_CELL_KEYS = ["space", "cell"]
_SHARD_KEYS = [*_CELL_KEYS, "part"]
_HOST_CELL_KEYS = ["space", "host_cell"]
_QUERY_BATCH_KEYS = [*_HOST_CELL_KEYS, "host_part", "turn"]

# The index uses single precision and search paths may pass through vectors just below the threshold,
# so the search threshold is this much lower than the verification threshold.
_SIMILARITY_MARGIN = 0.02

# Number of cosine similarities verified per matrix multiplication.
_VERIFY_BATCH_SIZE = 1 << 21

# Number of vectors sampled to estimate a shard's density. The estimate is only used for load balancing.
_DENSITY_SAMPLE_SIZE = 64


@dataclass(frozen=True)
class GraphSearch:
    """Settings for the near-duplicate threshold, index construction and recall tuning.

    Before a shard is queried, exact neighbours are computed by brute force for ``audit_size`` sampled queries and as
    many synthetic vectors at the threshold. The beam width doubles until the index reaches ``recall`` on them.
    A query batch is limited to about ``shard_vectors`` indexed vectors, as many queries, and ``turn_pairs``
    candidate pairs to verify.
    """

    threshold: float = 0.98
    shard_vectors: int = 50_000
    degree: int = 16
    build_beam: int = 40
    first_beam: int = 16
    recall: float = 0.99
    audit_size: int = 256
    seed: int = 0
    turn_pairs: int = 60_000_000

    def __post_init__(self):
        sizes = (
            self.shard_vectors,
            self.build_beam,
            self.first_beam,
            self.audit_size,
            self.turn_pairs,
        )
        if self.degree < 2 or min(sizes) < 1:
            raise ValueError("degree must be at least 2, and all sizes positive")
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie between 0 and 1")


def find_similar_vectors(
    embeddings: DataFrame, search: GraphSearch = GraphSearch()
) -> DataFrame:
    """Cluster the rows of each ``label`` into connected components of near-duplicate vectors.

    Two rows are linked if the cosine similarity of their ``embedding`` values meets the threshold.
    Every link is verified in double precision. Adds ``n_links`` (the number of directly linked rows),
    ``component_id`` (the component's minimum ``vec_id``) and ``kept`` (whether that is the row's own id).

    A row has no links if its label is null, or its vector is null, empty or zero, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows are linked with each other
    and get the same result. A row with a null id is kept only if no row in its component has an id.
    Empty input produces an empty result.
    """
    rows = pack_rows(embeddings).selectExpr(
        "row", "row.label AS label", "CAST(row.embedding AS ARRAY<DOUBLE>) AS vector"
    )
    valid_rows = rows.filter(
        """label IS NOT NULL AND exists(vector, value -> value <> 0)
        AND forall(vector, value -> abs(value) < double('inf'))"""
    )
    with working_scratch(embeddings.sparkSession) as scratch:
        nodes = valid_rows.groupBy("label", "vector").agg(
            *exprs("min(bigint(row.vec_id)) AS vec_id", "count(*) AS copies")
        )
        nodes = scratch.store(nodes.withColumn("node", F.monotonically_increasing_id()))
        matches = scratch.store(
            _query_shards(scratch, _index_shards(scratch, nodes, search), search)
        )
        roots = connected_components(
            scratch, matches.selectExpr("node AS one", "joined AS other")
        )
        linked = nodes.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        results = assign_component_ids(
            scratch,
            scratch.store(with_component_roots(linked, roots, "node")),
            "vec_id",
        )
        results = results.filter("copies > 1 OR links > 0").drop("node", "vec_id")
        results = create_app_scratch(embeddings.sparkSession).store(results)

    rows = salted_join_by_count(rows, results, ["label", "vector"], "copies", "left")
    rows = rows.withColumn("component_id", F.coalesce("component_id", "row.vec_id"))
    return unpack_rows(
        rows,
        n_links="coalesce(copies - 1, 0) + coalesce(links, 0)",
        component_id="component_id",
        kept="component_id <=> row.vec_id",
    )


def _index_shards(
    scratch: ScratchSpace, nodes: DataFrame, search: GraphSearch
) -> DataFrame:
    """Partition each space (the vectors sharing a label and dimension) into shards, then build and store their indexes."""
    fits_in_shard = f"vectors <= {search.shard_vectors}"
    nodes = nodes.withColumn("length", F.size("vector"))
    spaces = nodes.groupBy("label", "length").agg(
        *exprs("min(node) AS space", "count(*) AS vectors")
    )
    spaces, metrics = scratch.store_measured(
        spaces, f"count_if(NOT {fits_in_shard}) AS large"
    )
    nodes = salted_join_by_count(nodes, spaces, ["label", "length"], "vectors")
    sharded = nodes.filter(fits_in_shard).selectExpr(
        "space",
        "node",
        "copies",
        "vector",
        "0S AS cell",
        "array_repeat(0S, 0) AS borders",
        "0L AS part",
    )
    hash_expr = f"xxhash64({search.seed}, vector)"
    if metrics["large"]:
        # Every part of a cell must be queried, so target half a shard per cell to keep most cells in one part.
        target_cell_size = (search.shard_vectors + 1) // 2
        assigned = scratch.store(
            assign_cells(
                nodes.filter(f"NOT {fits_in_shard}"),
                search.threshold,
                target_cell_size,
                search.seed,
            )
        )
        with_counts = salted_join_by_count(
            assigned,
            scratch.store(assigned.groupBy(*_CELL_KEYS).count()),
            _CELL_KEYS,
            "count",
        )
        part_expr = f"pmod({hash_expr}, ceil(count / {search.shard_vectors})) AS part"
        sharded = sharded.unionByName(
            with_counts.selectExpr(*assigned.columns, part_expr)
        )
    with_sort_key = sharded.selectExpr("*", f"{hash_expr} AS draw")
    return scratch.store(
        map_groups(
            with_sort_key, _SHARD_KEYS, partial(_build_graphs, search), _GRAPH_SCHEMA
        )
    )


def _query_shards(
    scratch: ScratchSpace, graphs: DataFrame, search: GraphSearch
) -> DataFrame:
    """Return each linked node per query batch, with its number of ``links`` and its local component root (``joined``).

    Each vector queries its own shard, the later parts of its cell, and all parts of the cells it borders on.
    """
    queries = graphs.selectExpr("*", "explode(borders || array(cell)) AS host_cell")
    cell_stats = queries.groupBy(*_HOST_CELL_KEYS).agg(
        *exprs(
            "count(*) AS queries",
            "max(part + 1) FILTER (WHERE cell = host_cell) AS parts",
            "max(crowd) FILTER (WHERE cell = host_cell) AS crowd",
        )
    )
    num_batches = f"ceil(greatest(queries / {search.shard_vectors}, queries * crowd / {search.turn_pairs})) AS turns"
    hot_cells = scratch.store(
        cell_stats.selectExpr(*_HOST_CELL_KEYS, "queries", "parts", num_batches).filter(
            "parts * turns > 1"
        )
    )
    queries = salted_join_by_count(
        queries, hot_cells, _HOST_CELL_KEYS, "queries", "left"
    ).fillna({"parts": 1, "turns": 1})
    queries = queries.selectExpr(
        "*", "explode(sequence(IF(cell = host_cell, part, 0), parts - 1)) AS host_part"
    )
    is_own_shard = "cell = host_cell AND part = host_part"
    batched = queries.selectExpr(
        *_QUERY_BATCH_KEYS[:-1],
        "node",
        "copies",
        "vector",
        "cell",
        "place",
        f"IF({is_own_shard}, borders, NULL) AS borders",
        f"IF({is_own_shard}, neighbours, NULL) AS neighbours",
        "place % turns AS asks_in",
        f"explode(IF({is_own_shard}, sequence(0L, turns - 1), array(place % turns))) AS turn",
    )
    return map_groups(
        batched,
        _QUERY_BATCH_KEYS,
        partial(_process_query_batches, search),
        "node BIGINT, links BIGINT, joined BIGINT",
    )


def _build_graphs(search: GraphSearch, batch: pa.RecordBatch) -> Batches:
    """Build an HNSW index for each shard.

    Adds each vector's position in the index (``place``), its adjacency lists (``neighbours``) and the shard's
    estimated mean number of candidates per vector (``crowd``).
    """
    for shard in iter_groups(batch, _SHARD_KEYS):
        shard = shard.sort_by("draw").drop_columns("draw")
        graph = HNSWIndex.build(
            normalize_vectors(shard), search.degree, search.build_beam
        )
        density = (
            (
                graph.vectors[:_DENSITY_SAMPLE_SIZE] @ graph.vectors.T
                >= search.threshold - _SIMILARITY_MARGIN
            )
            .sum(axis=1)
            .mean()
        )
        neighbours = [
            [layer[i] for layer in graph.layers if i < len(layer)]
            for i in range(len(shard))
        ]
        shard = shard.append_column("place", pa.array(np.arange(len(shard))))
        shard = shard.append_column("crowd", pa.array(np.full(len(shard), density)))
        yield shard.append_column(
            "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
        )


def _decode_graph_layers(neighbours: pa.ListArray) -> list[np.ndarray]:
    layer_counts = neighbours.value_lengths().to_numpy()
    offsets = np.cumsum(layer_counts) - layer_counts
    adjacency_lists = neighbours.flatten()
    layer_rows = [
        offsets[layer_counts > level] + level for level in range(layer_counts[0])
    ]
    return [
        adjacency_lists.take(rows).flatten().to_numpy().reshape(len(rows), -1)
        for rows in layer_rows
    ]


def _process_query_batches(search: GraphSearch, batch: pa.RecordBatch) -> Batches:
    for group in iter_groups(batch, _QUERY_BATCH_KEYS):
        group = group.sort_by([("place", "ascending"), ("node", "ascending")])
        indexed = group.filter(group["neighbours"].is_valid())
        all_rows = pa.concat_batches(
            [indexed, group.filter(group["neighbours"].is_null())]
        )
        query_indices = np.flatnonzero(
            all_rows["asks_in"].to_numpy() == all_rows["turn"].to_numpy()
        )
        if not (len(indexed) and len(query_indices)):
            continue
        vectors = normalize_vectors(all_rows)
        copies = all_rows["copies"].to_numpy()
        nodes = all_rows["node"].to_numpy()
        graph = HNSWIndex(
            vectors[: len(indexed)], _decode_graph_layers(indexed["neighbours"])
        )
        beam = tune_beam_width(graph, vectors[query_indices], search)

        link_counts = np.zeros(len(all_rows), np.int64)
        parents = np.arange(len(all_rows))
        for queries, own_nodes, is_eligible in _group_queries_by_origin(
            indexed, query_indices, all_rows["cell"].to_numpy()
        ):
            for subset, candidates in graph.neighbourhoods(
                vectors[queries], search.threshold - _SIMILARITY_MARGIN, beam, own_nodes
            ):
                for src, dst, is_linked in _verify_candidates(
                    vectors,
                    queries[subset],
                    candidates[is_eligible[candidates]],
                    search,
                ):
                    link_counts[src] += np.einsum("ij,j->i", is_linked, copies[dst])
                    link_counts[dst] += np.einsum("ij,i->j", is_linked, copies[src])
                    _union_linked_pairs(parents, src, dst, is_linked)
        linked = np.flatnonzero(link_counts)
        yield pa.record_batch(
            {
                "node": nodes[linked],
                "links": link_counts[linked],
                "joined": nodes[_find_roots(parents, linked)],
            }
        )


def _group_queries_by_origin(
    indexed: pa.RecordBatch, query_indices: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray]]:
    """Yield the queries grouped by origin, with their own index nodes (if any) and a mask of the nodes they may match.

    If two vectors each border on the other's cell, their link is counted only in the higher-numbered cell.
    """
    local_queries, external_queries = np.split(
        query_indices, [np.searchsorted(query_indices, len(indexed))]
    )
    yield local_queries, local_queries, np.ones(len(indexed), bool)
    borders = indexed["borders"].flatten().to_numpy()
    ends = np.cumsum(indexed["borders"].value_lengths().to_numpy())
    for cell in np.unique(cells[external_queries]):
        is_eligible = np.ones(len(indexed), bool)
        if cell > cells[0]:
            is_eligible[
                np.searchsorted(ends, np.flatnonzero(borders == cell), "right")
            ] = False
        yield external_queries[cells[external_queries] == cell], None, is_eligible


def _verify_candidates(
    vectors: np.ndarray,
    query_indices: np.ndarray,
    candidates: np.ndarray,
    search: GraphSearch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of queries, each with its lower-indexed candidates and a mask of the pairs that meet the threshold."""
    for block in np.array_split(
        query_indices, len(query_indices) * len(candidates) // _VERIFY_BATCH_SIZE + 1
    ):
        preceding = candidates[candidates < block.max(initial=0)]
        is_linked = (vectors[block] @ vectors[preceding].T >= search.threshold) & (
            preceding < block[:, None]
        )
        if is_linked.any():
            yield block, preceding, is_linked


def _union_linked_pairs(
    parents: np.ndarray, src: np.ndarray, dst: np.ndarray, is_linked: np.ndarray
) -> None:
    """Merge the union-find sets of all linked pairs in place.

    Each iteration picks one unmerged link per node and attaches the larger root to the smaller.
    """
    while True:
        parents[src], parents[dst] = src_roots, dst_roots = _find_roots(
            parents, src
        ), _find_roots(parents, dst)
        is_unmerged = is_linked & (src_roots[:, None] != dst_roots)
        rows = np.flatnonzero(is_unmerged.any(axis=1))
        columns = np.flatnonzero(is_unmerged.any(axis=0))
        if not len(rows):
            return
        by_row = src_roots[rows], dst_roots[is_unmerged[rows].argmax(axis=1)]
        by_column = (
            src_roots[is_unmerged[:, columns].argmax(axis=0)],
            dst_roots[columns],
        )
        pairs = np.sort(np.hstack([by_row, by_column]), axis=0)
        np.minimum.at(parents, pairs[1], pairs[0])


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        nodes = parents[nodes]
    return nodes


def tune_beam_width(graph: HNSWIndex, queries: np.ndarray, search: GraphSearch) -> int:
    """Double the beam width until it reaches the target recall against brute force or covers the whole index."""
    rng = np.random.default_rng(search.seed)
    centres = rng.choice(graph.vectors, search.audit_size)
    orthogonal = rng.standard_normal(centres.shape)
    orthogonal -= centres * (orthogonal * centres).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    cosine = search.threshold + (1 - search.threshold) / 1000
    boundary_probes = cosine * centres + np.sqrt(1 - cosine**2) * orthogonal
    probes = np.vstack(
        [boundary_probes, rng.choice(queries, search.audit_size)]
    ).astype(np.float32)
    ground_truth = [
        np.flatnonzero(graph.vectors @ probe >= search.threshold) for probe in probes
    ]

    beam = search.first_beam
    while beam < len(graph.vectors):
        results = graph.within(probes, search.threshold - _SIMILARITY_MARGIN, beam)
        recalls = [
            np.isin(exact, approx).mean()
            for exact, approx in zip(ground_truth, results, strict=True)
            if len(exact)
        ]
        if sum(recalls) >= search.recall * len(recalls):
            break
        beam *= 2
    return beam
