"""Product quantisation of vectors to one byte per subvector, with codebooks trained on the full dataset.

Each k-means iteration assigns every subvector to its nearest centroid and updates the centroids. Each subvector stores
the distances to its nearest and second-nearest centroids, and the iteration in which each was computed. All earlier
codebooks are kept, so a bound is relaxed only by the centroids' net displacement since that iteration, which is tighter
than the sum of their steps (Newling and Fleuret, 2016). Only subvectors with inconclusive bounds are rescanned.

Distances and sums use integer arithmetic, so the result does not depend on partitioning or row order.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs, comma_separated
from touchline.functions.numbers import exact_sum_sql
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.scratch import create_app_scratch, working_scratch

# Square roots introduce rounding error, so a bound is used only if it holds with this safety factor.
_BOUND_SAFETY_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantisation settings.

    Each component ``x`` is converted to ``floor(scale * x)``. Vectors are split into ``parts`` subvectors, each
    with a codebook of ``entries`` centroids.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if not (
            self.parts > 0
            and 0 < self.entries <= 256
            and self.rounds >= 0
            and self.scale > 0
        ):
            raise ValueError(
                "parts and scale must be positive, rounds not negative, and entries from 1 to 256"
            )


class Codebooks(NamedTuple):
    """Scaled centroids (``entries``), indexed by [subspace, centroid, component], for vectors of length ``dimension``."""

    entries: np.ndarray
    dimension: int
    scale: int


class DistanceBounds(NamedTuple):
    """Assignment state, indexed by [vector, subspace].

    Holds the assigned centroid, the squared distances to it and to the second-nearest centroid, and the
    iteration in which each distance was computed.
    """

    entry: np.ndarray
    upper: np.ndarray
    upper_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray


def compress_vectors(
    vectors: DataFrame, settings: QuantizerConfig = QuantizerConfig()
) -> tuple[DataFrame, Codebooks]:
    """Add each ``embedding``'s ``code`` (one byte per subvector) and squared ``error``, and return the codebooks too.

    Centroids are initialised from the vectors with the lowest ``vec_id``, with nulls last and ties broken by component
    values. Each iteration assigns every subvector to its nearest centroid (the lowest index on a tie) and moves each
    non-empty cluster's centroid to the floor of its mean. A final assignment pass produces the codes.

    Code and error are null for a vector that is null or empty, does not have the most common length, or has a component
    that is null, non-finite, or large enough for squared distances to overflow 64 bits. Such vectors are excluded from
    training. Vectors are zero-padded if their length is not divisible by ``parts``. Duplicate rows each count. With
    fewer vectors than ``entries`` there is one centroid per vector, and empty input returns an empty result and no
    centroids. Vectors are never shuffled.
    """
    spark = vectors.sparkSession
    rows = pack_rows(vectors)
    in_range_sql = f"forall(row.embedding, x -> abs({settings.scale}D * x) < sqrt({2**60} / size(row.embedding)))"
    by_length = rows.filter(f"size(row.embedding) > 0 AND {in_range_sql}").groupBy(
        F.size("row.embedding").alias("length")
    )
    dimension = next(
        (
            length
            for length, _ in by_length.count()
            .orderBy(F.desc("count"), "length")
            .take(1)
        ),
        1,
    )
    subspace_dim = -(-dimension // settings.parts)
    scaled_sql = f"transform(row.embedding, x -> floor({settings.scale}D * x))"
    components = F.expr(
        f"IF(is_coded, {scaled_sql} || array_repeat(0L, {subspace_dim * settings.parts - dimension}), NULL)"
    )

    rows = rows.selectExpr(
        "row",
        f"(size(row.embedding) = {dimension} AND {in_range_sql}) IS TRUE AS is_coded",
    )
    rows = rows.withColumn("components", components)
    sorted_vectors = (
        rows.filter("is_coded")
        .orderBy(F.asc_nulls_last("row.vec_id"), "components")
        .select("components")
    )
    centroids = (
        np.array(sorted_vectors.take(settings.entries), np.int64)
        .reshape(-1, settings.parts, subspace_dim)
        .swapaxes(0, 1)
    )
    history = centroids[None]

    with ExitStack() as stack:
        for remaining in reversed(range(settings.rounds if centroids.size else 0)):
            # Each iteration's table can be dropped once the next is written. The last must persist for the result.
            with stack.pop_all():
                scratch = (
                    stack.enter_context(working_scratch(spark))
                    if remaining
                    else create_app_scratch(spark)
                )
                assignments = scratch.store(
                    _assign_codes(rows, history).select("row", "is_coded", "bounds")
                )
            rows = assignments.withColumn("components", components)
            history = np.concatenate(
                [history, _update_centroids(rows, history[-1])[None]]
            )
    return unpack_rows(_assign_codes(rows, history), "code", "error"), Codebooks(
        history[-1], dimension, settings.scale
    )


def decompress_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct ``embedding`` from each ``code``. Null codes produce null embeddings."""
    broadcast_codebooks = encoded.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        centroids, dimension, scale = broadcast_codebooks.value
        num_subspaces, _, subspace_dim = centroids.shape
        centroid_ids = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, num_subspaces)
        reconstructed = centroids[np.arange(num_subspaces), centroid_ids].reshape(
            -1, num_subspaces * subspace_dim
        )[:, :dimension]
        return _restore_nulls(codes, _to_list_array(reconstructed / scale))

    return unpack_rows(pack_rows(encoded), embedding=decode("row.code"))


def update_assignments(
    subvectors: np.ndarray, history: np.ndarray, bounds: DistanceBounds
) -> None:
    """Update the assignments and distances in ``bounds`` in place for the latest codebooks in ``history``.

    ``subvectors`` is indexed by [vector, subspace, component]. All-zero bounds are always inconclusive, so they
    serve as the initial state for unassigned subvectors.
    """
    iteration = len(history) - 1
    centroids = history[-1]
    drift = np.linalg.norm(history - centroids, axis=3)
    second_max_drift, max_drift = np.moveaxis(
        np.sort(np.pad(drift, [(0, 0), (0, 0), (2, 0)]))[..., -2:, None], 2, 0
    )
    max_other_drift = np.where(drift == max_drift, second_max_drift, max_drift)

    subspaces = np.arange(subvectors.shape[1])
    lower_bound = (
        np.sqrt(bounds.lower) / _BOUND_SAFETY_FACTOR
        - max_other_drift[bounds.lower_round, subspaces, bounds.entry]
    )
    needs_update = (
        np.sqrt(bounds.upper) + drift[bounds.upper_round, subspaces, bounds.entry]
        >= lower_bound
    )

    assigned_centroids = centroids[
        np.nonzero(needs_update)[1], bounds.entry[needs_update]
    ]
    bounds.upper[needs_update], bounds.upper_round[needs_update] = (
        _squared_norms(subvectors[needs_update] - assigned_centroids),
        iteration,
    )
    needs_update &= np.sqrt(bounds.upper) >= lower_bound

    bounds.lower_round[needs_update] = iteration
    for subspace in np.flatnonzero(needs_update.any(axis=0)):
        rows = np.flatnonzero(needs_update[:, subspace])
        points = subvectors[rows, subspace]
        codebook = centroids[subspace]
        distances = (
            _squared_norms(points)[:, None]
            - 2 * points @ codebook.T
            + _squared_norms(codebook)
        )
        nearest = np.arange(len(rows)), distances.argmin(axis=1)
        bounds.entry[rows, subspace], bounds.upper[rows, subspace] = (
            nearest[1],
            distances[nearest],
        )
        distances[nearest] = np.iinfo(np.int64).max
        bounds.lower[rows, subspace] = distances.min(axis=1)


def _assign_codes(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """Add ``bounds``, ``code`` and ``error`` using the latest codebooks. These columns have a fixed size per row."""
    broadcast_history = rows.sparkSession.sparkContext.broadcast(history)
    bounds_type = f"STRUCT<{comma_separated(f'{name}: ARRAY<BIGINT>' for name in DistanceBounds._fields)}>"

    @F.arrow_udf(f"bounds {bounds_type}, code BINARY, error BIGINT")
    def assign(components: pa.Array, previous_bounds: pa.Array) -> pa.Array:
        centroids = broadcast_history.value[-1]
        num_subspaces, _, subspace_dim = centroids.shape
        subvectors = (
            components.flatten().to_numpy().reshape(-1, num_subspaces, subspace_dim)
        )
        bounds = DistanceBounds(
            *np.zeros(
                (len(DistanceBounds._fields), len(subvectors), num_subspaces), np.int64
            )
        )
        if previous_bounds.null_count < len(previous_bounds):
            bounds = DistanceBounds(
                *(
                    np.array(field.flatten()).reshape(-1, num_subspaces)
                    for field in previous_bounds.drop_null().flatten()
                )
            )
        update_assignments(subvectors, broadcast_history.value, bounds)
        code_buffers = [None, pa.py_buffer(bounds.entry.astype(np.uint8).tobytes())]
        columns = {
            "bounds": pa.StructArray.from_arrays(
                list(map(_to_list_array, bounds)), DistanceBounds._fields
            ),
            "code": pa.Array.from_buffers(
                pa.binary(num_subspaces), len(subvectors), code_buffers
            ).cast(pa.binary()),
            "error": _squared_norms(
                subvectors - centroids[np.arange(num_subspaces), bounds.entry]
            ).sum(axis=1),
        }
        return _restore_nulls(components, pa.record_batch(columns).to_struct_array())

    previous_bounds = (
        F.col("bounds") if "bounds" in rows.columns else F.lit(None).cast(bounds_type)
    )
    return rows.withColumn("found", assign("components", previous_bounds)).select(
        "row", "is_coded", "found.*"
    )


def _update_centroids(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Move each non-empty cluster's centroid to the floor of its mean, collecting one row per centroid component."""
    subspace_dim = centroids.shape[2]
    exploded = assignments.selectExpr(
        "bounds.entry AS entries", "posexplode(components) AS (place, value)"
    )
    by_component = exploded.groupBy(
        *exprs("place", f"entries[int(place DIV {subspace_dim})]")
    )
    sums = by_component.agg(*exprs(exact_sum_sql("value"), "count(*)"))
    updated = centroids.copy()
    for position, centroid_id, total, count in sums.collect():
        updated[position // subspace_dim, centroid_id, position % subspace_dim] = (
            int(total) // count
        )
    return updated


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _restore_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    """Align ``results`` (one per non-null input) with ``inputs``, inserting a null for each null input."""
    is_valid = inputs.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
