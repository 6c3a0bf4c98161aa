"""Shared classifier utilities: bounded training samples, byte statistics and scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.llm.text import text_bytes, slice_texts, translate


def sample_smallest_hashes(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``draw`` (a 64-bit hash), in ascending order.

    A plain top-k sends ``limit`` rows from every partition to a single task. Building a log2 histogram of
    the hashes first gives a threshold that prefilters the input to at most about ``2 * limit`` rows in total.
    """
    log2_bucket = F.expr(f"int(log2(double(draw) + {2**63}D + 1))")
    cumulative_count, max_bucket = 0, 0
    for max_bucket, count in sorted(df.groupBy(log2_bucket).count().collect()):
        if (cumulative_count := cumulative_count + count) >= limit:
            break
    return df.filter(log2_bucket <= max_bucket).orderBy("draw").limit(limit)


def sample_labels(labels: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` rows of ``doc_id`` and ``label`` by seeded hash, with a broadcast hint.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded.
    """
    valid_df = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    per_doc = valid_df.groupBy("doc_id").agg(
        *exprs("int(min(label)) AS label", "min(label) = max(label) AS agreed")
    )
    sampled = sample_smallest_hashes(
        per_doc.filter("agreed").withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")),
        limit,
    )
    return F.broadcast(sampled.select("doc_id", "label"))


def byte_class_fractions(texts: pa.Array, classes: Sequence[bytes]) -> list[np.ndarray]:
    """Return the fraction of each text in each byte class. A byte in several classes counts toward the first."""
    class_by_byte = {
        byte: index
        for index, members in reversed(list(enumerate(classes)))
        for byte in members
    }
    lookup_table = bytes(class_by_byte.get(byte, len(classes)) for byte in range(256))
    data = text_bytes(texts)
    class_ids = translate(data.values, lookup_table)
    positions = np.flatnonzero(class_ids < len(classes))
    flat_indices = (np.searchsorted(data.offsets, positions, "right") - 1) * len(
        classes
    ) + class_ids[positions]
    counts = np.bincount(flat_indices, minlength=len(texts) * len(classes)).reshape(
        len(texts), len(classes)
    )
    return list(counts.T / np.maximum(data.lengths(), 1))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), -1)


def apply_text_udf(
    func: Callable[[pa.Array], np.ndarray], text_col: str, return_type: str = "double"
) -> Column:
    """Apply a NumPy function to a text column as an Arrow UDF, one slice at a time, returning numbers or arrays."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [func(texts[text_slice]) for text_slice in slice_texts(texts)]
        )
        return to_list_array(values) if values.ndim == 2 else pa.array(values)

    return text_udf(text_col)
