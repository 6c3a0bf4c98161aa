"""Utilities for text spans, represented as half-open intervals ``[start, stop)``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import comma_separated
from touchline.llm.text import RaggedArray
from touchline.operators.groups import Batches, map_groups, group_start_mask


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def compute_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return per-row offsets that shift each group in a sorted batch into its own disjoint position range."""
    return (np.cumsum(group_start_mask(batch, keys)) - 1) << 32


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans, grouped by ``keys``. Each group must belong to a single text."""
    schema = comma_separated(
        [*(f"{key} BIGINT" for key in keys), "start INT", "stop INT"]
    )
    return map_groups(
        spans.select(*keys, "start", "stop"), keys, partial(_merge_groups, keys), schema
    )


def _merge_groups(keys: Sequence[str], batch: pa.RecordBatch) -> Batches:
    offsets = compute_group_offsets(batch, keys)
    starts, stops = merge_ranges(
        offsets + batch["start"].to_numpy(), offsets + batch["stop"].to_numpy()
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    span_columns = {
        "start": (starts - offsets[row_indices]).astype(np.int32),
        "stop": (stops - offsets[row_indices]).astype(np.int32),
    }
    yield pa.record_batch(
        {key: batch[key].take(row_indices) for key in keys} | span_columns
    )


def collect_spans_by_text(spans: DataFrame) -> DataFrame:
    """Group by ``text_id`` and collect the other columns into a ``spans`` array sorted by ``start``."""
    fields = [
        "start",
        *(name for name in spans.columns if name not in ("text_id", "start")),
    ]
    return spans.groupBy("text_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("spans")
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten span lists, returning each span's parent row index and one array per span field."""
    flattened = spans.flatten()
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, {
        field.name: flattened.field(field.name).to_numpy() for field in flattened.type
    }


def remove_byte_ranges(
    texts: RaggedArray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove the given byte ranges from the texts. Ranges must be sorted and non-overlapping."""
    bounds = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(texts.values)]]
    )
    remaining_bytes = texts.values[
        np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    ]
    removed_before = np.concatenate([[0], np.cumsum(stops - starts)])[
        np.searchsorted(starts, texts.offsets)
    ]
    buffers = [
        None,
        pa.py_buffer(texts.offsets - removed_before),
        pa.py_buffer(remaining_bytes),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts.offsets) - 1, buffers
    ).cast(pa.binary())
