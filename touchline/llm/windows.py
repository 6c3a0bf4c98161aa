"""Duplicate window detection within groups of candidates, identified by the ``family`` column."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.copies import join_texts
from touchline.llm.scratch import ScratchSpace
from touchline.llm.spans import flatten_spans, collect_spans_by_text
from touchline.llm.text import (
    RaggedArray,
    expand_ranges,
    hash_ngrams,
    lengths_to_offsets,
    mix64,
    split_batches,
)
from touchline.operators.groups import Batches, map_groups

# Approximate number of spans per partition when a candidate group is split for comparison.
SPANS_PER_PART = 2000

_HASHED_SCHEMA = "family BIGINT, parts BIGINT, doc_id BIGINT, text_id BIGINT, start INT, hashes ARRAY<BIGINT>"
_COMPARED_SCHEMA = f"{_HASHED_SCHEMA}, steps ARRAY<INT>, part BIGINT, stop INT, first_doc_id BIGINT, first_text_id BIGINT"
_REPEAT_COLUMNS = [
    "doc_id",
    "text_id",
    "first_doc_id",
    "first_text_id",
    "start",
    "stop",
]
_PARTITION_KEYS = ["family", "part"]


def find_repeated_windows(
    scratch: ScratchSpace,
    texts: DataFrame,
    start_spans: DataFrame,
    width: int,
    symbols: Callable[[pa.Array], RaggedArray],
) -> DataFrame:
    """Return the spans covered by windows that are duplicated within their candidate group.

    ``start_spans`` holds ranges of start positions for windows of ``width`` symbols, each with its group id
    (``family``) and group size (``members``). Every result references a first document and text containing its
    windows. If a window also occurs in a document with a lower id, at least one result references such a document.

    Large groups are partitioned twice. The first pass partitions by text and, for each distinct window in a
    partition, forwards only its occurrences in the earliest document. The second pass partitions those by content
    hash to colocate duplicates. Hashes are compared only within a group, so collisions stay negligible at any
    corpus size.
    """
    texts = texts.selectExpr("text_id", "coalesce(doc_id, 0) AS doc_id", "text")
    start_spans = start_spans.selectExpr(
        "text_id",
        "family",
        f"ceil(members / {SPANS_PER_PART}) AS parts",
        "start",
        "stop",
    )
    candidates = scratch.store(join_texts(collect_spans_by_text(start_spans), texts))
    hashed = candidates.mapInArrow(
        partial(_hash_windows, width, symbols), _HASHED_SCHEMA
    )
    compare = partial(
        _compare_partitions,
        width,
        to_arrow_schema(StructType.fromDDL(_COMPARED_SCHEMA)),
    )
    salted = hashed.withColumn("part", F.pmod(F.xxhash64("text_id", "start"), "parts"))
    first_pass = scratch.store(
        map_groups(salted, _PARTITION_KEYS, compare, _COMPARED_SCHEMA)
    )
    second_pass = map_groups(
        first_pass.where("stop IS NULL"), _PARTITION_KEYS, compare, _COMPARED_SCHEMA
    )
    return (
        first_pass.where("stop IS NOT NULL").union(second_pass).select(_REPEAT_COLUMNS)
    )


def _hash_windows(
    width: int, symbols: Callable[[pa.Array], RaggedArray], batches: Batches
) -> Batches:
    for batch in split_batches(batches):
        sequences = symbols(batch["text"])
        rows, spans = flatten_spans(batch["spans"])
        clipped_stops = np.clip(
            sequences.lengths()[rows] - width + 1, spans["start"], spans["stop"]
        )
        positions = expand_ranges(
            sequences.offsets[rows] + spans["start"],
            sequences.offsets[rows] + clipped_stops,
        )
        hashes = hash_ngrams(sequences.values, width).view(np.int64)[positions.values]
        yield pa.record_batch(
            {
                "family": spans["family"],
                "parts": spans["parts"],
                "doc_id": batch["doc_id"].take(rows),
                "text_id": batch["text_id"].take(rows),
                "start": spans["start"],
                "hashes": pa.ListArray.from_arrays(
                    positions.offsets.astype(np.int32), hashes
                ),
            }
        )


def _compare_partitions(
    width: int, schema: pa.Schema, batch: pa.RecordBatch
) -> Batches:
    """Yield duplicate spans within complete partitions, then the windows that need a cross-partition comparison.

    A row's windows begin at consecutive positions from ``start``, unless ``steps`` lists their offsets from it.
    """
    batch = batch.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_id", "start")]
    )
    counts = batch["hashes"].value_lengths().to_numpy()
    windows = expand_ranges(np.zeros_like(counts), counts)
    rows = windows.owners()
    hashes = batch["hashes"].flatten().to_numpy()
    steps = (
        batch["steps"].flatten().to_numpy()
        if "steps" in batch.column_names
        else windows.values.astype(np.int32)
    )

    group_hashes = mix64(batch["family"].to_numpy().view(np.uint64)).view(np.int64)
    content_ids = (
        pa.array(group_hashes[rows] ^ hashes).dictionary_encode().indices.to_numpy()
    )
    first_indices = np.full(content_ids.max(initial=-1) + 1, len(content_ids))
    np.minimum.at(first_indices, content_ids, np.arange(len(content_ids)))

    duplicates = np.flatnonzero(np.bincount(content_ids)[content_ids] > 1)
    first_rows = rows[first_indices[content_ids]]
    doc_ids = batch["doc_id"].to_numpy()
    # An occurrence with no match in an earlier document here may still have one in another partition.
    unresolved = np.flatnonzero(
        (batch["parts"].to_numpy() > 1)[rows] & (doc_ids[rows] == doc_ids[first_rows])
    )
    for columns in (
        _build_repeat_spans(
            batch, rows[duplicates], steps[duplicates], first_rows[duplicates], width
        ),
        _partition_by_hash(
            batch, rows[unresolved], steps[unresolved], hashes[unresolved]
        ),
    ):
        null_columns = {
            field.name: pa.nulls(len(columns["start"]), field.type) for field in schema
        }
        yield pa.record_batch(null_columns | columns, schema=schema)


def _build_repeat_spans(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    steps: np.ndarray,
    first_rows: np.ndarray,
    width: int,
) -> dict:
    """Merge each run of a row's overlapping windows into one span, provided they first occur in the same row."""
    boundaries = np.ones(len(rows) + 1, bool)
    boundaries[1:-1] = (
        (np.diff(rows) != 0) | (np.diff(first_rows) != 0) | (np.diff(steps) > width)
    )
    rows = rows[boundaries[:-1]]
    first_rows = first_rows[boundaries[:-1]]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "text_id": batch["text_id"].take(rows),
        "first_doc_id": batch["doc_id"].take(first_rows),
        "first_text_id": batch["text_id"].take(first_rows),
        "start": batch["start"].to_numpy()[rows] + steps[boundaries[:-1]],
        "stop": batch["start"].to_numpy()[rows] + steps[boundaries[1:]] + width,
    }


def _partition_by_hash(
    batch: pa.RecordBatch, rows: np.ndarray, steps: np.ndarray, hashes: np.ndarray
) -> dict:
    """Partition each row's windows by content hash, setting ``parts`` to 1 so they are not repartitioned again."""
    packed_keys = rows << 32 | (hashes >> 16) % batch["parts"].to_numpy()[rows]
    order = np.argsort(packed_keys, kind="stable")
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    offsets = lengths_to_offsets(counts).astype(np.int32)
    return {
        **{
            name: batch[name].take(packed_keys >> 32)
            for name in ("family", "doc_id", "text_id", "start")
        },
        "part": packed_keys & 0xFFFFFFFF,
        "parts": np.ones_like(packed_keys),
        "hashes": pa.ListArray.from_arrays(offsets, hashes[order]),
        "steps": pa.ListArray.from_arrays(offsets, steps[order]),
    }
