"""Helpers for processing many small groups with Arrow and NumPy after repartitioning by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.sources.partitions import repartition_by_key

Batches = Iterator[pa.RecordBatch]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by their integer keys.

    The caller must ensure that group size is bounded. Unlike ``applyInArrow``, this incurs the JVM-to-Python
    overhead once per batch rather than once per group.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_group(batches, keys):
            yield from func(batch)

    return (
        repartition_by_key(df, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row and each row whose keys differ from the previous row's."""
    is_start = np.zeros(len(batch), bool)
    is_start[:1] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def iter_groups(batch: pa.RecordBatch, keys: Sequence[str]) -> Batches:
    """Yield each group in a sorted batch."""
    for start, stop in pairwise(
        [*np.flatnonzero(group_start_mask(batch, keys)), len(batch)]
    ):
        yield batch[start:stop]


def last_group_continues(
    batch: pa.RecordBatch, next_batch: pa.RecordBatch, keys: Sequence[str]
) -> bool:
    """Return whether the last group of a sorted batch continues into the next batch."""
    return all(batch[key][-1] == next_batch[key][0] for key in keys)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(group_start_mask(batch, keys))[-1]
        if last_group_start or (
            buffer and not last_group_continues(buffer[-1], batch, keys)
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
