"""Partition a corpus into equal-sized shards using histogram sort (Kalé and Krishnan, 1993).

Documents are sorted by text hash and then id hash, which randomises their order and keeps duplicate texts
adjacent. Key-only passes count the exact bytes below each candidate split point, and the histogram is refined
wherever no candidate is close enough to its target. Full rows are then shuffled only once.
Large duplicate groups are assigned to shards up front so that they do not skew the shard boundaries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs, literal_table
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.scratch import working_scratch
from touchline.llm.text import text_bytes

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 16

# Sort keys are 32 hex digits. Keys of duplicate texts differ only in the lower 64 bits.
_KEYS_PER_TEXT = 1 << 64
_SPLIT_POINTS_PER_BIN = 64


class _HistogramBin(NamedTuple):
    """Min key, max key, byte size and row count for the rows between two adjacent split points."""

    low: int
    high: int
    size: int
    rows: int

    @property
    def first_text(self) -> int:
        return self.low // _KEYS_PER_TEXT

    @property
    def is_one_text(self) -> bool:
        return self.first_text == self.high // _KEYS_PER_TEXT

    def probes(self, count: int) -> set[int]:
        """Return evenly spaced split points. Duplicates are split only if the bin contains a single distinct text."""
        granularity = 1 if self.is_one_text else _KEYS_PER_TEXT
        low = self.low // granularity
        high = self.high // granularity
        return {
            (low + 1 + (high - low) * i // count) * granularity for i in range(count)
        }


class _ShardPlan:
    """The best shard assignment for a histogram. ``coarse`` lists the bins that need refining to meet the tolerances."""

    def __init__(
        self,
        bins: Sequence[_HistogramBin],
        num_shards: int,
        tolerance: float,
        group_tolerance: float,
    ):
        shard_size = sum(bin_.size for bin_ in bins) / num_shards
        group_sizes = Counter()
        for bin_ in bins:
            group_sizes[bin_.first_text] += bin_.size * bin_.is_one_text

        def is_unsplittable(bin_: _HistogramBin) -> bool:
            return bin_.is_one_text and (
                group_sizes[bin_.first_text] <= shard_size or bin_.low == bin_.high
            )

        shard_loads = np.zeros(num_shards)
        self._dealt = {}
        self.coarse = []
        for bin_ in sorted(bins, key=lambda bin_: -bin_.size):
            if bin_.size <= group_tolerance * shard_size:
                break
            if not bin_.is_one_text:
                self.coarse.append(bin_)
            elif is_unsplittable(bin_) and bin_.size == group_sizes[bin_.first_text]:
                self._dealt[bin_.first_text] = least_loaded = int(shard_loads.argmin())
                shard_loads[least_loaded] += bin_.size

        unassigned = [bin_ for bin_ in bins if bin_.first_text not in self._dealt]
        target_load = (
            (np.cumsum(np.sort(shard_loads)) + sum(bin_.size for bin_ in unassigned))
            / np.arange(1, num_shards + 1)
        ).min()
        self._splitters = []
        for index, edge, distance in _find_nearest_edges(
            unassigned,
            (
                np.cumsum(np.maximum(target_load - shard_loads, 0))[:-1]
                if unassigned
                else []
            ),
        ):
            self._splitters.append(
                unassigned[edge].low if edge < len(unassigned) else _KEYS_PER_TEXT**2
            )
            if distance > tolerance * shard_size and not is_unsplittable(
                unassigned[index]
            ):
                self.coarse.append(unassigned[index])

    def shard(self, bin_: _HistogramBin) -> int:
        """Return the shard for a bin from this histogram or any refinement of it."""
        return self._dealt.get(bin_.first_text, bisect_right(self._splitters, bin_.low))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    group_tolerance: float = 0.05,
    task_bytes: int = 256 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (bytes), ``shard`` and ``slot`` (position in the shard), the last two numbered consecutively from 0.

    Duplicate texts share a shard unless their total size exceeds one shard. Duplicate groups larger than
    ``group_tolerance`` times the shard size are assigned first. The remaining rows fill the shards, with each boundary
    within ``tolerance`` times the shard size of its target, or as close as possible without splitting a group. Each
    task sorts at most about ``task_bytes``, regardless of shard or group size; this does not affect shards or slots.

    Null or empty text counts as the record overhead only, and a null id is treated like any other id. Duplicate rows
    get consecutive slots in the same shard. Shards may be empty if there are few documents or some exceed the shard
    size. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = docs.sparkSession
    hash_exprs = (
        f"lpad(hex(xxhash64({seed}L, {column})), 16, '0')"
        for column in ("row.text", "row.doc_id")
    )
    keyed_rows = pack_rows(docs).selectExpr(
        "row",
        f"{' || '.join(hash_exprs)} AS key",
        f"coalesce(octet_length(row.text), 0) + {RECORD_OVERHEAD}L AS size",
    )
    with working_scratch(spark) as scratch:
        keys = scratch.store(keyed_rows.drop("row"))
        bins = _build_histogram(
            keys,
            _HistogramBin(0, _KEYS_PER_TEXT**2 - 1, 0, 0).probes(
                _SPLIT_POINTS_PER_BIN * num_shards
            ),
        )
        while (plan := _ShardPlan(bins, num_shards, tolerance, group_tolerance)).coarse:
            bins = _refine_histogram(
                keys, bins, plan.coarse, lambda bin_: _SPLIT_POINTS_PER_BIN
            )
        while oversized_bins := [
            bin_ for bin_ in bins if bin_.size > task_bytes and bin_.low < bin_.high
        ]:
            bins = _refine_histogram(
                keys, bins, oversized_bins, lambda bin_: 4 * bin_.size // task_bytes
            )

    partitions = _pieces(bins, plan, task_bytes)
    partition_lookup = literal_table(
        spark,
        [
            (index, *assignment)
            for index, assignment in enumerate(partitions.values(), 1)
        ],
        "piece INT, shard INT, first BIGINT",
    )
    assigned = keyed_rows.withColumn("piece", _bin_index(spark, partitions)).join(
        F.broadcast(partition_lookup), "piece"
    )
    assigned = assigned.repartitionById(max(len(partitions), 1), "piece")
    slot = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("piece").orderBy("key"))
        - 1
    )
    return unpack_rows(assigned, "size", "shard", slot=slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _bin_index(spark: SparkSession, split_points: Iterable[int]) -> Column:
    """Return the row's bin index: the number of split points less than or equal to its key."""
    broadcast_splits = spark.sparkContext.broadcast(
        np.array([f"{point:032X}" for point in sorted(split_points)], "S32")
    )

    @F.arrow_udf("int")
    def find_bin(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                broadcast_splits.value, text_bytes(keys).values.view("S32"), "right"
            ),
            pa.int32(),
        )

    # Make the result non-nullable so a join does not evaluate the UDF again for an inferred null filter.
    return F.coalesce(find_bin("key"), F.lit(0))


def _build_histogram(keys: DataFrame, split_points: set[int]) -> list[_HistogramBin]:
    """Return the non-empty bins in key order. There are at most ``len(split_points) + 1``."""
    binned = keys.withColumn("bin", _bin_index(keys.sparkSession, split_points))
    bin_stats = (
        binned.groupBy("bin")
        .agg(*exprs("min(key)", "max(key)", "sum(size)", "count(*)"))
        .collect()
    )
    return sorted(
        _HistogramBin(int(low, 16), int(high, 16), size, row_count)
        for _, low, high, size, row_count in bin_stats
    )


def _refine_histogram(
    keys: DataFrame,
    bins: Sequence[_HistogramBin],
    coarse_bins: Sequence[_HistogramBin],
    num_splits: Callable[[_HistogramBin], int],
) -> list[_HistogramBin]:
    return _build_histogram(
        keys,
        {bin_.low for bin_ in bins}.union(
            *(bin_.probes(num_splits(bin_)) for bin_ in coarse_bins)
        ),
    )


def _find_nearest_edges(
    bins: Sequence[_HistogramBin], targets: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return (containing bin index, nearest edge index, distance to that edge) for each target byte offset."""
    offsets = [0, *accumulate(bin_.size for bin_ in bins)]
    nearest_edges = []
    for target in targets:
        index = min(bisect_right(offsets, target), len(bins)) - 1
        edge = index + (offsets[index + 1] - target < target - offsets[index])
        nearest_edges.append((index, edge, abs(offsets[edge] - target)))
    return nearest_edges


def _pieces(
    bins: Sequence[_HistogramBin], plan: _ShardPlan, task_bytes: int
) -> dict[int, tuple[int, int]]:
    """Group consecutive bins into one partition per sort task, mapping its min key to its shard and first slot."""
    partitions = {}
    next_slots = Counter()
    last_shard = None
    partition_bytes = 0
    for bin_ in bins:
        shard = plan.shard(bin_)
        if shard != last_shard or partition_bytes + bin_.size > task_bytes:
            partitions[bin_.low], last_shard, partition_bytes = (
                (shard, next_slots[shard]),
                shard,
                0,
            )
        next_slots[shard] += bin_.rows
        partition_bytes += bin_.size
    return partitions
