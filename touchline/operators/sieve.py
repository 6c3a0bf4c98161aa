"""Hash-based pre-filters for large tables, so that only a join's candidate rows are shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs, let
from touchline.operators.groups import Batches

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
WORDS = 1 << 19

# A task buffers about HELD_HASHES hashes, then flushes them as lists bucketed by their leading _BUCKET_BITS bits.
HELD_HASHES = 1 << 21
_BUCKET_BITS = 12

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 40, 48)
)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``keys_df`` and rows whose keys definitely are not.

    Key matching is null-safe. The keys of ``keys_df`` are broadcast as a Bloom filter of bounded size. The false
    positive rate grows with the number of keys, so an exact join must follow.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    ).alias("_hash")
    bloom_exprs = f"_hash & {WORDS - 1} AS _word", f"{_BLOOM_MASK_SQL} AS _bits"
    bloom_df = (
        keys_df.select(key_hash)
        .selectExpr(*bloom_exprs)
        .groupBy("_word")
        .agg(*exprs("bit_or(_bits) AS _known"))
    )
    probed_df = (
        df.select("*", key_hash)
        .selectExpr("*", *bloom_exprs)
        .join(F.broadcast(bloom_df), "_word", "left")
    )
    might_contain = F.expr("(_known & _bits) <=> _bits")
    return probed_df.filter(might_contain).select(*df.columns), probed_df.filter(
        ~might_contain
    ).select(*df.columns)


def find_duplicate_hashes(df: DataFrame, column: str, bits: int) -> DataFrame:
    """Return the duplicate values in a column of uniformly distributed, unsigned hashes of up to 43 ``bits``.

    A group-by count would buffer and shuffle one row per hash. Packed into lists, each hash takes four bytes.
    """
    tail_bits = max(bits - _BUCKET_BITS, 0)
    duplicates_sql = let(
        "filter(own, (tail, n) -> tail = get(own, n + 1))",
        own="sort_array(flatten(collect_list(tails)))",
    )
    buckets_df = (
        hash_lists(df.select(column), tail_bits)
        .groupBy("head")
        .agg(*exprs(f"{duplicates_sql} AS tails"))
    )
    duplicates_df = buckets_df.selectExpr(
        "head", "explode_outer(array_distinct(tails)) AS tail"
    ).filter("tail IS NOT NULL")
    return duplicates_df.selectExpr(f"shiftleft(head, {tail_bits}) | tail AS {column}")


def hash_lists(hashes: DataFrame, tail_bits: int) -> DataFrame:
    """Bucket hashes by their high bits (``head``) into lists of their low bits (``tails``).

    Each list contains at most two copies of a hash.
    """
    flush_threshold = HELD_HASHES

    def build_batch(buffer: list[np.ndarray]) -> pa.RecordBatch:
        sorted_hashes = np.sort(np.concatenate(buffer))
        sorted_hashes = np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[2:] == sorted_hashes[:-2])
        )
        heads, tails = np.divmod(sorted_hashes, 1 << tail_bits)
        offsets = np.flatnonzero(np.diff(heads, prepend=-1))
        tail_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(tails)), tails.astype(np.int32)
        )
        return pa.record_batch({"head": heads[offsets], "tails": tail_lists})

    def bucket_partition(batches: Batches) -> Batches:
        buffer, buffer_size = [], 0
        for batch in batches:
            buffer.append(batch.column(0).to_numpy())
            buffer_size += len(batch)
            if buffer_size >= flush_threshold:
                yield build_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer_size:
            yield build_batch(buffer)

    return hashes.mapInArrow(bucket_partition, "head BIGINT, tails ARRAY<INT>")
