"""Grouping and join helpers for heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.expressions import exprs, comma_separated
from touchline.llm.scratch import ScratchSpace
from touchline.operators.groups import Batches, last_group_continues, group_start_mask
from touchline.operators.skew import salted_join

# A key is salted if it has more than N rows and is among the N most frequent keys, where N is this value.
# Any other key is either small or accounts for less than 0.1% of the rows.
_HOT_KEY_ROWS = 1000

# A rank holds the sorted partition's ID in its high bits and the row index in this many low bits.
_ROW_BITS = 40


def salted_join_by_count(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table, salting hot keys based on the per-key row counts in ``count_col``."""
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        lookup_df.filter(F.col(count_col) > _HOT_KEY_ROWS)
        .orderBy(F.desc(count_col))
        .select(key_hash)
        .take(_HOT_KEY_ROWS)
    )
    hashed_dfs = (side.withColumn("_hash", key_hash) for side in (df, lookup_df))
    return salted_join(
        *hashed_dfs, ["_hash", *keys], [value for (value,) in hot_keys], how
    ).drop("_hash")


def rank_duplicate_keys(
    scratch: ScratchSpace,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    firsts: Sequence[str] = (),
) -> DataFrame:
    """Sort rows by their integer keys and return the rows with duplicate keys.

    The key columns are replaced by a ``rank`` that is equal for equal keys and follows the key order. For each
    column in ``firsts``, ``first_<column>`` holds its value in the group's first row by ``order_by``.

    Rows are range-partitioned on both the keys and ``order_by``, so a large group spans several partitions.
    Only the first and last row of each partition are shuffled again, to merge groups split across partitions.
    """
    group_cols = ["rank", *(f"first_{name}" for name in firsts)]
    schema = StructType(list(df.schema.toNullable()))
    for name in group_cols:
        schema.add(name, "long")
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    ranked_df = scratch.store(
        sorted_df.mapInArrow(
            partial(_rank_partition, keys, firsts), schema.add("alone", "boolean")
        )
    )

    over_keys = f"OVER (PARTITION BY {comma_separated(keys)})"
    boundary_df = ranked_df.filter(F.col(keys[0]).isNotNull()).selectExpr(
        "rank",
        f"min(struct({comma_separated(group_cols)})) {over_keys} AS lead",
        f"alone AND count(*) {over_keys} = 1 AS is_unique",
    )
    corrections_df = df.sparkSession.createDataFrame(
        boundary_df.distinct().toArrow(), boundary_df.schema
    )
    merged_df = ranked_df.join(F.broadcast(corrections_df), "rank", "left").filter(
        "is_unique IS NOT TRUE"
    )
    non_key_cols = [name for name in df.columns if name not in keys]
    return merged_df.select(
        *non_key_cols,
        *exprs(*(f"coalesce(lead.{name}, {name}) AS {name}" for name in group_cols)),
    )


def _rank_partition(
    keys: Sequence[str], firsts: Sequence[str], batches: Batches
) -> Batches:
    """Rank one sorted partition. Its first and last rows are always emitted, and all other rows get null keys."""
    next_rank = TaskContext.get().partitionId() << _ROW_BITS
    carryover: dict[str, int] = {}
    group_continues = False
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        is_group_start = group_start_mask(batch, keys)
        is_group_start[0] = not group_continues
        group_continues = next_batch is not None and last_group_continues(
            batch, next_batch, keys
        )
        is_singleton = is_group_start & np.append(
            is_group_start[1:], not group_continues
        )
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = not carryover
        is_boundary[-1] |= next_batch is None

        row_indices = np.arange(len(batch))
        group_starts = np.maximum.accumulate(np.where(is_group_start, row_indices, -1))
        row_values = {"rank": next_rank + row_indices} | {
            f"first_{name}": batch[name].to_numpy() for name in firsts
        }
        group_values = {
            name: np.where(
                group_starts < 0, carryover.get(name, 0), values[group_starts]
            )
            for name, values in row_values.items()
        }
        carryover = {name: values[-1] for name, values in group_values.items()}
        next_rank += len(batch)

        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        columns |= {
            key: pa.array(batch[key].to_numpy(), mask=~is_boundary) for key in keys
        }
        yield pa.record_batch(columns | group_values | {"alone": is_singleton}).filter(
            ~is_singleton | is_boundary
        )
