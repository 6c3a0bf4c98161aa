"""Tests that shards are balanced, slots are contiguous and duplicate texts are colocated where possible."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    random_text,
    collect_checked_rows,
    count_rows_by,
)
from tests.support import get_final_plan, values
from touchline.llm.sharding import assign_shards, write_shards

DOCS = [(doc_id, random_text(1 + doc_id % 23, doc_id % 2300)) for doc_id in range(3000)]


def group_by_shard(sharded_rows):
    shards = defaultdict(list)
    for row in sharded_rows:
        assert row["size"] == len((row["text"] or "").encode()) + 16
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def max_shard_imbalance(shards):
    sizes = [sum(row["size"] for row in rows) for rows in shards.values()]
    return max(abs(size * len(sizes) / sum(sizes) - 1) for size in sizes)


def test_shards_are_balanced_and_colocate_duplicate_texts(spark):
    actual = collect_checked_rows(assign_shards(documents(spark, DOCS), 7))
    shards = group_by_shard(actual)
    assert sorted(shards) == list(range(7)) and max_shard_imbalance(shards) < 0.01
    assert len(count_rows_by(actual, "text", "shard")) == len(
        count_rows_by(actual, "text")
    )
    reordered = collect_checked_rows(
        assign_shards(documents(spark, DOCS[::-1]).repartition(5), 7)
    )
    assert count_rows_by(reordered, "doc_id", "shard", "slot") == count_rows_by(
        actual, "doc_id", "shard", "slot"
    )


def test_shards_and_slots_match_global_sort(spark):
    docs_df = documents(
        spark, [(doc_id, random_text(3 + doc_id % 23, doc_id)) for doc_id in range(900)]
    )
    sort_keys = (
        F.lpad(F.hex(F.xxhash64(F.lit(0).cast("long"), name)), 16, "0")
        for name in ("text", "doc_id")
    )
    actual = collect_checked_rows(
        assign_shards(docs_df, 6, tolerance=0).orderBy(*sort_keys)
    )
    cumulative_sizes = np.cumsum([0, *(row["size"] for row in actual)])
    boundaries = [
        abs(cumulative_sizes - cumulative_sizes[-1] * shard / 6).argmin()
        for shard in range(7)
    ]
    expected = [
        (shard, slot)
        for shard, count in enumerate(np.diff(boundaries))
        for slot in range(count)
    ]
    assert [(row["shard"], row["slot"]) for row in actual] == expected


def test_groups_that_fit_in_a_shard_are_not_split_regardless_of_task_bytes(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, f"{doc_id % 8 if doc_id < 480 else doc_id:04}")
            for doc_id in range(800)
        ],
    )
    large_task_rows, small_task_rows = (
        collect_checked_rows(assign_shards(docs_df, 8, task_bytes=size))
        for size in (1 << 20, 500)
    )
    assert (
        len(count_rows_by(large_task_rows, "text", "shard"))
        == len(count_rows_by(large_task_rows, "text"))
        and max_shard_imbalance(group_by_shard(large_task_rows)) == 0
    )
    assert count_rows_by(small_task_rows, "doc_id", "shard", "slot") == count_rows_by(
        large_task_rows, "doc_id", "shard", "slot"
    )


def test_oversized_duplicate_group_is_split_and_large_shards_are_sorted_in_chunks(
    spark,
):
    docs = DOCS + [(10_000 + i, random_text(12, seed=1)) for i in range(2000)]
    shards = group_by_shard(
        collect_checked_rows(assign_shards(documents(spark, docs), 8, task_bytes=5000))
    )
    assert (
        len(shards) == 8
        and sum(map(len, shards.values())) == 5000
        and max_shard_imbalance(shards) < 0.1
    )


def test_partitions_stay_within_task_bytes_despite_few_shuffle_partitions(spark):
    sharded_df = assign_shards(documents(spark, DOCS), 2, task_bytes=20_000)
    partition_sizes = values(
        sharded_df.groupBy(F.spark_partition_id()).agg(F.sum("size").alias("load")),
        "load",
    )
    assert len(partition_sizes) > 15 and max(partition_sizes) <= (20_000,)


def test_sharding_shuffles_once_and_round_trips_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(500).selectExpr("id AS doc_id", "string(id) AS text"), 3
    )
    assert get_final_plan(sharded_df).count("+- Exchange ") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == values(sharded_df)


def test_sharding_handles_edge_case_rows(spark):
    docs = [
        *make_edge_case_docs("some text", "more text"),
        (1, random_text(90_000, seed=2)),
    ]
    actual = collect_checked_rows(
        assign_shards(documents(spark, docs).withColumn("slot", F.lit("old")), 40)
    )
    assert set(group_by_shard(actual)) <= set(range(40))
    assert sorted(
        count_rows_by(actual, "doc_id", "text").elements(), key=str
    ) == sorted(docs, key=str)
    assert set(
        group_by_shard(collect_checked_rows(assign_shards(documents(spark, docs), 1)))
    ) == {0}
    assert collect_checked_rows(assign_shards(documents(spark, []), 40)) == []
