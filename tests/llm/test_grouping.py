"""Tests for ranking, salted joins and connected components on skewed keys."""

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import apply_stress_conf
from tests.support import to_records, values
from touchline.functions.expressions import literal_table
from touchline.llm.components import connected_components
from touchline.llm.grouping import salted_join_by_count, rank_duplicate_keys
from touchline.llm.scratch import working_scratch
from touchline.sources.scratch import get_shared_folder


def test_ranks_are_consistent_when_hot_key_spans_partitions(spark):
    spark = spark.newSession()
    apply_stress_conf(spark)
    keys = [
        500 if position % 5 else position * 7 % 997 // 2 for position in range(3000)
    ]
    with working_scratch(spark) as scratch:
        df = literal_table(spark, enumerate(keys), "place BIGINT, key BIGINT")
        ranked_df = rank_duplicate_keys(
            scratch, df, ["key"], ["place"], firsts=["place"]
        )
        actual = to_records(ranked_df)
        rows_per_file = [
            spark.read.parquet(path).count() for path in ranked_df.inputFiles()
        ]
    counts = Counter(keys)
    assert sorted(row["place"] for row in actual) == [
        position for position, key in enumerate(keys) if counts[key] > 1
    ]
    assert all(row["first_place"] == keys.index(keys[row["place"]]) for row in actual)
    keys_by_rank = [
        key for _, key in sorted({(row["rank"], keys[row["place"]]) for row in actual})
    ]
    assert keys_by_rank == sorted(key for key in counts if counts[key] > 1)
    assert max(rows_per_file) < counts[500] / 2


def test_salted_join_spreads_hot_key_across_partitions(spark):
    spark = spark.newSession()
    apply_stress_conf(spark)
    df = spark.range(6000, numPartitions=8).selectExpr("IF(id % 10 = 0, id, 1) AS key")
    joined_df = salted_join_by_count(df, df.groupBy("key").count(), ["key"], "count")
    actual = values(joined_df.select("key", "count", F.spark_partition_id()))
    assert len(actual) == 6000 and all(
        count == (5400 if key == 1 else 1) for key, count, _ in actual
    )
    assert len({partition_id for key, _, partition_id in actual if key == 1}) > 1


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)]
    edges = [
        *chain,
        *((900, leaf) for leaf in range(200, 260)),
        (5000, 5000),
        (-3, -7),
        (-7, -3),
    ]
    with working_scratch(spark) as scratch:
        roots = values(
            connected_components(
                scratch, literal_table(spark, edges, "one BIGINT, other BIGINT")
            )
        )
    star_nodes = [*range(201, 260), 900]
    assert roots == [
        (-3, -7),
        *((node, 0) for node in range(1, 101)),
        *((node, 200) for node in star_nodes),
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    names_before = get_shared_folder(spark).names()
    with working_scratch(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert get_shared_folder(spark).names() != names_before
    assert get_shared_folder(spark).names() == names_before
