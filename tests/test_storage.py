import re
from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import get_final_plan, corrupt_other_buckets, values
from touchline.functions.expressions import literal_table
from touchline.sources import keyed_table, scratch
from touchline.sources.files import Folder
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.ranges import KeyRanges
from touchline.sources.warehouse import Warehouse, cluster_by_range

SCHEMA = "key BIGINT, text STRING"


@pytest.fixture
def rows(spark):
    return lambda *pairs: literal_table(spark, pairs, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        Folder(spark, tmp_path), ["key"], StructType.fromDDL(SCHEMA), compact_after=2
    )


def test_lookup_reads_only_buckets_of_requested_keys(spark, tmp_path, rows):
    folder = Folder(spark, tmp_path / "table")
    table = KeyedTable(
        folder, ["key"], StructType.fromDDL(SCHEMA), compact_after=2, bucketed=True
    )
    table.replace(rows((None, "old"), *((key, "old") for key in range(40))))
    table.replace(rows((7, "new")), keys=rows((8, None)))
    table.replace(rows())
    assert values(table.lookup(rows((7, None), (8, None), (None, None)))) == [
        (None, "old"),
        (7, "new"),
    ]
    assert values(table.lookup(rows((8, None)), before=1)) == [(8, "old")]
    assert values(table.lookup(rows())) == []

    table.replace(rows())
    corrupt_other_buckets(spark, str(tmp_path), 7)
    result_df = KeyedTable(folder, ["key"]).lookup(spark.sql("SELECT int(7) AS key"))
    assert values(result_df) == [(7, "new")]
    assert re.search(r"PartitionFilters: \[[^\]]*_bucket", get_final_plan(result_df))


def test_bucket_count_grows_with_table_size(spark, tmp_path, rows, monkeypatch):
    table = KeyedTable(
        Folder(spark, tmp_path), ["key"], StructType.fromDDL(SCHEMA), bucketed=True
    )
    table.replace(rows(*((key, "old") for key in range(300))))
    monkeypatch.setattr(
        "touchline.sources.keyed_table.BUCKET_BYTES",
        Folder(spark, tmp_path).size() // 20,
    )
    for attempt in ("first attempt", "new"):
        table.replace(rows((7, attempt)), version=1)
    assert len(list(tmp_path.glob("0000000000-whole/_bucket=*"))) == 32
    keys_df = rows(*((key, None) for key in range(5, 9)))
    assert values(table.lookup(keys_df)) == [
        (5, "old"),
        (6, "old"),
        (7, "new"),
        (8, "old"),
    ]
    assert (
        values(table.lookup(keys_df, before=1), "text") == [("old",)] * 4
        and table.read().count() == 300
    )


def test_lookup_works_on_unbucketed_table(table, rows):
    table.replace(rows((1, "a"), (2, "b")))
    assert values(table.lookup(rows((2, None)))) == [(2, "b")]


def test_replace_affects_only_given_keys(table, rows):
    assert values(table.read()) == []
    table.replace(
        rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e"))
    )
    table.replace(rows((1, "f"), (4, "g")), keys=rows((1, None), (2, None)))
    assert values(table.read()) == [
        (None, "e"),
        (None, "e"),
        (1, "f"),
        (3, "d"),
        (4, "g"),
    ]
    table.replace(rows((None, "h"), (2, "i")))
    assert values(table.read()) == [(None, "h"), (1, "f"), (2, "i"), (3, "d"), (4, "g")]


def test_large_table_read_joins_only_rows_with_changed_keys(table, rows, monkeypatch):
    join_row_counts = []
    original_attach = keyed_table.attach

    def attach_spy(df, *args):
        join_row_counts.append(df.count())
        return original_attach(df, *args)

    table.replace(rows((None, "old"), *((key, "old") for key in range(200))))
    table.replace(
        rows((1, "a"), (2, "a"), (None, "a")), keys=rows((3, None), (4, None))
    )
    table.replace(rows((2, "b"), (2, "b"), (3, "back")), keys=rows((0, None)))
    expected = values(table.read())
    monkeypatch.setattr(keyed_table, "SIFTED_BYTES", 0)
    monkeypatch.setattr(keyed_table, "attach", attach_spy)
    assert values(table.read()) == expected and join_row_counts == [9]
    assert values(table.lookup(rows((None, None), (4, None), (5, None)))) == [
        (None, "a"),
        (5, "old"),
    ]


def test_retried_version_overwrites_previous_attempt(table, rows):
    table.replace(rows((1, "a")), version=0)
    table.replace(rows((2, "first attempt")), version=1)
    table.replace(rows((3, "second attempt")), version=1)
    assert values(table.read()) == [(1, "a"), (3, "second attempt")]
    assert values(table.read(before=1)) == [(1, "a")]


def test_interrupted_write_preserves_previous_version(table, rows, tmp_path):
    table.replace(rows((1, "a")))
    # Simulate a write interrupted after its first file; the content is deliberately corrupt.
    (tmp_path / "0000000001-changes").mkdir()
    (tmp_path / "0000000001-changes" / "part-0.parquet").write_text("half a file")
    assert values(table.read()) == [(1, "a")]
    table.replace(rows((1, "b")))
    assert values(table.read()) == [(1, "b")]


def test_compaction_preserves_rows_and_skips_old_deltas(table, rows):
    for version in range(5):
        table.replace(
            rows((version, "new"), (9, str(version))), keys=rows((version - 2, None))
        )
    assert values(table.read()) == [(3, "new"), (4, "new"), (9, "4")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert values(table.written_since(1).filter("key = 9")) == [
        (9, "2"),
        (9, "3"),
        (9, "4"),
    ]


@pytest.mark.parametrize("bucketed", [False, True])
def test_small_deltas_are_compacted_without_rewriting_large_table(
    spark, tmp_path, rows, bucketed
):
    table = KeyedTable(
        Folder(spark, tmp_path),
        ["key"],
        StructType.fromDDL(SCHEMA),
        compact_after=2,
        bucketed=bucketed,
    )
    table.replace(
        spark.range(20_000).selectExpr(
            "id AS key", "IF(id < 10, 'old', md5(string(id))) AS text"
        )
    )
    base_files = set(table.read().inputFiles())
    table.replace(rows((1, "a"), (None, "a")), keys=rows((2, None), (3, None)))
    table.replace(rows((2, "back")), keys=rows((1, None), (2, None)))
    # Simulate a delta compaction interrupted before it wrote any files.
    (tmp_path / "0000000002-from0000000001").mkdir()
    for attempt in ("first attempt", "c"):
        table.replace(rows((4, attempt)), version=3)
    table.replace(rows((5, "d")))

    keys_df = rows((None, None), *((key, None) for key in range(6)))
    assert values(table.lookup(keys_df)) == [
        (None, "a"),
        (0, "old"),
        (2, "back"),
        (4, "c"),
        (5, "d"),
    ]
    assert values(table.lookup(keys_df, before=2)) == [
        (None, "a"),
        (0, "old"),
        (1, "a"),
        (4, "old"),
        (5, "old"),
    ]
    assert values(table.written_since(1)) == [(2, "back"), (4, "c"), (5, "d")]
    delta_files = set(table.read().inputFiles()) ^ base_files
    assert {re.search(r"\d{10}-\w+", file)[0] for file in delta_files} == {
        "0000000003-from0000000001",
        "0000000004-changes",
    }
    assert table.read().count() == 19_999


def test_hex_keys_are_compressed_in_plain_and_keyed_tables(spark, warehouse_dir):
    keys_df = spark.range(20_000).selectExpr("md5(string(id)) AS key")
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace("built", keys_df)
    warehouse.keyed("released", ["key"], keys_df.schema).replace(keys_df)
    assert (
        max((warehouse.root / name).size() for name in ("built", "released"))
        < 20_000 * 22
    )


def test_failed_write_preserves_existing_table(spark, warehouse_dir, rows):
    Warehouse(spark, warehouse_dir).replace("t", rows((1, "old")))
    with pytest.raises(Exception, match="made to fail"):
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('made to fail')) AS text"
        )
        Warehouse(spark, warehouse_dir).replace("t", failing_df)
    assert values(Warehouse(spark, warehouse_dir).read("t")) == [(1, "old")]


def test_interrupted_swap_is_completed_on_next_read(spark, warehouse_dir, rows):
    rows((1, "old")).write.parquet(f"{warehouse_dir}/_spare/t.aside")
    rows((2, "new")).write.parquet(f"{warehouse_dir}/_spare/t")
    assert values(Warehouse(spark, warehouse_dir).read("t")) == [(2, "new")]
    assert values(Warehouse(spark, warehouse_dir).replace("t", rows((3, "newer")))) == [
        (3, "newer")
    ]


def test_replace_partitions_preserves_other_partitions(spark, warehouse_dir):
    def write(*pairs):
        df = literal_table(
            spark,
            [(date(2026, 1, day), text) for day, text in pairs],
            "day DATE, text STRING",
        )
        stored_df = Warehouse(spark, warehouse_dir).replace_partitions("t", df, "day")
        return [(day.day, text) for day, text in values(stored_df)]

    assert write() == []
    write((1, "a"), (2, "b"), (2, "c"))
    assert write((2, "d")) == write() == [(1, "a"), (2, "d")]


def test_clustered_files_have_sorted_non_overlapping_key_ranges(
    spark, warehouse_dir, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    unsorted_df = spark.range(400).selectExpr("id * 7919 % 400 AS key")
    Warehouse(spark, warehouse_dir).replace("t", cluster_by_range(unsorted_df, ["key"]))
    file_keys = [
        pq.read_table(file)["key"].to_pylist()
        for file in sorted(Path(warehouse_dir, "t").glob("*.parquet"))
    ]
    assert len(file_keys) > 1 and all(
        a < b for a, b in pairwise(key for keys in file_keys for key in keys)
    )


def test_clustering_distributes_hot_key_across_files(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    hot_key_df = spark.range(0, 800, numPartitions=8).selectExpr("least(id, 0) AS key")
    sizes_df = (
        cluster_by_range(hot_key_df, ["key"])
        .selectExpr("spark_partition_id() AS file")
        .groupBy("file")
        .count()
    )
    assert max(values(sizes_df, "count")) <= (300,)


def test_publish_table_refuses_to_drop_managed_table(spark, warehouse_dir, rows):
    rows((1, "someone else's")).write.saveAsTable("taken")
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace("taken", rows((2, "ours")))
    with pytest.raises(ValueError, match="data of its own"):
        warehouse.publish_table("taken")
    assert values(spark.table("taken")) == [(1, "someone else's")]


def test_views_are_isolated_between_warehouses_in_one_session(spark, rows):
    first, second = Warehouse(spark), Warehouse(spark)
    first.publish_view("shared_name", rows((1, "first")))
    second.publish_view("shared_name", rows((2, "second")))
    assert values(first.read("shared_name")) == [(1, "first")]
    assert values(spark.table("shared_name")) == [(2, "second")]


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [scratch.get_shared_folder(session).path]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn", {})[0])


@pytest.mark.parametrize("renames", range(6))
def test_replace_partitions_is_atomic_when_interrupted_at_any_rename(
    spark, warehouse_dir, rows, monkeypatch, renames
):
    old = [(1, "old"), (2, "old"), (3, "old")]
    new = [(2, "new"), (3, "new"), (4, "new")]
    Warehouse(spark, warehouse_dir).replace_partitions("t", rows(*old), "key")
    original_move_to = Folder.move_to
    allowed_renames = iter(range(renames))

    def move_or_fail(folder, target):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_fail)
        Warehouse(spark, warehouse_dir).replace_partitions("t", rows(*new), "key")
    assert values(Warehouse(spark, warehouse_dir).read("t"), "key", "text") == (
        old[:1] + new if renames else old
    )


def test_key_ranges_balance_partitions_and_evaluate_input_once(spark, monkeypatch):
    monkeypatch.setattr("touchline.sources.ranges.MOST_ROWS", 500)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    # A third of the rows share one hot key, and some keys are null.
    df = spark.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id % 50, 1)) AS key", "string(id % 3) AS text"
    )
    clustered_df = KeyRanges(df.drop("id")).cluster(
        df.mapInArrow(count_rows, df.schema), spread_by="id"
    )
    actual = clustered_df.selectExpr(
        "spark_partition_id()", "coalesce(key, -1)", "text"
    ).collect()
    partition_sizes = Counter(partition for partition, *_ in actual)
    assert rows_evaluated.value == 6000 and all(
        prev[1:] <= curr[1:] for prev, curr in pairwise(actual)
    )
    assert len(partition_sizes) == 12 and max(partition_sizes.values()) < 750


def test_md5_keys_compress_to_near_16_bytes(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    num_keys = 100_000
    warehouse.replace(
        "keys",
        spark.range(0, num_keys, numPartitions=1).selectExpr("md5(string(id)) AS key"),
    )
    assert (warehouse.root / "keys").size() < 17.5 * num_keys
