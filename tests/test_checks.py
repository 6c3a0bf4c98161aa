"""Tests that each data quality check reports only the violations it targets."""

import json

import pytest

from tests.support import values
from touchline.functions.expressions import literal_table
from touchline.operators import sieve
from touchline.plans import steps
from touchline.quality import checks, suites
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def relations(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (-3, None),
        (None, "b"),
        (None, "b"),
        (None, "c"),
    ]
    return {
        "child": literal_table(spark, rows, "id INT, kind STRING"),
        "parent": literal_table(spark, [(1,), (None,)], "key INT"),
    }


@pytest.mark.parametrize(
    ("check", "expected"),
    [
        (checks.not_null("kind"), [(-3, None)]),
        (checks.not_negative("signs", "id"), [(-3, None)]),
        (checks.unique("id"), [(1, 2)]),
        (checks.unique_combination("id", "kind"), [(None, "b", 2), (1, "a", 2)]),
        (checks.row_count_per_value("pairs", "id", 2), [(None, 3), (-3, 1), (2, 1)]),
        (checks.accepted_values("kind", ["a", "c"]), [("A", 1), ("b", 2)]),
        (checks.accepted_values("id", [1], among="kind IS NOT NULL"), [(2, 1)]),
        (checks.relationship("id", "parent", "key"), [(-3, 1), (2, 1)]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_violations(relations, check, expected):
    assert values(check.violations(relations["child"], relations)) == expected


@pytest.mark.parametrize(("bits", "texts"), [(40, 6), (2, 503)])
def test_unique_counts_only_keys_with_duplicate_hashes_and_tolerates_collisions(
    spark, monkeypatch, bits, texts
):
    input_counts = []
    original_row_counts = checks._row_counts

    def spy_row_counts(input_df, *columns):
        input_counts.extend([input_df.count()] if "key" in columns else [])
        return original_row_counts(input_df, *columns)

    monkeypatch.setattr(checks, "_row_counts", spy_row_counts)
    monkeypatch.setattr(checks, "HASH_BITS", bits)
    df = spark.range(503).selectExpr("string(id % 500) AS key")
    assert values(checks.unique("key").violations(df)) == [("0", 2), ("1", 2), ("2", 2)]
    assert input_counts == [texts]


def test_shuffle_batches_hashes_and_sends_hot_key_only_twice_per_task(
    spark, monkeypatch
):
    batch_sizes = []
    original_hash_lists = sieve.hash_lists

    def spy_hash_lists(*args):
        batches_df = original_hash_lists(*args)
        batch_sizes.extend(
            size for (size,) in values(batches_df.selectExpr("size(tails)"))
        )
        return batches_df

    monkeypatch.setattr(sieve, "hash_lists", spy_hash_lists)
    df = spark.range(0, 100_000, numPartitions=2).selectExpr(
        "IF(id % 2 = 0, string(id % 99998), 'hot') AS key"
    )
    assert values(checks.unique("key").violations(df)) == [("0", 2), ("hot", 50_000)]
    assert sum(batch_sizes) == 50_000 + 2 * 2 and len(batch_sizes) <= 2 * 4096


def test_finds_duplicate_hashes_across_batches_within_a_task(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(sieve, "HELD_HASHES", 4)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    hashes = [0, 2**40 - 1, 5, 2**28 + 5, 7, 7, 7, 2**28, 0, 2**40 - 1, 9]
    df = literal_table(spark, zip(hashes), "mark BIGINT").coalesce(1)
    assert values(sieve.find_duplicate_hashes(df, "mark", 40)) == [
        (0,),
        (7,),
        (2**40 - 1,),
    ]
    assert sieve.find_duplicate_hashes(df.limit(0), "mark", 40).isEmpty()


def test_arithmetic_checks_flag_inconsistent_standings(spark):
    rows = [
        ("sound", 3, 1, 1, 1, 4),
        ("unknown", 0, 0, 0, 0, None),
        ("games", 4, 1, 1, 1, 4),
        ("points", 1, 1, 0, 0, 2),
        ("sign", 0, 0, 1, -1, 1),
    ]
    standings_df = literal_table(
        spark,
        rows,
        "defect STRING, matches_played INT, wins INT, draws INT, losses INT, points INT",
    )
    assert [
        values(check.violations(standings_df), "defect")
        for check in suites.build_arithmetic_checks("points")
    ] == [
        [("games",)],
        [("points",)],
        [("sign",)],
    ]


def test_suite_runs_all_checks_and_stores_violations(spark, relations, warehouse_dir):
    suite = {
        "child": [
            checks.not_null("id"),
            checks.not_null("kind"),
            checks.unique("kind"),
            checks.relationship("id", "parent", "key + 1"),
        ],
        "parent": [checks.unique("key")],
    }
    warehouse = Warehouse(spark, warehouse_dir)
    assert values(steps.run_data_tests(warehouse, "example", suite, relations)) == [
        ("child", "not_null:id", 3, False),
        ("child", "not_null:kind", 1, False),
        ("child", "relationship:id", 3, False),
        ("child", "unique:kind", 2, False),
        ("parent", "unique:key", 0, True),
    ]
    violations_df = warehouse.read("data_tests/example/violations").filter(
        "test_name = 'not_null:kind'"
    )
    assert json.loads(violations_df.first().violation) == {"id": -3, "kind": None}
