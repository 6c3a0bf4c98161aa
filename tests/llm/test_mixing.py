"""Tests for token budget allocation against hand-computed values, and for the resulting sampling."""

import random
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text, collect_checked_rows, count_rows_by
from tests.support import to_records
from touchline.functions.expressions import literal_table
from touchline.llm import mixing
from touchline.llm.mixing import MixtureConfig, allocate_leaf_budgets, sample_by_weights

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
LEAF_SIZES = {
    "web en": 1000,
    "web de": 50,
    "web fr": 1000,
    "books en": 100,
    "books de": 20,
    "spam en": 9000,
}
NESTED_RECIPE = MixtureConfig(
    {"domain": {"web": 3, "spam": 0}, "lang": {"en": 2, ("books", "en"): 1}}
)


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        (160, 1, [60, 30, 30, 20, 20]),
        # Both German leaves are exhausted. Their siblings cover the shortfall, so the domain shares are unchanged.
        (400, 1, [167, 50, 83, 80, 20]),
        # The web domain exceeds its share only once the whole books domain is exhausted.
        (800, 1, [420, 50, 210, 100, 20]),
        (800, 2, [333, 100, 167, 160, 40]),
        (10**15, 1, [1000, 50, 1000, 100, 20]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, total, epochs, expected
):
    sizes = [(path.split(), size) for path, size in LEAF_SIZES.items()]
    leaves_df = literal_table(spark, sizes, "path ARRAY<STRING>, tokens BIGINT")
    budgets = to_records(
        allocate_leaf_budgets(
            leaves_df, replace(NESTED_RECIPE, max_epochs=epochs), total
        )
    )
    assert {" ".join(row["path"]): row["budget"] for row in budgets} == dict(
        zip(LEAF_SIZES, expected)
    )


def test_budgets_match_greedy_token_by_token_allocation(spark):
    rng = random.Random(4)
    capacities = {
        path: rng.choice([3, 20, 400])
        for path in product("abc", "def", "ghi")
        if rng.random() < 0.8
    }
    weights = {name: rng.randint(1, 5) for name in "abcdefghi"}
    allocated = Counter()

    def get_priority_key(path):
        return [
            ((allocated[path[:depth]] + 0.5) / weights[name], name)
            for depth, name in enumerate(path, 1)
        ]

    for _ in range(1500):
        leaf = min(
            (
                path
                for path, capacity in capacities.items()
                if allocated[path] < capacity
            ),
            key=get_priority_key,
        )
        allocated.update(leaf[:depth] for depth in (1, 2, 3))
    leaves_df = literal_table(
        spark, capacities.items(), "path ARRAY<STRING>, tokens BIGINT"
    )
    budgets = to_records(
        allocate_leaf_budgets(
            leaves_df,
            MixtureConfig(dict.fromkeys(("domain", "lang", "source"), weights)),
            1500,
        )
    )
    actual = {tuple(row["path"]): row["budget"] for row in budgets}
    assert sum(actual.values()) == 1500 and actual == pytest.approx(
        {path: allocated[path] for path in capacities}, abs=1
    )


def test_each_leaf_samples_full_epochs_then_longest_prefix_within_budget(
    spark, monkeypatch
):
    rows = [
        (doc_id, random_text(1 + doc_id % 9, doc_id), "big" if doc_id % 10 else None)
        for doc_id in range(600)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    config = MixtureConfig(
        {"source": {None: 1, "big": 2}}, tokens=2100, max_epochs=3, seed=5
    )
    all_rows = collect_checked_rows(
        sample_by_weights(docs_df, replace(config, tokens=10**9))
    )
    all_rows.sort(key=lambda row: (row["epoch"], row["draw"]))
    assert len(all_rows) == 1800
    cumulative_tokens, expected = Counter(), []
    for row in all_rows:
        cumulative_tokens[row["source"]] += len(row["text"].split())
        if cumulative_tokens[row["source"]] <= {"big": 1400, None: 700}[row["source"]]:
            expected.append(row)
    assert {(row["source"], row["epoch"]) for row in expected} == {
        ("big", 0),
        (None, 0),
        (None, 1),
        (None, 2),
    }

    def count_sampled(docs_df, config):
        return count_rows_by(
            collect_checked_rows(sample_by_weights(docs_df, config)), "doc_id", "epoch"
        )

    assert (
        count_sampled(docs_df, config)
        == count_rows_by(expected, "doc_id", "epoch")
        != count_sampled(docs_df, replace(config, seed=6))
    )
    monkeypatch.setattr(mixing, "_BROADCAST_LEAVES", 0)
    assert count_sampled(docs_df.repartition(5), config) == count_rows_by(
        expected, "doc_id", "epoch"
    )


def test_sampling_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (None, "x y", "a"),
        (3, "x", "b"),
        (3, "x", "b"),
        (4, random_text(90_000, 1), "c"),
    ]
    docs_df = documents(spark, rows, SCHEMA).withColumn("epoch", F.lit("old"))
    actual = count_rows_by(
        collect_checked_rows(sample_by_weights(docs_df, MixtureConfig({"source": {}}))),
        "doc_id",
        "epoch",
        "n_tokens",
    )
    assert actual == {(None, 0, 2): 1, (3, 0, 1): 2, (4, 0, 90_000): 1}
    sampled_df = sample_by_weights(
        docs_df, MixtureConfig({"source": {"c": 0}}, tokens=5), token_column="doc_id"
    )
    assert count_rows_by(collect_checked_rows(sampled_df), "doc_id") == {
        (1,): 1,
        (2,): 1,
    }
    assert (
        collect_checked_rows(
            sample_by_weights(docs_df.limit(0), MixtureConfig({"source": {}}))
        )
        == []
    )


def test_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"source": {"a": -1}})
