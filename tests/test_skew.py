"""Test that the skew-handling operators match native windows and joins and distribute hot keys across tasks."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from tests.builders import KICKOFF
from tests.support import assert_same_rows, get_final_plan, values
from touchline.functions.expressions import literal_table
from touchline.operators import sieve, skew
from touchline.plans import base_models


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    keys = [1, 1, 1, 2, None]
    amounts = [None, None, 3, 5]
    rows = [
        (
            event_id,
            rng.choice(keys),
            KICKOFF + timedelta(days=rng.randrange(60)),
            rng.choice(amounts),
        )
        for event_id in range(150)
    ]
    return literal_table(
        spark, rows, "id BIGINT, key BIGINT, time TIMESTAMP, amount BIGINT"
    )


@pytest.mark.parametrize(
    "block", [timedelta(hours=1), timedelta(days=7), timedelta(days=9999)]
)
def test_split_window_matches_native_window(events, block):
    actual_df = skew.SplitWindow.over_time(["key"], "time", "id", block=block).apply(
        events,
        number=skew.row_number(),
        total=skew.running_sum("id"),
        before=skew.lag_non_null("amount"),
        after=skew.lead_value("id"),
        recent=skew.trailing_values("id", 3),
    )
    window = "PARTITION BY key ORDER BY time, id"
    expected_df = events.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS number",
        f"sum(id) OVER ({window}) AS total",
        f"lag(amount) IGNORE NULLS OVER ({window}) AS before",
        f"lead(id) OVER ({window}) AS after",
        f"collect_list(id) OVER ({window} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent",
    )
    assert_same_rows(actual_df, expected_df)


def test_split_window_reuses_shuffle_for_rows_and_block_summaries(events):
    window = skew.SplitWindow.over_time(["key"], "time", "id")
    plan = get_final_plan(
        window.apply(
            events,
            before=skew.lag_non_null("struct(amount)"),
            total=skew.running_sum("id + 1"),
        )
    )
    assert plan.count("LocalTableScan") == 1


def test_with_position_matches_row_number_with_nulls_last(spark):
    rng = random.Random(2)
    ids = [None, -(2**63), -7, -1, 0, *range(1, 40), 2**62, 2**62 + 1, 2**63 - 1]
    rows = [
        (season, team, rng.choice([None, 0, 3]), rng.choice([None, -1, 1]))
        for season in (1, None)
        for team in ids
    ]
    df = literal_table(
        spark, rows, "season BIGINT, team_id BIGINT, points BIGINT, margin BIGINT"
    )
    rank_expr = "row_number() OVER (PARTITION BY season ORDER BY points DESC, margin DESC, team_id NULLS LAST) AS place"
    assert_same_rows(
        skew.with_position(df, "place", ["season"], ["points", "margin"]),
        df.selectExpr("*", rank_expr),
    )


def test_as_of_join_picks_latest_version_at_or_before_event_time(events):
    rows = values(events)
    versions_df = events.filter("id % 5 = 0").selectExpr(
        "key", "time AS since", "id AS version"
    )
    expected = [
        (
            event_id,
            max(
                (
                    (t, n)
                    for n, k, t, _ in rows
                    if n % 5 == 0 and k == key and t <= time
                ),
                default=(0, None),
            )[1],
        )
        for event_id, key, time, _ in rows
    ]
    joined_df = skew.join_as_of(
        events, versions_df, ["key"], "time", "since", timedelta(days=2)
    )
    assert values(joined_df, "id", "version") == expected


def test_split_by_key_count_assigns_each_row_to_exactly_one_side(events):
    small_df, large_df = skew.split_by_key_count(events, ["key"], 60)
    assert set(values(large_df, "key")) == {(1,)}
    assert_same_rows(small_df.union(large_df), events)
    assert skew.split_by_key_count(events, ["key"], 140)[1] is None


def test_joining_hot_key_to_its_aggregate_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = (
        skew.attach(df, df.groupBy("key").count(), ["key"])
        .groupBy("key", "count")
        .agg({"text": "max"})
    )
    assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_native_join_and_distributes_duplicate_rows(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    df = spark.range(0, 3_000, numPartitions=16).selectExpr(
        "decode(id % 3, 0, -7, 1, NULL, id) AS key"
    )
    lookup_df = spark.range(-7, 2_000).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS copy"
    )
    joined_df = skew.salted_join(
        df, lookup_df, ["key"], skew.find_hot_ids(df, "key")["key"], how
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    partition_sizes = Counter(values(joined_df.selectExpr("spark_partition_id()")))
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_standings_scan_once_with_predicate_pushdown_and_column_pruning(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(base_models.league_standings(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert "EqualTo(status,FINISHED)" in plan
    assert "halftime" not in plan and "referees" not in plan


@pytest.mark.parametrize(("words", "most"), [(1 << 19, 210), (1, 2_000)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 10) AS key")
    keys_df = spark.range(0, 1_000, 10).selectExpr("int(nullif(id, 10)) AS key")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(df, keys_df, "key")
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert (
        not set(values(unmatched_df)) & set(values(keys_df))
        and candidates_df.count() <= most
    )
