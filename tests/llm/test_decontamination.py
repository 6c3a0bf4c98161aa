"""Test that benchmark items are detected up to the maximum edit distance, and not beyond it."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    random_text,
    collect_checked_rows,
    random_words,
)
from touchline.functions.expressions import literal_table
from touchline.llm.decontamination import _BenchmarkMatcher, find_benchmark_leaks

BENCHMARK_ITEMS = [
    (item_id, " ".join(random_words(length, item_id, vocabulary=30)))
    for item_id, length in enumerate([8, 15, 40, 90])
]
EDGE_CASE_ITEMS = [
    (10, None),
    (11, ""),
    (12, "just four words long"),
    (None, random_text(12, seed=50)),
    BENCHMARK_ITEMS[1],
]


def collect_leaks(spark, docs, items, **options):
    benchmark_df = literal_table(spark, items, "item_id BIGINT, text STRING")
    return collect_checked_rows(
        find_benchmark_leaks(
            documents(spark, docs).withColumn("leaks", F.lit("old")),
            benchmark_df,
            **options,
        )
    )


def apply_random_edits(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(rng.randint(0, len(words) // 3)):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
    return " ".join(
        [
            *random_words(seed % 5, seed, vocabulary=30),
            *words,
            *random_words(seed % 3, -seed, vocabulary=30),
        ]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_leaks_match_brute_force_edit_distance(spark, block_bytes):
    docs = [
        (seed, apply_random_edits(BENCHMARK_ITEMS[seed % 4][1], seed))
        for seed in range(80)
    ]
    docs += [
        *make_edge_case_docs(
            BENCHMARK_ITEMS[0][1] + " " + BENCHMARK_ITEMS[2][1],
            random_text(12, seed=50),
        ),
        (99, "just four words long"),
    ]
    items = [
        (item_id, text.split())
        for item_id, text in [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS[2:4]]
    ]
    actual = collect_leaks(
        spark, docs, BENCHMARK_ITEMS + EDGE_CASE_ITEMS, block_bytes=block_bytes
    )
    assert (
        len(actual) == len(docs)
        and 0
        < sum(not row["leaks"] for row in actual if (row["doc_id"] or 0) < 80)
        < 40
    )
    for row in actual:
        words = re.findall(r"\w+", row["text"] or "")
        closest_matches = [
            (item_id, len(item), *brute_force.closest_match(item, words))
            for item_id, item in items
        ]
        expected = [
            (edits, item_id, stop)
            for item_id, length, edits, stop in closest_matches
            if 5 * edits <= length
        ]
        assert [tuple(leak.values()) for leak in row["leaks"]] == sorted(expected)


def test_detects_short_and_unsegmented_items_within_a_line(spark):
    # Synthetic benchmark questions.
    english_item = "Which club won the cup in 1923?"
    chinese_item = "下列哪一支球队在一九二三年赢得了杯赛冠军并且整个赛季保持不败？"
    texts = [
        f"Quiz: {english_item} Answer below",
        f"请回答{chinese_item}谢谢",
        f"请回答{chinese_item.replace('杯赛', '联赛')}",
        "so who won it",
    ]
    texts += ["which club won a cup in 1923", "which club won it", chinese_item[:15]]
    actual = collect_leaks(
        spark,
        enumerate(texts),
        [(1, english_item), (2, chinese_item), (3, "Who won it?")],
    )
    leaks = {
        row["doc_id"]: (leak["item_id"], leak["edits"])
        for row in actual
        for leak in row["leaks"]
    }
    assert leaks == {0: (1, 0), 1: (2, 0), 2: (2, 1), 3: (3, 0), 4: (1, 1)}


def test_memory_is_bounded_on_repetitive_text():
    items = ["0 " * 1000, *(f"0 0 0 0 {random_text(16, seed)}" for seed in range(200))]
    matcher = _BenchmarkMatcher(
        pa.table({"item_id": range(len(items)), "text": items}), error_rate=0.2
    )
    tracemalloc.start()
    actual = matcher.leaks(pa.array(["0 " * 80_000]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [[(0, 0, 1000)]] and peak_bytes < 50 << 20


def test_common_phrase_is_not_flagged_as_leak(spark):
    phrase = "which of the following is"
    items = [
        (item_id, f"{phrase} {random_text(19, seed=item_id)}") for item_id in range(300)
    ]
    docs = [
        (
            doc_id,
            f"{random_text(30, 1000 + doc_id)} {phrase} {random_text(30, 2000 + doc_id)}",
        )
        for doc_id in range(60)
    ]
    actual = collect_leaks(spark, [*docs, (60, f"{docs[0][1]} {items[299][1]}")], items)
    assert [
        (row["doc_id"], leak["item_id"]) for row in actual for leak in row["leaks"]
    ] == [(60, 299)]


def test_ignores_formatting_and_does_not_truncate_long_texts(spark):
    reformatted_item = "“" + BENCHMARK_ITEMS[1][1].upper().replace(" ", " —\n") + "”!"
    item_words = BENCHMARK_ITEMS[2][1].split()
    docs = [
        (1, f"{random_text(80_000, seed=60)} {reformatted_item}"),
        (2, " ".join(item_words[:20])),
        (3, " ".join(item_words[20:])),
    ]
    actual = {
        row["doc_id"]: row["leaks"]
        for row in collect_leaks(spark, docs, BENCHMARK_ITEMS)
    }
    assert actual == {1: [{"edits": 0, "item_id": 1, "stop": 80_015}], 2: [], 3: []}


def test_empty_tables(spark):
    assert [
        row["leaks"] for row in collect_leaks(spark, [(1, BENCHMARK_ITEMS[0][1])], [])
    ] == [[]]
    assert collect_leaks(spark, [], BENCHMARK_ITEMS) == []
