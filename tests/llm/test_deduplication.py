"""Test the five deduplication operators against brute-force implementations, on corpora that include edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    make_overlapping_docs,
    random_text,
    collect_checked_rows,
    apply_stress_conf,
    count_rows_by,
    random_words,
)
from tests.parallel import run_cases_concurrently
from touchline.llm import embedding_dedup, windows
from touchline.llm.embedding_dedup import GraphSearch, find_similar_vectors
from touchline.llm.line_dedup import remove_repeated_lines
from touchline.llm.minhash import MinHashConfig, find_near_duplicates
from touchline.llm.substring_dedup import remove_repeated_passages
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.operators.groups import map_groups

LONG_DOC_WORDS = random_words(60_000, seed=1)
VERY_LONG_DOCS = [
    (30_001, " ".join(LONG_DOC_WORDS)),
    (30_002, " ".join(["fresh", *LONG_DOC_WORDS[-55:]])),
    (30_003, " ".join(LONG_DOC_WORDS[:49])),
]
EDGE_CASE_DOCS = make_edge_case_docs(random_text(70, seed=2), random_text(70, seed=3))


@pytest.fixture(autouse=True)
def families_in_several_parts(monkeypatch):
    monkeypatch.setattr(windows, "SPANS_PER_PART", 5)


def assert_rows_match(actual, columns, expected):
    assert count_rows_by(actual, *columns) == count_rows_by(
        (dict(zip(columns, row)) for row in expected), *columns
    )


def make_threshold_docs():
    """Build document pairs that share exactly 199, 200 and 201 bytes, plus self-overlapping texts."""
    shared_texts = {
        length: "".join(random.Random(length).choices("abcdefgh", k=length))
        for length in (199, 200, 201)
    }
    pairs = [
        (length * 10 + side, f"{side}{text}{side}")
        for length, text in shared_texts.items()
        for side in (0, 1)
    ]
    return [*pairs, (1, "x" * 200), (2, "y" * 201), (3, "<" + "é ab" * 300 + ">")]


BYTE_CASES = {
    "prose": (
        200,
        make_overlapping_docs(4, 60, random_words(300, seed=4), " ", 90)
        + make_threshold_docs()
        + EDGE_CASE_DOCS
        + VERY_LONG_DOCS,
    ),
    "two letters": (14, make_overlapping_docs(5, 60, "ab", "", 25)),
    "shortest": (2, [(1, "abcab"), (2, "é"), (3, "éd"), (4, "z")]),
    "empty": (200, []),
}


@pytest.mark.parametrize("case", BYTE_CASES)
def test_repeated_bytes(spark, request, case):
    def check(session, case):
        apply_stress_conf(session)
        width, docs = BYTE_CASES[case]
        deduped_df = remove_repeated_bytes(
            documents(session, docs).withColumn("N_Bytes", F.lit("old")), width
        )
        actual = collect_checked_rows(
            deduped_df.withColumn("runs", F.size("removed_spans"))
        )
        assert_rows_match(
            actual,
            ["doc_id", "n_bytes", "n_removed", "runs", "kept_bytes"],
            brute_force.repeated_bytes(docs, width),
        )

    run_cases_concurrently(spark, request, check)


def make_boilerplate_docs():
    """Build many documents that share one passage, some of which also share the surrounding words."""
    passage = random_text(49, seed=6)
    return [
        (40_000 + i, f"a{i % 7} b{i % 3}\t{passage}\n\nc{i % 5}") for i in range(150)
    ]


def make_repeated_passage_docs():
    """Build synthetic texts where a passage occurs once in the first and repeats between unique words in later ones."""
    passage = random_text(50, seed=14)
    return [
        (
            doc_id,
            " ".join(
                f"before{doc_id}.{i} {passage} after{doc_id}.{i}"
                for i in range(num_repeats)
            ),
        )
        for doc_id, num_repeats in {1: 1, 2: 40, 3: 10, 4: 1}.items()
    ]


PASSAGE_CASES = {
    "prose": (
        50,
        make_overlapping_docs(7, 60, random_words(300, seed=7), " ", 140)
        + make_boilerplate_docs()
        + EDGE_CASE_DOCS
        + VERY_LONG_DOCS,
    ),
    "refrain": (50, make_repeated_passage_docs()),
    "three words": (7, make_overlapping_docs(8, 80, ["a", "A", "b"], "\n", 15)),
    "single words": (1, [(2, "a b c"), (1, "b"), (3, "d a")]),
    "empty": (50, []),
}


@pytest.mark.parametrize("case", PASSAGE_CASES)
def test_repeated_passages(spark, request, case):
    def check(session, case):
        apply_stress_conf(session)
        width, docs = PASSAGE_CASES[case]
        docs_df = documents(session, docs).withColumn("n_words", F.lit("old"))
        actual = collect_checked_rows(
            remove_repeated_passages(docs_df, width, shard_bytes=3000)
        )
        for row in actual:
            row["kept"] = b" ".join((row["text"] or "").encode().split())
            assert row["n_removed"] or (row["doc_id"], row["text"]) in docs
        assert_rows_match(
            actual,
            ["doc_id", "n_words", "n_removed", "kept"],
            brute_force.repeated_passages(docs, width),
        )

    run_cases_concurrently(spark, request, check)


def make_mutated_copies(count, seed):
    """Build chains of edited copies whose similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    versions = [random_words(100, seed)]
    for i in range(count):
        version = list(rng.choice(versions))
        for pos in rng.sample(range(100), rng.randint(1, 4)):
            version[pos] = f"edit{i}"
        versions.append(version)
    return list(
        zip(
            rng.sample(range(seed * 1000, seed * 1000 + 999), len(versions)),
            map(" ".join, versions),
        )
    )


def make_templated_docs():
    """Build documents with a shared template and a unique suffix of varying length, so few pairs reach the threshold."""
    return [
        (50_000 + i, f"{random_text(80, seed=9)} {random_text(4 + i % 40, 100 + i)}")
        for i in range(120)
    ]


SHORT_DOCS = [
    (1, "Go"),
    (2, " gO\n"),
    (3, "go go"),
    (4, "É"),
    (5, "é"),
    (6, "a b c d e f g"),
    (7, "a b c d e f g h"),
]
NEAR_DUPLICATE_CASES = {
    "small tiles": (
        MinHashConfig(4, tile_shingles=5000),
        make_mutated_copies(150, 1)
        + make_templated_docs()
        + SHORT_DOCS
        + EDGE_CASE_DOCS,
    ),
    "defaults": (
        MinHashConfig(),
        [
            *make_mutated_copies(60, 2),
            *VERY_LONG_DOCS,
            (7, " ".join(LONG_DOC_WORDS[5000:])),
            *SHORT_DOCS[:5],
        ],
    ),
    "no words": (MinHashConfig(), EDGE_CASE_DOCS[:5]),
    "empty": (MinHashConfig(), []),
}


@pytest.mark.parametrize("case", NEAR_DUPLICATE_CASES)
def test_near_duplicates(spark, request, case):
    def check(session, case):
        apply_stress_conf(session)
        config, docs = NEAR_DUPLICATE_CASES[case]
        actual = collect_checked_rows(
            find_near_duplicates(
                documents(session, docs).withColumn("kept", F.lit("old")), config
            )
        )
        expected = brute_force.near_duplicates(docs, config.shingle_words)
        assert_rows_match(
            actual, ["doc_id", "n_shingles", "component_id", "kept"], expected
        )

    run_cases_concurrently(spark, request, check)


LINE_UNITS = [*random_words(40, seed=10), "", " ", "menu", " menu\r"]
EDGE_CASE_LINE_DOCS = [
    (doc_id, text and text.replace(" ", "\n"))
    for doc_id, text in EDGE_CASE_DOCS + VERY_LONG_DOCS
]
LINE_CASES = {
    "three": (
        3,
        make_overlapping_docs(11, 120, LINE_UNITS, "\n", 8) + EDGE_CASE_LINE_DOCS,
    ),
    "six of few lines": (
        6,
        make_overlapping_docs(12, 120, ["a", "b", "c", ""], "\n", 12),
    ),
    "single lines": (1, [(2, "a\nb\n\nb\nc"), (1, "c")]),
    "empty": (3, []),
}


@pytest.mark.parametrize("case", LINE_CASES)
def test_repeated_lines(spark, request, case):
    def check(session, case):
        apply_stress_conf(session)
        width, docs = LINE_CASES[case]
        actual = collect_checked_rows(
            remove_repeated_lines(
                documents(session, docs).withColumn("n_lines", F.lit("old")), width
            )
        )
        assert_rows_match(
            actual,
            ["doc_id", "n_lines", "n_removed", "text"],
            brute_force.repeated_lines(docs, width),
        )

    run_cases_concurrently(spark, request, check)


def make_clustered_vectors():
    """Build isolated vectors, small clusters with cosine similarities around the threshold, and one large cluster."""
    rng = np.random.default_rng(13)
    centroids = rng.standard_normal((300, 24))
    cluster_ids = np.concatenate(
        [np.arange(300), rng.integers(0, 60, 200), np.zeros(150, int)]
    )
    vectors = centroids[cluster_ids] + 0.12 * rng.standard_normal(
        (len(cluster_ids), 24)
    )
    return list(
        zip(rng.permutation(650).tolist(), vectors.tolist(), (cluster_ids % 2).tolist())
    )


INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
]
EDGE_CASE_VECTORS = [
    *((1000 + i, vector, 1) for i, vector in enumerate(INVALID_VECTORS * 2)),
    *[(1100, [1.0, 2.0], None), (1101, [1.0, 2.0], None), (1102, [1.0, 2.0], 5)],
    *[
        (1103, [1.0, 2.0], 1),
        (1103, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (1104, [1e-310, 2e-310], 1),
    ],
    *[
        (None, [-1.0, 2.0], 1),
        (1105, [1.0, 2.0, 0.0], 1),
        (1106, [3.0], 1),
        (1107, [4.0], 1),
        (1108, [-4.0], 1),
    ],
]
VECTOR_CASES = {
    "many shards": (
        GraphSearch(shard_vectors=150),
        make_clustered_vectors() + EDGE_CASE_VECTORS,
    ),
    "one shard": (GraphSearch(), make_clustered_vectors()),
    "many turns": (
        GraphSearch(shard_vectors=250, turn_pairs=2000),
        make_clustered_vectors() + EDGE_CASE_VECTORS,
    ),
    "shards left empty": (
        GraphSearch(shard_vectors=1),
        [(vec_id, [1.0, vec_id / 20], 1) for vec_id in range(9)],
    ),
    "empty": (GraphSearch(), []),
}


@pytest.mark.parametrize("case", VECTOR_CASES)
def test_similar_vectors(spark, request, case):
    def check(session, case):
        apply_stress_conf(session)
        config, rows = VECTOR_CASES[case]
        embeddings_df = documents(
            session, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
        )
        actual = collect_checked_rows(
            find_similar_vectors(
                embeddings_df.withColumn("n_links", F.lit("old")), config
            )
        )
        assert_rows_match(
            actual,
            ["vec_id", "n_links", "component_id", "kept"],
            brute_force.similar_vectors(rows, config.threshold),
        )

    run_cases_concurrently(spark, request, check)


def test_neighbor_counts_are_exact_in_dense_cluster(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal(64) + 0.13 * rng.standard_normal((6000, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    embeddings_df = spark.createDataFrame(
        pa.table(
            {"vec_id": range(6000), "embedding": list(vectors), "label": [1] * 6000}
        )
    )
    actual = (
        find_similar_vectors(embeddings_df, GraphSearch(shard_vectors=2000))
        .toArrow()
        .sort_by("vec_id")
    )
    assert (
        500 < expected.mean() < 5500
        and actual["n_links"].to_pylist() == expected.tolist()
    )


@pytest.fixture
def queries_by_turn(monkeypatch):
    """Record the number of queries in each query batch (``turn``) of each shard."""
    counts = []

    def spy_map_groups(df, keys, *args):
        if "turn" in keys:
            counts.extend(
                row["count"]
                for row in df.filter("asks_in = turn").groupBy(keys).count().collect()
            )
        return map_groups(df, keys, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    return counts


def test_shard_pruning_reduces_queries_without_missing_neighbors(
    spark, queries_by_turn
):
    rng = np.random.default_rng(7)
    vectors = np.repeat(
        rng.standard_normal((2000, 24)), 2, axis=0
    ) + 0.14 * rng.standard_normal((4000, 24))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    embeddings_df = spark.createDataFrame(
        pa.table(
            {"vec_id": range(4000), "embedding": list(vectors), "label": [1] * 4000}
        )
    )
    actual = (
        find_similar_vectors(
            embeddings_df, GraphSearch(shard_vectors=200, audit_size=32)
        )
        .toArrow()
        .sort_by("vec_id")
    )
    assert (
        0.3 < expected.mean() < 0.7
        and actual["n_links"].to_pylist() == expected.tolist()
    )
    # If all pairs of the 20 shards were compared, each vector would query more than 10 shards on average.
    assert sum(queries_by_turn) < 4 * 4000


def test_only_dense_shards_are_queried_in_batches(spark, queries_by_turn):
    random_vectors = np.random.default_rng(6).standard_normal((600, 32))
    vectors = np.vstack([random_vectors[0] + 0.01 * random_vectors, random_vectors])
    labels = [1] * 600 + [2] * 600
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(1200), "embedding": list(vectors), "label": labels})
    )
    actual = (
        find_similar_vectors(embeddings_df, GraphSearch(turn_pairs=100_000))
        .toArrow()
        .sort_by("vec_id")
    )
    assert sorted(queries_by_turn) == [150, 150, 150, 150, 600]
    assert actual["n_links"].to_pylist() == [599] * 600 + [0] * 600
    assert actual["component_id"].to_pylist() == [0] * 600 + list(range(600, 1200))
