"""Tests that product quantization matches full-scan k-means, even though distance bounds skip many scans."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import documents, collect_checked_rows, count_rows_by
from tests.support import values
from touchline.functions.expressions import literal_table
from touchline.llm import queries
from touchline.llm.quantization import (
    DistanceBounds,
    QuantizerConfig,
    compress_vectors,
    decompress_vectors,
    update_assignments,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
INVALID_VECTORS = [
    None,
    [],
    [0.1] * 5,
    *([0.1] * 7 + [invalid] for invalid in (None, math.nan, -math.inf, 1e300)),
]


def random_vectors(count, dimension, spread=0.2):
    return np.random.default_rng(count).normal(0, spread, (count, dimension)).tolist()


@pytest.mark.parametrize(
    ("count", "spread", "rounds"),
    [(300, 0.2, 5), (200, 0.005, 2), (5, 0.2, 1), (40, 1e5, 0)],
    ids=["many rounds", "many ties", "fewer vectors than entries", "large components"],
)
def test_codes_match_full_scan_kmeans(spark, configure, count, spread, rounds):
    configure(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "3" if count == 5 else "64"}
    )
    rows = list(enumerate(random_vectors(count, 8, spread)))
    rows = [rows[0], *rows, (None, rows[3][1])]
    df = documents(spark, [*enumerate(INVALID_VECTORS, -9), *rows[::-1]], SCHEMA)
    df = df.withColumns(
        {name: F.lit("old") for name in ("code", "bounds", "components")}
    )
    encoded_df, codebooks = compress_vectors(
        df, QuantizerConfig(parts=4, entries=9, rounds=rounds)
    )

    expected, expected_codebooks = brute_force.product_quantize(
        [vector for _, vector in rows], 4, 9, rounds
    )
    expected_rows = [
        (vec_id, *code_and_error) for (vec_id, _), code_and_error in zip(rows, expected)
    ]
    expected_rows += [
        (vec_id, None, None) for vec_id, _ in enumerate(INVALID_VECTORS, -9)
    ]
    assert count_rows_by(
        collect_checked_rows(encoded_df), "vec_id", "code", "error"
    ) == Counter(expected_rows)
    assert codebooks.entries.tolist() == expected_codebooks


def test_error_equals_squared_reconstruction_error(spark):
    df = documents(
        spark, [*enumerate(random_vectors(60, 7)), (99, None)], SCHEMA
    ).withColumn("given", F.col("embedding"))
    for row in collect_checked_rows(
        decompress_vectors(
            *compress_vectors(df, QuantizerConfig(parts=3, entries=4, rounds=1))
        )
    ):
        if row["given"] is None:
            assert row["embedding"] is None
        else:
            residual = np.floor(256 * np.array(row["given"])) - 256 * np.array(
                row["embedding"]
            )
            assert (len(row["code"]), row["error"]) == (3, residual @ residual)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [math.nan])]], ids=["empty", "unusable"]
)
def test_codebooks_are_empty_without_valid_vectors(spark, rows):
    encoded_df, codebooks = compress_vectors(documents(spark, rows, SCHEMA))
    assert [
        row["embedding"]
        for row in collect_checked_rows(decompress_vectors(encoded_df, codebooks))
    ] == [None] * len(rows)
    assert codebooks.entries.size == 0


def test_oscillating_centroids_do_not_trigger_rescan():
    # The second centroid's cumulative movement far exceeds its distance, but its net displacement stays small.
    history = np.array([[[[0], [100 + 20 * (step % 2)]]] for step in range(30)])
    subvectors = np.array([[[10]], [[55]]])
    bounds = DistanceBounds(*np.zeros((5, 2, 1), np.int64))
    for iteration in range(len(history)):
        update_assignments(subvectors, history[: iteration + 1], bounds)
        assert bounds.entry.ravel().tolist() == [0, 1 - iteration % 2]
    assert (
        bounds.lower_round.ravel().tolist()
        == bounds.upper_round.ravel().tolist()
        == [0, 29]
    )


def test_vector_codes_job_returns_codes_label_errors_and_digest(spark, tmp_path):
    vectors = np.array(random_vectors(150, 64), np.float32).tolist()
    rows = [
        (vec_id, vector, [1, 2, None][vec_id % 3])
        for vec_id, vector in enumerate(vectors)
    ]
    df = literal_table(
        spark,
        [(-1, None, 1), *rows],
        "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))

    expected, codebooks = brute_force.product_quantize(vectors, 16, 64, 2)
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    errors_by_label = [
        sum(error for _, error in expected[offset::3]) for offset in range(3)
    ]
    result_df = queries.vector_codes(spark, str(tmp_path))
    assert result_df.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    expected_rows = [
        (n, code.hex(), error, errors_by_label[n % 3], digest)
        for n, (code, error) in enumerate(expected)
    ]
    assert values(result_df) == expected_rows
