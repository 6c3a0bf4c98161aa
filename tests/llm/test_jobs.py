"""Tests for the corpus jobs on the sample tables and for the pipeline on synthetic cases."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    make_overlapping_docs,
    random_text,
    collect_checked_rows,
    count_rows_by,
)
from tests.parallel import run_cases_concurrently
from tests.support import assert_same_rows, keyed, to_records, values
from touchline.functions.expressions import literal_table
from touchline.llm import line_dedup, queries, statements

REFERENCE_QUERIES = {
    "repeated_passages": statements.REPEATED_PASSAGES_SQL,
    "near_duplicates": statements.NEAR_DUPLICATES_SQL,
    "infilled_texts": statements.INFILLED_TEXTS_SQL,
}
DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, request, small_dir, name):
    def check(session, name):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
            )
            assert_same_rows(
                getattr(queries, name)(session, small_dir),
                connection.sql(REFERENCE_QUERIES[name]).to_arrow_table(),
            )

    run_cases_concurrently(spark, request, check)


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, medium_dir, tmp_path, job, label
):
    scored_df = job(spark, medium_dir)
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    held_out = to_records(scored_df.filter("held_out").join(labels_df, "doc_id"))
    assert sum(row["predicted"] == row[label] for row in held_out) > 0.95 * len(
        held_out
    )

    flipped_df = labels_df.join(scored_df, "doc_id").selectExpr(
        "doc_id", f"IF(held_out, 1 - {label}, {label}) AS {label}"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), scored_df)


def write_corpus(spark, folder, docs, quality_labels, benchmark_items):
    docs_df = documents(spark, docs, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(name) for name in ("score", "kept", "domain")}
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    literal_table(spark, quality_labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{folder}/labels.parquet"
    )
    literal_table(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_line_dedup_finds_repeated_runs_with_fewer_fingerprints_than_lines(
    spark, tmp_path, monkeypatch
):
    fingerprints = []
    original_fingerprints = line_dedup._fingerprints

    def record_fingerprints(*args):
        fingerprints.extend(to_records(original_fingerprints(*args)))
        return original_fingerprints(*args)

    monkeypatch.setattr(line_dedup, "_fingerprints", record_fingerprints)
    # Synthetic texts with three kinds of duplicate: a long run of lines, a pair of lines and a single line.
    repeated_run = "\n".join(f"line {i}" for i in range(30))
    texts = [f"a\nb\nfooter\n{repeated_run}", "c\na\nb\nd", "e\nfooter", repeated_run]
    folder = write_corpus(
        spark, tmp_path, [(*doc, "en", "src0") for doc in enumerate(texts)], [], []
    )
    expected = [
        (0, 33, 0, texts[0]),
        (1, 4, 2, "c\nd"),
        (2, 2, 0, texts[2]),
        (3, 30, 30, ""),
    ]
    assert values(queries.repeated_lines(spark, folder)) == expected
    assert 15 <= sum(row["doc"]["id"] == 3 for row in fingerprints) < 27


def check_repeated_lines(found, docs, folder):
    assert values(
        found, "doc_id", "n_lines", "n_removed", "text"
    ) == brute_force.repeated_lines(docs, 2)


def check_repeated_bytes(found, docs, folder):
    expected = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in brute_force.repeated_bytes(docs, 200)
    ]
    assert (
        values(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def check_balanced_shards(found, docs, folder):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    ]
    assert (
        values(found, "doc_id", "size", "text_crc32", "law", "grown_shard") == expected
    )
    rows_per_shard = Counter(shard for (shard,) in values(found, "shard"))
    assert values(found, "shard", "slot") == [
        (shard, slot) for shard in range(40) for slot in range(rows_per_shard[shard])
    ]


def check_similar_vectors(found, docs, folder):
    vectors = values(
        pq.read_table(f"{folder}/embeddings.parquet"), "vec_id", "embedding", "label"
    )
    assert values(
        found, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force.similar_vectors(vectors, 0.98)
    assert any(found["n_links"].to_pylist())


def check_benchmark_leaks(found, docs, folder):
    expected = [
        (doc_id, *((True, 2, 4, 0) if doc_id == -2 else (False, 0, None, None)))
        for doc_id, _ in docs
    ]
    assert (
        values(found, "doc_id", "contaminated", "n_items", "item_id", "edits")
        == expected
    )


def check_mixed_sources(found, docs, folder):
    token_counts = {doc_id: len((text or "").encode().split()) for doc_id, text in docs}
    assert found.column_names == [
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "draw",
        "n_tokens",
    ]
    assert all(
        row["n_tokens"] == token_counts[doc_id]
        for (doc_id, _), row in keyed(found, "doc_id", "epoch").items()
    )
    assert sum(found["n_tokens"].to_pylist()) == pytest.approx(
        0.8 * sum(token_counts.values()), rel=0.2
    )


CHECKS = {
    "repeated_lines": check_repeated_lines,
    "repeated_bytes": check_repeated_bytes,
    "balanced_shards": check_balanced_shards,
    "similar_vectors": check_similar_vectors,
    "benchmark_leaks": check_benchmark_leaks,
    "mixed_sources": check_mixed_sources,
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with shared lines, a null text, a leak of two identical benchmark items and near-duplicate vector pairs."""
    folder = tmp_path_factory.mktemp("planted")
    benchmark_text = random_text(20, seed=999)
    docs = [
        (n, text)
        for n, (_, text) in enumerate(
            make_overlapping_docs(
                1, 150, [random_text(9, n) for n in range(900)], "\n", 8
            )
        )
    ]
    rows = [
        (*doc, "en", f"src{doc[0] % 2}")
        for doc in [(-2, f"so {benchmark_text}"), (-1, None), *docs]
    ]
    centers, noise = np.random.default_rng(1).normal(size=(2, 60, 8))
    vectors = {
        "vec_id": range(60),
        "embedding": (centers[np.arange(60) % 40] + noise / 9).tolist(),
        "label": [1] * 60,
    }
    pq.write_table(pa.table(vectors), folder / "embeddings.parquet")
    return write_corpus(
        spark, folder, rows, [], [(9, benchmark_text), (4, benchmark_text)]
    )


@pytest.mark.parametrize("name", CHECKS)
def test_job_output_columns_match_expected(spark, request, planted_dir, name):
    def check(session, name):
        docs = values(
            queries.read_corpus_table(session, planted_dir, "documents"),
            "doc_id",
            "text",
        )
        CHECKS[name](
            getattr(queries, name)(session, planted_dir).toArrow(), docs, planted_dir
        )

    run_cases_concurrently(spark, request, check)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {
        doc_id: random_text(90 + doc_id % 40, doc_id) for doc_id in range(300)
    }
    benchmark_text = random_text(20, seed=999)
    # Inject low-quality texts, an exact duplicate, a near duplicate and a benchmark leak.
    bad_texts = {
        400 + i: " | ".join(random_text(99, 400 + i).split()) for i in range(40)
    }
    bad_texts |= {
        501: clean_texts[21],
        502: f"{clean_texts[22]} wö1234",
        503: f"{random_text(90, seed=503)} {benchmark_text}",
    }
    texts = [
        *clean_texts.items(),
        *bad_texts.items(),
        *make_edge_case_docs(random_text(100, seed=601), random_text(100, seed=602)),
    ]
    languages = ["en", "de", None]
    sources = ["src0", "src1", None]
    rows = [(*doc, languages[i % 3], sources[i % 7 % 3]) for i, doc in enumerate(texts)]
    folder = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, 1) for doc_id in clean_texts],
        [(1, benchmark_text)],
    )

    docs_df, dropped = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes[: len(input_df.columns)] == input_df.dtypes
        input_ids, output_ids = (
            Counter(row["doc_id"] for row in collect_checked_rows(df))
            for df in (input_df, docs_df)
        )
        dropped[name] = input_ids - output_ids
    assert dropped["quality"] == Counter(
        [*range(400, 440), 20_001, 20_002, 20_003, 20_004, None]
    )
    assert dropped["near_duplicates"] == Counter(
        [501, 502, 20_005, 2**63 - 1, None, None]
    )
    assert dropped["decontamination"] == {503: 1}
    assert dropped["mixing"].total() == pytest.approx(0.2 * 302, abs=10)
    assert (
        not dropped["sharding"]
        and docs_df.select("shard").distinct().count() == queries.NUM_SHARDS
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_very_long_duplicate_and_null_rows(
    spark, request, planted_dir, name
):
    def check(session, name):
        rows = [
            (1, random_text(60_000, 1), "en", "src0"),
            *[(2, random_text(50, 2), None, None)] * 2,
            (3, None, "en", None),
        ]
        output_rows = collect_checked_rows(
            dict(corpus_pipeline.STAGES)[name](
                session, documents(session, rows, DOCUMENTS_SCHEMA), planted_dir
            )
        )
        ids = sorted(row["doc_id"] for row in output_rows)
        assert {(row["doc_id"], row["text"]) for row in output_rows} <= {
            row[:2] for row in rows
        }
        # The long text alone exceeds the mixture's total token budget.
        assert ids == {
            "quality": [1, 2, 2],
            "near_duplicates": [1, 2, 3],
            "mixing": [2, 2],
        }.get(name, [1, 2, 2, 3])

    run_cases_concurrently(spark, request, check)


def test_pipeline_produces_clean_deduplicated_shards(spark, planted_dir):
    actual = collect_checked_rows(corpus_pipeline.run_pipeline(spark, planted_dir))
    assert (
        100
        < len(count_rows_by(actual, "text"))
        == len(count_rows_by(actual, "shard", "slot"))
        == len(actual)
    )
    assert min(row["doc_id"] for row in actual) >= 0


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        collect_checked_rows(
            corpus_pipeline.run_pipeline(
                spark, write_corpus(spark, tmp_path, [], [], [])
            )
        )
        == []
    )
