"""Tests that operators which number or rank rows inside tasks return the same result after task retries."""

from contextlib import ExitStack

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_overlapping_docs,
    apply_stress_conf,
    random_words,
)
from tests.parallel import run_cases_concurrently
from tests.support import values
from touchline.llm import token_files
from touchline.llm.minhash import MinHashConfig, find_near_duplicates
from touchline.llm.quantization import QuantizerConfig, compress_vectors
from touchline.llm.scratch import (
    _SHUFFLE_CLEANUP_CONF,
    ScratchSpace,
    _shuffle_cleanup_enabled,
)
from touchline.llm.substring_dedup import remove_repeated_passages
from touchline.llm.suffix_dedup import remove_repeated_bytes

OVERLAPPING_DOCS = make_overlapping_docs(1, 40, random_words(300, seed=1), " ", 90)
DOCS = OVERLAPPING_DOCS + [
    (20_000 + doc_id, f"{text} more") for doc_id, text in OVERLAPPING_DOCS[:9]
]

OPERATORS = {
    "passages": (
        remove_repeated_passages,
        ["n_words", "n_removed"],
        brute_force.repeated_passages,
        50,
    ),
    "bytes": (
        remove_repeated_bytes,
        ["n_bytes", "n_removed"],
        brute_force.repeated_bytes,
        200,
    ),
    "near duplicates": (
        lambda docs_df, width: find_near_duplicates(docs_df, MinHashConfig(width)),
        ["n_shingles", "component_id"],
        brute_force.near_duplicates,
        4,
    ),
}


@pytest.fixture(autouse=True)
def every_write_loses_a_task(monkeypatch):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made to fail")

    original_store = ScratchSpace.store
    monkeypatch.setattr(
        ScratchSpace,
        "store",
        lambda scratch, df: original_store(
            scratch, df.mapInArrow(fail_once, df.schema)
        ),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, request, name):
    def check(session, name):
        apply_stress_conf(session)
        operator, columns, reference_fn, width = OPERATORS[name]
        actual = values(operator(documents(session, DOCS), width), "doc_id", *columns)
        assert actual == sorted(tuple(row[:3]) for row in reference_fn(DOCS, width))

    run_cases_concurrently(spark, request, check)


def test_task_retries_do_not_change_vector_codes(spark):
    vectors = np.random.default_rng(1).normal(0, 0.2, (90, 4)).tolist()
    df = documents(spark, enumerate(vectors), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    encoded_df, _ = compress_vectors(df, QuantizerConfig(parts=2, entries=5))
    expected, _ = brute_force.product_quantize(vectors, 2, 5, 2)
    assert [
        row[1:] for row in values(encoded_df, "vec_id", "code", "error")
    ] == expected


def test_task_failure_after_write_leaves_no_orphaned_token_files(
    spark, tmp_path, monkeypatch
):
    original_fill_files = token_files._fill_files

    def fail_once(batches, file_tokens):
        yield from original_fill_files(batches, file_tokens)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made to fail")

    def write_and_read_back(name):
        corpus = token_files.write_token_files(
            documents(spark, DOCS), str(tmp_path / name), file_tokens=999
        )
        return values(corpus.documents())

    baseline = write_and_read_back("undisturbed")
    monkeypatch.setattr(token_files, "_fill_files", fail_once)
    assert write_and_read_back("disturbed") == baseline


def test_overlapping_writes_restore_session_conf(spark):
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    first_write = ExitStack()
    second_write = ExitStack()
    for stack in (first_write, second_write):
        stack.enter_context(_shuffle_cleanup_enabled(spark))
    first_write.close()
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    second_write.close()
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == original_value
