"""Tests that token files return the tokenizer's exact IDs for both sequential and random access."""

import mmap
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_text, collect_checked_rows
from tests.support import to_records, values
from touchline.llm import addressable, queries
from touchline.llm.token_files import TokenCorpus, TokenFile, write_token_files
from touchline.llm.tokenizing import TextEncoder

# Synthetic documents, sorted by doc_id.
DOCS = [
    (None, "no id"),
    (-5, None),
    (-4, ""),
    (-3, " \n"),
    (-2, "twice"),
    (-2, "twice"),
    (-1, "a\n <|endoftext|> 字!"),
]
DOCS += [
    *((doc_id, random_text(doc_id % 40, doc_id)) for doc_id in range(200)),
    (2**63 - 1, random_text(50_000, seed=1)),
]

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\u2003\u3000\x85\x1c\u0301'sa1.,-«àéя字😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(get_tokenizer_path()).read_text())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    write_token_files(documents(session, DOCS[::-1]), str(path), file_tokens=900)
    return path


def encode_text(tokenizer, text, end_id=0):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def read_token_ids(corpus):
    records = sorted(to_records(corpus.documents()), key=lambda row: row["start"])
    assert [row["start"] for row in records] == [
        0,
        *accumulate(row["n_tokens"] for row in records),
    ][:-1]
    return [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4", row["n_tokens"]).tolist())
        for row in records
    ]


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=5),
    st.integers(0, 99),
)
def test_codes_round_trip_by_index_and_range(groups, seed):
    rng = np.random.default_rng(seed)
    samples = [rng.integers(0, 1 << bits, count, np.uint32) for bits, count in groups]
    numbers = rng.permutation(np.concatenate([np.zeros(0, np.uint32), *samples]))
    codes = addressable.DirectlyAddressableCodes(
        np.frombuffer(addressable.encode(numbers), "<u8")
    )
    indices, (start, stop) = rng.permutation(len(numbers)), np.sort(
        rng.integers(0, len(numbers) + 1, 2)
    )
    assert codes.take(indices).tolist() == numbers[indices].tolist()
    assert codes.between(start, stop).tolist() == numbers[start:stop].tolist()
    with pytest.raises(IndexError):
        codes.take([len(numbers)])


def test_small_values_are_encoded_compactly():
    numbers = np.repeat(np.array([5, 200, 2**32 - 1], np.uint32), [9000, 990, 10])
    assert addressable.find_optimal_widths(numbers) == [3, 5, 24]
    assert 8 * len(addressable.encode(numbers)) < 5 * len(numbers)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, encoder, fragment_lists
):
    texts = ["".join(fragments) for fragments in fragment_lists]
    actual = encoder.encode(pa.array(texts, pa.string())).split()
    assert [ids.tolist() for ids in actual] == [
        encode_text(tokenizer, text)[:-1] for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("touchline.llm.tokenizing.REMEMBERED_BYTES", 500)
    for _, text in DOCS[:60]:
        assert (
            encoder.encode(pa.array([text], pa.string())).values.tolist()
            == encode_text(tokenizer, text)[:-1]
        )


def test_documents_are_stored_in_doc_id_order(spark, tokenizer, folder):
    corpus = TokenCorpus(spark, str(folder))
    assert read_token_ids(corpus) == [
        (doc_id, encode_text(tokenizer, text)) for doc_id, text in DOCS
    ]
    assert corpus.manifest().count() > 10


def test_tokens_support_random_access(spark, tokenizer, folder):
    corpus = TokenCorpus(spark, str(folder))
    all_tokens = [token for _, text in DOCS for token in encode_text(tokenizer, text)]
    positions = [
        *range(0, len(all_tokens), 97),
        0,
        len(all_tokens) - 1,
        len(all_tokens),
        -1,
        None,
    ]
    actual = collect_checked_rows(
        corpus.tokens_at(documents(spark, zip(positions), "position BIGINT"))
    )
    by_position = dict(enumerate(all_tokens))
    assert len(actual) == len(positions) and all(
        row["token_id"] == by_position.get(row["position"]) for row in actual
    )
    assert (
        collect_checked_rows(corpus.tokens_at(documents(spark, [], "position BIGINT")))
        == []
    )

    name, start, count = max(
        values(corpus.manifest(), "file", "start", "n_tokens"), key=lambda row: row[2]
    )
    with open(folder / "codes" / name, "rb") as file:
        tokens = TokenFile(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)).tokens
    assert tokens.take([count - 2, 7]).tolist() == [
        all_tokens[start + count - 2],
        all_tokens[start + 7],
    ]


def test_supports_custom_tokenizer_and_end_id(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    custom_tokenizer = Tokenizer.from_file(tokenizer_path)
    corpus = write_token_files(
        documents(spark, DOCS[:30]), str(tmp_path), tokenizer_path, 49407
    )
    assert read_token_ids(corpus) == [
        (doc_id, encode_text(custom_tokenizer, text, 49407))
        for doc_id, text in DOCS[:30]
    ]


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    assert read_token_ids(write_token_files(documents(spark, []), str(tmp_path))) == []


def test_stored_token_ids_returns_offsets_and_checksums(spark, small_dir, tokenizer):
    docs = values(
        queries.read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    ids = [np.array(encode_text(tokenizer, text), "<u4") for _, text in docs]
    starts = accumulate(map(len, ids), initial=0)
    result_df = queries.stored_token_ids(spark, small_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert values(result_df) == [
        (doc[0], start, len(tokens), zlib.crc32(tokens))
        for doc, start, tokens in zip(docs, starts, ids)
    ]
