"""Tests that fill-in-the-middle (FIM) examples match a string-slicing reference and round-trip exactly."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    random_text,
    collect_checked_rows,
    count_rows_by,
)
from tests.support import get_final_plan
from touchline.llm.infilling import (
    InfillingConfig,
    Sentinels,
    apply_fill_in_middle,
    apply_fim_in_place,
    undo_fim_in_place,
    restore_texts,
    rotate_in_place,
)

# Synthetic texts with unusual whitespace, multibyte characters, sentinels and partial sentinels.
TEXTS = [
    "a",
    " ",
    "  a\tb \r\n",
    "é 😀 字\x0b\x1c z",
    "x <M> y",
    "< P > <S M> <",
    "\x00 \x00",
    random_text(30, seed=1),
]
DOCS = [
    *enumerate(TEXTS * 25),
    *make_edge_case_docs("one two three", "four five"),
    *((-n, random_text(60_000, n)) for n in range(1, 6)),
]


@pytest.mark.parametrize("settings", [(50, 80, 42), (100, 0, 7), (100, 100, 7)])
def test_fim_examples_match_reference_and_round_trip(spark, configure, settings):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    docs_df = documents(spark, DOCS).withColumns(
        {"form": F.lit("old"), "cut": F.lit("own")}
    )
    examples_df = apply_fill_in_middle(docs_df, InfillingConfig(*settings))
    actual = count_rows_by(
        collect_checked_rows(examples_df),
        "doc_id",
        "text",
        "form",
        "n_units",
        "prefix_chars",
        "middle_chars",
    )
    assert actual == Counter(
        brute_force.apply_infilling(doc, *settings) for doc in DOCS
    )
    assert count_rows_by(
        collect_checked_rows(restore_texts(examples_df)), "doc_id", "text", "cut"
    ) == Counter((*doc, "own") for doc in DOCS)


def test_restore_leaves_malformed_examples_unchanged(spark):
    # Deliberately malformed examples.
    rows = [
        ("<P>a<S>b", "psm"),
        ("<P>a<S>b<M>c", "spm"),
        ("<P>a<S>b<M>c", None),
        (None, "psm"),
        ("", "spm"),
    ]
    restored_df = restore_texts(documents(spark, rows, "text STRING, form STRING"))
    assert count_rows_by(collect_checked_rows(restored_df), "text", "form") == Counter(
        rows
    )


def test_fim_avoids_shuffle_and_handles_empty_input(spark):
    assert "Exchange" not in get_final_plan(
        apply_fill_in_middle(spark.range(9).selectExpr("id AS doc_id", "'a b' AS text"))
    )
    assert (
        collect_checked_rows(restore_texts(apply_fill_in_middle(documents(spark, []))))
        == []
    )


@given(st.binary(), st.binary(), st.binary())
def test_rotate_in_place_swaps_adjacent_blocks(prefix, left, right):
    text = bytearray(prefix + left + right)
    rotate_in_place(text, len(prefix), len(prefix + left))
    assert text == prefix + right + left


@pytest.mark.parametrize("form", ["psm", "spm"])
@given(
    segments=st.lists(
        st.text("[]pre|md", max_size=4).map(str.encode), min_size=3, max_size=3
    )
)
def test_fim_round_trips_with_variable_length_sentinels(segments, form):
    sentinels = Sentinels(b"[prefix]", b"[s]", b"[mid]")
    original = b"".join(segments)
    text = bytearray(original)
    apply_fim_in_place(
        text, len(segments[0]), len(segments[0] + segments[1]), form, sentinels
    )
    assert (
        text.endswith(b"[mid]" + segments[1])
        and undo_fim_in_place(text, form, sentinels)
        and text == original
    )


@pytest.mark.parametrize(
    "sentinels",
    [(b"|p|", b"<S>", b"<M>"), (b"<P>", b"<P>", b"<M>"), (b"", b"<S>", b"<M>")],
)
def test_config_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=Sentinels(*sentinels))
