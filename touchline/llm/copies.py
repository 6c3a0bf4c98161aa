"""Exact deduplication, so that the expensive deduplication stages process each distinct text only once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.llm.grouping import salted_join_by_count
from touchline.llm.rows import pack_rows
from touchline.llm.scratch import ScratchSpace


def deduplicate_texts(scratch: ScratchSpace, docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``text_id``, ``digest``, minimum ``doc_id`` and number of ``copies``.

    Null text is treated as an empty string. Text ids are arbitrary, but stable once materialized.
    """
    texts = docs.selectExpr("coalesce(text, '') AS text", "bigint(doc_id) AS doc_id")
    deduplicated = texts.groupBy("text").agg(
        *exprs("min(doc_id) AS doc_id", "count(*) AS copies")
    )
    return scratch.store(
        deduplicated.selectExpr(
            "*", _digest_sql("text"), "monotonically_increasing_id() AS text_id"
        )
    )


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Sort-merge join ``texts`` on ``text_id``. Both sides grow with the corpus, so neither is broadcast."""
    return df.join(texts.hint("merge"), "text_id")


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join each document, packed as ``row``, to the stored per-text results on ``digest``.

    The ``copies`` column of the results identifies the hot keys to salt.
    """
    rows = pack_rows(docs).selectExpr("row", _digest_sql("row.text"))
    return salted_join_by_count(
        rows, results.hint("merge"), ["digest"], "copies", "left"
    )


def _digest_sql(text_col: str) -> str:
    return f"unhex(sha2(coalesce({text_col}, ''), 256)) AS digest"
