"""Toxicity lexicons: normalize obfuscated words and learn abusive terms from labelled documents.

A term is a word prefix, so it also matches inflected forms. Each word is given a trailing space, so a term
that ends in a space matches only that whole word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import RaggedArray, split_batches, split_words
from touchline.operators.groups import Batches

# Common English insults that seed every lexicon, even without labelled data.
INSULTS = (
    "asshole bastard bitch cretin dickhead dumbass fuck fucking idiot idiots imbecile jackass loser losers "
    "moron morons scum scumbag shit stupid"
).split()

# Leetspeak characters substituted for letters to evade filters.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_OBFUSCATED_PATTERN = r"\pL[0-9@$!*]+\pL|^[0-9@$]\pL\pL|\pL\pL[0-9@$]$"
_ELONGATED_PATTERN = "|".join(f"{letter}{{3}}" for letter in string.ascii_lowercase)
_WORD_BYTES = bytes(
    byte > 127 or chr(byte).isalnum() or chr(byte) in "@$!*" for byte in range(256)
)

_TERM_LENGTHS = (3, 4, 5, 6, 7, 8, None)

# A weight is the log ratio of a term's frequency in toxic documents to its frequency in non-toxic ones.
LEAST_WEIGHT, STRONG_WEIGHT = 2.5, 4.0
_MIN_DOC_FREQUENCY = 3


class Tokens(NamedTuple):
    """A batch of tokenized texts, encoded as indices into a vocabulary of normalized words."""

    numbers: RaggedArray
    vocabulary: pa.Array
    is_disguised: np.ndarray
    is_stretched: np.ndarray

    def terms(self) -> Iterator[pa.Array]:
        """For each term length, yield the prefix of every vocabulary word, or null if the word is too short."""
        lengths = pc.utf8_length(self.vocabulary)
        for length in _TERM_LENGTHS:
            is_long_enough = pc.greater_equal(lengths, length or _TERM_LENGTHS[-2] + 1)
            yield pc.if_else(
                is_long_enough,
                pc.utf8_slice_codeunits(self.vocabulary, 0, length),
                None,
            )


class Lexicon:
    """A set of terms and their toxicity weights."""

    def __init__(self, weights: Mapping[str, float]):
        weights = {f"{word} ": STRONG_WEIGHT for word in INSULTS} | dict(weights)
        self.terms = pa.array(list(weights), pa.large_string())
        self._weights = np.array([*weights.values(), 0.0])

    def weigh(self, tokens: Tokens) -> np.ndarray:
        """Return the maximum weight of the terms matching each vocabulary word, or 0 if none match."""
        term_indices = [
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in tokens.terms()
        ]
        return self._weights[np.array(term_indices)].max(axis=0)


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words, normalizing leetspeak and elongated spellings."""
    cleaned_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " "
    )
    words = split_words(cleaned_texts, _WORD_BYTES)
    encoded = words.spellings().view(pa.large_string()).dictionary_encode()
    vocabulary = pc.ascii_rtrim(pc.ascii_ltrim(encoded.dictionary, "!*"), "!*$")
    is_obfuscated, is_elongated = (
        pc.match_substring_regex(vocabulary, pattern)
        for pattern in (_OBFUSCATED_PATTERN, _ELONGATED_PATTERN)
    )
    needs_normalizing = pc.or_(is_obfuscated, is_elongated)
    normalized = vocabulary.filter(needs_normalizing)
    for leet_char, letter in _LEET_SUBSTITUTIONS.items():
        normalized = pc.replace_substring(normalized, leet_char, letter)
    normalized = pa.array(
        [re.sub(r"(.)\1\1+", r"\1", word) for word in normalized.to_pylist()],
        pa.large_string(),
    )
    vocabulary = pc.replace_with_mask(vocabulary, needs_normalizing, normalized)
    space, empty_separator = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    flags = (
        mask.to_numpy(zero_copy_only=False) for mask in (is_obfuscated, is_elongated)
    )
    token_ids = RaggedArray(encoded.indices.to_numpy(), words.offsets)
    return Tokens(
        token_ids,
        pc.binary_join_element_wise(vocabulary, space, empty_separator),
        *flags,
    )


def fit_lexicons(examples: DataFrame, folds: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then one on all rows, from the ``text``, ``label`` and ``fold`` columns.

    Term counting is distributed. All toxic terms are collected to the driver; the sample size bounds their number.
    """
    term_counts_df = examples.mapInArrow(
        _count_terms, "term STRING, label INT, fold INT, documents BIGINT, uses BIGINT"
    )
    byte_counts = (
        examples.groupBy("label", "fold")
        .agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))))
        .collect()
    )

    def compute_weight(held_out_fold: int) -> Column:
        def sum_for_label(label: int, count_col: str) -> Column:
            return F.sum(
                F.when(
                    (F.col("label") == label) & (F.col("fold") != held_out_fold),
                    F.col(count_col),
                ).otherwise(0)
            )

        train_sizes = [
            (label, size) for label, fold, size in byte_counts if fold != held_out_fold
        ]
        clean_bytes, toxic_bytes = (
            1 + sum(size for row_label, size in train_sizes if row_label == label)
            for label in (0, 1)
        )
        log_ratio = F.log(
            sum_for_label(1, "uses")
            / toxic_bytes
            / ((sum_for_label(0, "uses") + 1) / clean_bytes)
        )
        return F.when(
            (sum_for_label(1, "documents") >= _MIN_DOC_FREQUENCY)
            & (log_ratio >= LEAST_WEIGHT),
            log_ratio,
        )

    weights_df = term_counts_df.groupBy("term").agg(
        F.array(*map(compute_weight, range(folds + 1))).alias("weights")
    )
    term_weights = weights_df.filter("array_max(weights) IS NOT NULL").collect()
    return [
        Lexicon(
            {term: weights[fold] for term, weights in term_weights if weights[fold]}
        )
        for fold in range(folds + 1)
    ]


def _count_terms(batches: Batches) -> Batches:
    """Count the documents and distinct (document, word) pairs matching each term, per batch, label and fold."""
    for batch in split_batches(batches, 4 << 20):
        tokens = tokenize_texts(batch["text"])
        doc_words = pa.table(
            {"row": tokens.numbers.owners(), "word": tokens.numbers.values}
        )
        doc_words = doc_words.group_by(["row", "word"], use_threads=False).aggregate([])
        row_indices = doc_words["row"].to_numpy()
        doc_columns = {
            "row": row_indices,
            "label": batch["label"].take(row_indices),
            "fold": batch["fold"].take(row_indices),
        }
        for terms in tokens.terms():
            doc_terms = pa.table(
                {"term": terms.take(doc_words["word"]).cast(pa.string())} | doc_columns
            ).drop_null()
            grouped = doc_terms.group_by(["term", "label", "fold"], use_threads=False)
            counts = grouped.aggregate([("row", "count_distinct"), ("row", "count")])
            yield from counts.rename_columns(
                ["term", "label", "fold", "documents", "uses"]
            ).to_batches()
