"""Vocabulary and spelling features based on the document frequencies of hashed n-grams in a trusted corpus."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.text import RaggedArray, split_batches, split_words, text_bytes
from touchline.operators.groups import Batches

# Words and byte trigrams each have a hash table indexed by this many bits. One extra slot holds the document count.
_HASH_BITS = 18
_DOC_COUNT_INDEX = 2 << _HASH_BITS


class NgramFrequencies(NamedTuple):
    """A fixed-size table of document frequencies for hashed words and byte trigrams in the trusted corpus."""

    counts: np.ndarray = np.zeros(_DOC_COUNT_INDEX + 1, np.int32)

    def measure(self, texts: pa.Array, was_counted: np.ndarray) -> list[np.ndarray]:
        """Return each text's mean normalized log frequency of words and of trigrams, and its fraction of unseen trigrams.

        Texts included in the counts have their own contribution subtracted (leave-one-out), so that they
        score no higher than unseen texts.
        """
        words, trigrams = (
            RaggedArray(
                self.counts[buckets.values] - np.repeat(was_counted, buckets.lengths()),
                buckets.offsets,
            )
            for buckets in _hash_ngrams(texts)
        )
        log_total = np.log(2 + self.counts[_DOC_COUNT_INDEX])
        scores = [
            _mean_per_text(np.log1p(freqs.values, dtype=np.float32), freqs) / log_total
            for freqs in (words, trigrams)
        ]
        return [*scores, _mean_per_text(trigrams.values == 0, trigrams)]


def fit_ngram_frequencies(trusted_docs: DataFrame) -> NgramFrequencies:
    """Compute n-gram document frequencies from ``text``. Each task pre-aggregates its counts before the shuffle."""
    totals = (
        trusted_docs.mapInArrow(_count_ngram_buckets, "cell BIGINT, documents BIGINT")
        .groupBy("cell")
        .sum("documents")
    )
    buckets, doc_counts = totals.toArrow().columns
    counts = np.zeros_like(NgramFrequencies().counts)
    counts[buckets.to_numpy()] = doc_counts.to_numpy()
    return NgramFrequencies(counts)


def _hash_ngrams(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the hash bucket of every word and of the byte trigram at every offset. Texts are right-padded with spaces."""
    words, (data, offsets) = split_words(texts).hashes(), text_bytes(texts)
    trigrams = data.astype(np.uint32)
    for shift in (1, 2):
        shifted = np.roll(data, -shift)
        for from_end in range(1, shift + 1):
            shifted[offsets[1:][np.diff(offsets) >= from_end] - from_end] = ord(" ")
        trigrams = trigrams << 8 | shifted
    trigram_buckets = ((trigrams * np.uint32(0x9E3779B1)) >> (32 - _HASH_BITS)).astype(
        np.int64
    ) + (1 << _HASH_BITS)
    return RaggedArray(
        (words.values >> (64 - _HASH_BITS)).view(np.int64), words.offsets
    ), RaggedArray(trigram_buckets, offsets)


def _mean_per_text(values: np.ndarray, ngrams: RaggedArray) -> np.ndarray:
    means = np.zeros(len(ngrams.lengths()))
    is_nonempty = ngrams.lengths() > 0
    means[is_nonempty] = (
        np.add.reduceat(values, ngrams.offsets[:-1][is_nonempty], dtype=float)
        / ngrams.lengths()[is_nonempty]
    )
    return means


def _count_ngram_buckets(batches: Batches) -> Batches:
    counts = np.zeros(_DOC_COUNT_INDEX + 1, np.int64)
    for batch in split_batches(batches):
        counts[_DOC_COUNT_INDEX] += len(batch)
        for buckets in _hash_ngrams(batch["text"]):
            doc_bucket_keys = np.sort(
                buckets.owners() * _DOC_COUNT_INDEX + buckets.values
            )
            np.add.at(
                counts,
                doc_bucket_keys[np.diff(doc_bucket_keys, prepend=-1) > 0]
                % _DOC_COUNT_INDEX,
                1,
            )
    yield pa.record_batch(
        {"cell": np.flatnonzero(counts), "documents": counts[counts > 0]}
    )
