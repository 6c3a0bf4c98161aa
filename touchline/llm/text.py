"""Vectorized splitting and hashing of Arrow text batches, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spark SQL regex that matches one word. The functions below split on the same bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text processed at a time. Intermediate arrays can use up to 100 times as much memory.
SLICE_BYTES = 256 << 10

# Unicode scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_NON_WHITESPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_BYTES = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class RaggedArray(NamedTuple):
    """Variable-length sequences stored contiguously. Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the length of each sequence."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence."""
        return np.diff(np.concatenate([[0], np.cumsum(self.values)])[self.offsets])

    def split(self) -> list[np.ndarray]:
        """Return the sequences as separate arrays."""
        return [self.values[start:stop] for start, stop in pairwise(self.offsets)]


class WordSpans(NamedTuple):
    """Start and stop byte positions of words in ``data``, with ``offsets`` grouping the words by text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return the 64-bit hash of each word, grouped by text."""
        return RaggedArray(hash_spans(self.data, self.starts, self.stops), self.offsets)

    def spellings(self) -> pa.Array:
        """Return the raw bytes of each word."""
        bounds = np.append(
            np.column_stack([self.starts, self.stops]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


class Segments(NamedTuple):
    """Runs of windows that start in ``[start, stop)`` and share the minimum-hash n-gram at ``anchor``."""

    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> RaggedArray:
    """Expand each ``[start, stop)`` range into its integers."""
    offsets = lengths_to_offsets(stops - starts)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts),
        offsets,
    )


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``target_bytes`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding each slice's last entry, is below ``limit``."""
    bounds = [
        *np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
        ).tolist(),
        len(sizes),
    ]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches with about ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], target_bytes):
            yield batch[row_slice]


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(
    texts: pa.Array, word_bytes: bytes = _NON_WHITESPACE_BYTES
) -> WordSpans:
    """Split texts into maximal runs of bytes that ``word_bytes`` maps to 1 (by default, all but ASCII whitespace)."""
    data, offsets = text_bytes(texts)
    in_word = translate(data, word_bytes).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " "
    )
    return split_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        _ALPHANUMERIC_BYTES,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time. Spans must be non-empty."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    chunk_counts = (stops - starts + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    positions = np.arange(0, 8 * offsets[-1], 8) + np.repeat(
        starts - 8 * offsets[:-1], chunk_counts
    )
    remaining = np.repeat(stops, chunk_counts) - positions
    chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * np.uint64(_GOLDEN_RATIO_64)),
        offsets[:-1],
    )


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram of ``length`` symbols by repeated doubling."""
    unigram_hashes = symbols * np.uint64(_GOLDEN_RATIO_64)
    hashes, hashed_len = unigram_hashes, 1
    for bit in bin(length)[3:]:
        for suffix_hashes, suffix_len in [(hashes, hashed_len), (unigram_hashes, 1)][
            : 1 + int(bit)
        ]:
            hashes = hashes[:-suffix_len] * np.uint64(
                pow(_GOLDEN_RATIO_64, suffix_len, 1 << 64)
            )
            hashes += suffix_hashes[hashed_len:]
            hashed_len += suffix_len
    return hashes


def winnow(symbols: RaggedArray, ngram_size: int, window_size: int) -> Segments:
    """Select the minimum-hash n-gram in every window of ``window_size`` symbols, taking the rightmost on ties.

    Selection depends only on window contents, so identical windows select the same n-gram wherever they occur
    (Schleimer, Wilkerson and Aiken, 2003). Positions are offsets into the concatenated sequences.
    """
    ngram_hashes = hash_ngrams(symbols.values, ngram_size)
    minima = (ngram_hashes | 0xFFFFFFFF) - np.arange(len(ngram_hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    start_limits = np.maximum(
        symbols.offsets[1:] - window_size + 1, symbols.offsets[:-1]
    )
    bounds = np.sort(
        np.concatenate(
            [
                np.flatnonzero(minima[1:] != minima[:-1]) + 1,
                symbols.offsets,
                start_limits,
            ]
        )
    )
    start = bounds[:-1][bounds[:-1] < bounds[1:]]
    stop = bounds[1:][bounds[:-1] < bounds[1:]]
    seq_idx = np.searchsorted(symbols.offsets, start, "right") - 1
    is_valid = start < start_limits[seq_idx]
    anchor = (~minima[start[is_valid]] & 0xFFFFFFFF).view(np.int64)
    return Segments(
        seq_idx[is_valid],
        start[is_valid],
        stop[is_valid],
        anchor,
        ngram_hashes[anchor].view(np.int64),
    )
