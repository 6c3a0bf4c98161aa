"""Benchmark contamination detection using approximate string matching.

By the pigeonhole principle, if an item is split into k + 1 pieces, a match with at most k edits contains at least
one piece unchanged. Exact piece matches are found by hashing, and the window around each hit is verified with
Myers' bit-parallel edit distance algorithm.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.scratch import create_app_scratch, working_scratch
from touchline.llm.spans import merge_ranges
from touchline.llm.text import (
    RaggedArray,
    slice_by_size,
    expand_ranges,
    hash_ngrams,
    split_normalized_words,
    mix64,
    slice_texts,
)

_LEAKS_TYPE = "ARRAY<STRUCT<edits: INT, item_id: BIGINT, stop: INT>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"edits": pa.int32(), "item_id": pa.int64(), "stop": pa.int32()})
)

# Number of leading hash bits used by the prefilter, which rejects nearly all hashes before the index lookup.
_PREFILTER_BITS = 22

# Approximate number of hits or window words processed at once. Bounds memory use on repetitive texts.
_MATCH_BUFFER_SIZE = 1 << 17


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``leaks``: the benchmark items that occur in ``text`` with at most ``error_rate`` edits per word.

    An edit inserts, deletes or replaces a word. Words are runs of letters and digits, or single characters in scripts
    without spaces, so case, punctuation and whitespace are ignored. Each leak contains the minimum number of
    ``edits``, the ``item_id`` and ``stop``, the word position where the first such match ends. Leaks are sorted by
    edit distance, then by item id.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.

    There is no minimum item length, so filter out items that are too short to indicate contamination.
    Null and empty items never match.
    Duplicate items count once, and item ids may be null. A null or empty text has no leaks.
    Texts are never truncated, and each row is searched independently, regardless of its id. An empty benchmark
    produces no leaks, and empty input produces an empty result.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must lie in [0, 1)")
    spark = docs.sparkSession
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    num_blocks = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1

    def match_block(block: int) -> Column:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        return _build_leaks_column(spark, block_items, error_rate)

    rows = pack_rows(docs)
    if num_blocks == 1:
        return unpack_rows(rows, leaks=F.sort_array(match_block(0)))

    rows = rows.withColumn(
        "identity", F.struct("row.doc_id", F.xxhash64("row.text").alias("version"))
    )
    with working_scratch(spark) as scratch:
        matches = rows.limit(0).select(
            "identity", F.explode(F.lit(None).cast(_LEAKS_TYPE)).alias("leak")
        )
        for block in range(num_blocks):
            matches = matches.union(
                scratch.store(
                    rows.select("identity", F.explode(match_block(block)).alias("leak"))
                )
            )
        matches = create_app_scratch(spark).store(
            matches.groupBy("identity").agg(F.collect_set("leak").alias("leaks"))
        )
    return unpack_rows(
        rows.join(matches, "identity", "left"),
        leaks="sort_array(coalesce(leaks, array()))",
    )


def _build_leaks_column(
    spark: SparkSession, items: pa.Table, error_rate: float
) -> Column:
    broadcast_items = spark.sparkContext.broadcast(items)

    @F.arrow_udf(_LEAKS_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _BenchmarkMatcher(broadcast_items.value, error_rate)
        for texts in batches:
            yield pa.array(
                [
                    leaks
                    for part in slice_texts(texts)
                    for leaks in matcher.leaks(texts[part])
                ],
                _LEAKS_ARROW_TYPE,
            )

    return search("row.text")


class _PieceIndex(NamedTuple):
    """The distinct pieces of each item, sorted by hash, with their first and last start offsets in the item."""

    hashes: np.ndarray
    items: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


class _BenchmarkMatcher:
    """Matches texts against the piece index of one block of benchmark items."""

    def __init__(self, items: pa.Table, error_rate: float):
        self._ids = items["item_id"].to_pylist()
        self._words = split_normalized_words(items["text"].combine_chunks()).hashes()
        self._lengths = self._words.lengths()
        self._budgets = np.floor(self._lengths * error_rate + 1e-9).astype(np.int64)

        piece_counts = np.where(self._lengths > 0, self._budgets + 1, 0)
        piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        item = piece_indices.owners()
        starts, stops = (
            (piece_indices.values + end) * self._lengths[item] // piece_counts[item]
            for end in (0, 1)
        )
        self._piece_lengths = np.unique(stops - starts).tolist()
        hashes = np.zeros(len(item), np.uint64)
        for length in self._piece_lengths:
            mask = stops - starts == length
            hashes[mask] = hash_ngrams(self._words.values, length)[
                self._words.offsets[item[mask]] + starts[mask]
            ]
        grouped = pa.table({"hash": hashes, "item": item, "start": starts}).group_by(
            ["hash", "item"], use_threads=False
        )
        deduplicated = grouped.aggregate([("start", "min"), ("start", "max")]).sort_by(
            "hash"
        )
        self._pieces = _PieceIndex(
            *(
                deduplicated[name].to_numpy()
                for name in ("hash", "item", "start_min", "start_max")
            )
        )
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> (64 - _PREFILTER_BITS)] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int | None, int]]]:
        """Return, for each text, the edit distance, id and end position of every matching item."""
        words = split_normalized_words(texts).hashes()
        matches = [{} for _ in range(len(texts))]
        for windows in self._stretches(words):
            for text, item, start, stop in self._screened(words, windows).tolist():
                pattern = self._words.values[
                    self._words.offsets[item] : self._words.offsets[item + 1]
                ]
                edits, end = find_closest_match(
                    pattern.tolist(), words.values[start:stop].tolist()
                )
                if edits <= self._budgets[item]:
                    leak = (
                        edits,
                        self._ids[item],
                        start + end - int(words.offsets[text]),
                    )
                    matches[text][item] = min(matches[text].get(item, leak), leak)
        return [list(leaks.values()) for leaks in matches]

    def _hits(self, words: RaggedArray) -> np.ndarray:
        """Return three rows: candidate word positions, and the start and stop of their matches in the piece index."""
        hits = [np.empty((3, 0), np.int64)]
        for length in self._piece_lengths:
            hashes = hash_ngrams(words.values, length)
            positions = np.flatnonzero(
                self._sieve[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
            )
            bounds = (
                np.searchsorted(self._pieces.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            hits.append(np.stack([positions, *bounds]))
        return np.hstack(hits)

    def _stretches(self, words: RaggedArray) -> Iterator[np.ndarray]:
        """Yield batches of candidate windows as (text, item, start, stop) rows, merging overlapping hits."""
        hit_positions, piece_starts, piece_stops = self._hits(words)
        for hit_slice in slice_by_size(piece_stops - piece_starts, _MATCH_BUFFER_SIZE):
            matched_pieces = expand_ranges(
                piece_starts[hit_slice], piece_stops[hit_slice]
            )
            positions = hit_positions[hit_slice][matched_pieces.owners()]
            pieces = matched_pieces.values
            texts = np.searchsorted(words.offsets, positions, "right") - 1
            items = self._pieces.items[pieces]
            starts = np.maximum(
                positions - self._pieces.lasts[pieces] - self._budgets[items],
                words.offsets[texts],
            )
            stops = (
                positions
                - self._pieces.firsts[pieces]
                + self._lengths[items]
                + self._budgets[items]
            )
            pairs, pair_ids = np.unique(texts << 32 | items, return_inverse=True)
            starts, stops = merge_ranges(
                pair_ids << 32 | starts,
                pair_ids << 32 | np.minimum(stops, words.offsets[texts + 1]),
            )
            texts, items = np.divmod(pairs[starts >> 32], 1 << 32)
            windows = np.column_stack(
                [texts, items, starts % (1 << 32), stops % (1 << 32)]
            )
            for window_slice in slice_by_size(
                stops - starts + self._lengths[items], _MATCH_BUFFER_SIZE
            ):
                yield windows[window_slice]

    def _screened(self, words: RaggedArray, windows: np.ndarray) -> np.ndarray:
        """Drop windows that lack more item words than the edit budget allows, since each missing word costs an edit.

        Boilerplate shared by many items causes hits in many uncontaminated texts. This filter removes nearly all of them.
        """
        _, items, starts, stops = windows.T
        item_positions = expand_ranges(
            self._words.offsets[items], self._words.offsets[items + 1]
        )
        window_positions = expand_ranges(starts, stops)
        salts = mix64(np.arange(len(windows), dtype=np.uint64))
        is_present = pc.is_in(
            pa.array(
                self._words.values[item_positions.values]
                ^ salts[item_positions.owners()]
            ),
            pa.array(
                words.values[window_positions.values] ^ salts[window_positions.owners()]
            ),
        )
        return windows[
            RaggedArray(~np.asarray(is_present), item_positions.offsets).sums()
            <= self._budgets[items]
        ]


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to a substring of the text, and where the first such match ends.

    Implements Myers (1999). Each column of the distance matrix is encoded as two bit vectors, which mark its
    positive and negative vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg, edits = full_mask, 0, len(pattern)
    best = (edits, 0)
    for stop, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        edits += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (edits, stop))
        if not edits:
            break
    return best
