"""A compressed per-shard FM-index (Ferragina and Manzini, 2000) with vectorized search over many passages."""

from __future__ import annotations

import numpy as np

from touchline.llm.succinct import BlockMinima, HuffmanWaveletTree, WaveletTree
from touchline.llm.text import RaggedArray, expand_ranges

# Passages are split into chunks of this many symbols and searched in lockstep, so long ones do not become stragglers.
_CHUNK_SIZE = 160

_SEPARATOR, _UNKNOWN, _FIRST_SYMBOL = 0, 1, 2


class FMIndex:
    """Finds substrings of a passage that occur in documents with smaller ids, without storing the text or suffix array.

    Symbols are integers in ``[0, alphabet_size)``. Match lengths are exact up to ``depth``.
    """

    def __init__(
        self, documents: RaggedArray, ids: np.ndarray, alphabet_size: int, depth: int
    ):
        text = np.insert(
            documents.values + _FIRST_SYMBOL, documents.offsets[1:], _SEPARATOR
        )
        suffix_array, lcp = _build_suffix_array(text, depth)
        self._size, self._depth = len(text), depth

        counts = np.bincount(text, minlength=alphabet_size + _FIRST_SYMBOL)
        self._preceding = HuffmanWaveletTree(text[suffix_array - 1], counts)
        self._first_rows = (np.cumsum(counts) - counts).astype(np.int32)

        self._ids, id_ranks = np.unique(ids, return_inverse=True)
        self._ages = WaveletTree(
            np.repeat(id_ranks.astype(np.int32), documents.lengths() + 1)[suffix_array],
            len(self._ids),
        )
        self._shared = BlockMinima(lcp)

    def matching_statistics(self, passages: RaggedArray, ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each position, among documents with a smaller id.

        Lengths are capped at ``depth``. The symbol -1 never matches.
        """
        symbols = np.where(
            passages.values < 0, _UNKNOWN, passages.values + _FIRST_SYMBOL
        )
        statistics = np.zeros(len(symbols), np.int32)
        chunk_counts = -(-passages.lengths() // _CHUNK_SIZE)
        chunks = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        passage = chunks.owners()
        start = passages.offsets[passage] + chunks.values * _CHUNK_SIZE
        pos = (
            np.minimum(
                start + _CHUNK_SIZE + self._depth - 1, passages.offsets[passage + 1]
            )
            - 1
        )
        id_rank = np.searchsorted(self._ids, ids)[passage]
        length = np.zeros(len(start), np.int64)
        intervals = np.stack([length, length + self._size])

        while len(pos):
            extended, found = self._extend(symbols[pos], intervals, id_rank)
            is_done = found | (length == 0)
            intervals = np.where(found, extended, intervals)
            length = length + found
            intervals[:, ~is_done], length[~is_done] = self._shorten(
                intervals[:, ~is_done]
            )
            found_in_chunk = found & (pos < start + _CHUNK_SIZE)
            statistics[pos[found_in_chunk]] = np.minimum(
                length[found_in_chunk], self._depth
            )
            pos = pos - is_done
            active = pos >= start
            pos = pos[active]
            start = start[active]
            id_rank = id_rank[active]
            length = length[active]
            intervals = intervals[:, active]
        return statistics

    def _extend(
        self, symbols: np.ndarray, intervals: np.ndarray, id_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step. Return the new intervals and whether each includes a document with a smaller id."""
        extended = self._first_rows[symbols] + self._preceding.ranks(symbols, intervals)
        return extended, self._ages.narrow(id_ranks, extended)[1]

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval and length of each match's longest prefix that occurs more often than the match."""
        length = self._shared[intervals].max(axis=0)
        limit = np.maximum(length, 1)
        parent_intervals = [
            self._shared.nearest_below(intervals[0], limit, -1),
            self._shared.nearest_below(intervals[1], limit, 1),
        ]
        return np.where(length > 0, parent_intervals, [[0], [self._size]]), length


def _build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the longest common prefix (LCP) array capped at ``depth``.

    Each separator is treated as a unique symbol, so matches never cross document boundaries.
    """
    suffix_array = np.arange(len(text))
    ranks = np.zeros(len(text), np.int32)
    tied = suffix_array.copy()
    keys = np.where(text == _SEPARATOR, suffix_array - len(text), text)
    rank_history, length = [], 1
    while len(tied):
        sort_order = np.argsort(keys)
        positions = suffix_array[tied][sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied], ranks[positions] = positions, np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        if length <= depth:
            rank_history.append((length, ranks.copy()))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions].astype(np.int64) << 32 | ranks[positions + length]
        length *= 2

    lcp = np.zeros(len(text) - 1, np.int32)
    for length, ranks in reversed(rank_history):
        lcp[ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]] += length
    return suffix_array, np.pad(np.minimum(lcp, depth), 1).astype(
        np.min_scalar_type(depth)
    )
