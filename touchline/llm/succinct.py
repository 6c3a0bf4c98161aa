"""Succinct data structures used to build an FM-index. All queries are vectorized over NumPy arrays."""

from __future__ import annotations

import numpy as np

_BLOCK_SIZE = 32


class _WaveletLevel:
    """One bit vector of a wavelet matrix, where all zeros precede all ones on the next level."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self._zeros = len(bits) - int(np.count_nonzero(bits))

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its left (0-bit) and right (1-bit) child positions on the next level."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        rank1 = self._ones_before[word_idx].astype(np.int64) + np.bitwise_count(
            self._words[word_idx] & mask
        )
        return positions - rank1, self._zeros + rank1


class WaveletTree:
    """An order-preserving wavelet tree over an integer sequence, with one bit vector per bit position."""

    def __init__(self, values: np.ndarray, max_value: int):
        self._levels = []
        for shift in reversed(range(max_value.bit_length())):
            bits = (values >> shift & 1).astype(bool)
            self._levels.append((shift, _WaveletLevel(bits)))
            values = _partition_by_bit(values, bits)

    def narrow(
        self, values: np.ndarray, ranges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse from each range, a (start, stop) column of ``ranges``, down to the leaf for its value.

        Returns the leaf-level range of the value's occurrences, and whether the input range has a smaller value.
        """
        has_smaller = np.zeros(len(values), bool)
        for shift, level in self._levels:
            left, right = level.children(ranges)
            goes_right = (values >> shift & 1).astype(bool)
            has_smaller |= goes_right & (left[0] < left[1])
            ranges = np.where(goes_right, right, left)
        return ranges, has_smaller


class HuffmanWaveletTree:
    """A wavelet tree in which frequent symbols have short paths (Claude, Navarro and Ordóñez, 2015).

    Its bit vectors take less than one bit per symbol above the sequence's entropy. ``counts`` holds the frequency
    of each symbol in the alphabet and must have at least two entries.
    """

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        self._lengths = huffman_code_lengths(counts)
        self._codes = np.zeros(
            len(counts), np.min_scalar_type((1 << int(self._lengths.max())) - 1)
        )
        # Assign leaves to the last nodes of each level, so completed codes can be truncated from the next level.
        nodes, leaf_counts = np.zeros(1, np.int64), []
        for depth in range(self._lengths.max()):
            leaves = np.flatnonzero(self._lengths == depth + 1)
            nodes, self._codes[leaves] = np.split(
                np.append(nodes, nodes | 1 << depth), [2 * len(nodes) - len(leaves)]
            )
            leaf_counts.append(counts[leaves].sum())

        self._levels, codes = [], self._codes[symbols]
        for depth, count in enumerate(leaf_counts):
            bits = (codes >> depth & 1).astype(bool)
            self._levels.append(_WaveletLevel(bits))
            codes = _partition_by_bit(codes, bits)[: len(codes) - count]
        self._leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros(len(counts), np.int64)
        ).astype(np.int32)

    def ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in the matching column of ``positions``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(self._lengths[symbols], kind="stable")
        codes = self._codes[symbols[order]]
        cursors = positions.take(order, axis=-1)
        active_starts = np.cumsum(np.bincount(self._lengths[symbols]))[:-1]
        for depth, start in enumerate(active_starts):
            left, right = self._levels[depth].children(cursors[..., start:])
            cursors[..., start:] = np.where(codes[start:] >> depth & 1, right, left)
        leaf_positions = np.empty_like(positions)
        leaf_positions[..., order] = cursors
        return leaf_positions


class BlockMinima:
    """An array of small integers with a hierarchy of block minima, for nearest-smaller-value queries."""

    def __init__(self, values: np.ndarray):
        self._levels: list[np.ndarray] = []
        while not self._levels or len(values) > 1:
            self._levels.append(
                np.pad(values, (0, -len(values) % _BLOCK_SIZE), "edge").reshape(
                    -1, _BLOCK_SIZE
                )
            )
            values = self._levels[-1].min(axis=1)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._levels[0].ravel()[positions]

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int, level: int = 0
    ) -> np.ndarray:
        """Return the index of the first value below each limit, searching from the given position (inclusive).

        ``step`` is the search direction (1 or -1). A match must exist.
        """
        blocks = self._levels[level]
        offsets = np.arange(_BLOCK_SIZE, dtype=np.int8)
        block, offset = np.divmod(positions, _BLOCK_SIZE)
        is_below = (blocks[block] < limits[:, None]) & (
            offsets * step >= offset.astype(np.int8)[:, None] * step
        )
        misses = np.flatnonzero(~is_below.any(axis=1))
        if len(misses):
            block[misses] = self.nearest_below(
                block[misses] + step, limits[misses], step, level + 1
            )
            is_below[misses] = blocks[block[misses]] < limits[misses, None]
        return block * _BLOCK_SIZE + offsets[::step][is_below[:, ::step].argmax(axis=1)]


def huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute the Huffman code length of each symbol.

    Each pass pairs up all nodes whose weight is at most the sum of the two smallest weights.
    """
    weights = counts
    nodes = np.arange(len(counts))
    merges = []
    n_nodes = len(counts)
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        weights, nodes = weights[order], nodes[order]
        n_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        parents = n_nodes + np.arange(n_paired // 2)
        merges.append((nodes[:n_paired], parents))
        weights = np.append(
            weights[n_paired:], weights[:n_paired:2] + weights[1:n_paired:2]
        )
        nodes = np.append(nodes[n_paired:], parents)
        n_nodes = n_nodes + len(parents)
    depths = np.zeros(n_nodes, np.uint8)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents], 2) + 1
    return depths[: len(counts)].copy()


def _partition_by_bit(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return np.concatenate([values.compress(~bits), values.compress(bits)])
