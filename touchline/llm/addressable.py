"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Each value is split into chunks, least significant first. Level 0 holds the first chunk of every value, level 1 the
second chunk of the values that need one, and so on. A continuation bitmap marks the chunks that have a successor.
A chunk's rank (the number of set bits before it), looked up through a rank directory, is the index of its successor
on the next level (Brisaboa, Ladra and Navarro, 2013).

The binary layout is a sequence of little-endian 64-bit words: the number of levels; each level's chunk width and
chunk count; then, for each level, its bit-packed chunks and, on all but the last, its bitmap and its rank directory,
which has one entry per 512 bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_WORDS_PER_RANK = 8

# Overhead in bits per chunk on every level but the last: one bitmap bit plus the amortized rank directory cost.
_CONTINUATION_BITS = 1 + 1 / _WORDS_PER_RANK


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    bit_length_counts = np.bincount(np.frexp(np.maximum(values, 1))[1], minlength=2)
    num_longer = len(values) - np.cumsum(bit_length_counts)
    max_bits = len(bit_length_counts) - 1
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for start in reversed(range(max_bits)):
        best[start] = min(
            (
                num_longer[start]
                * (stop - start + _CONTINUATION_BITS * (stop < max_bits))
                + cost,
                [stop - start, *widths],
            )
            for stop, (cost, widths) in best.items()
        )
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as directly addressable codes."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level_num, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values & np.uint32((1 << width) - 1), width))
        if level_num < len(widths):
            values = values >> width
            is_continued = values > 0
            bitmap = _as_words(
                np.packbits(is_continued, bitorder="little"),
                _count_rank_entries(len(values)) * _WORDS_PER_RANK,
            )
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _WORDS_PER_RANK)
                .sum(axis=1, dtype=np.uint64)
            )
            sections += [bitmap, np.cumsum(popcounts) - popcounts]
            values = values.compress(is_continued)
    return np.concatenate([np.array(header, "<u8"), *sections], dtype="<u8").tobytes()


class _Level(NamedTuple):
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            8 * len(self.chunks) - 7, "<i8", self.chunks, strides=(1,)
        )
        bit_offsets = indices * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        ).astype(np.uint32)

    def is_continued(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7).astype(np.uint8)
            & 1
        ).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, as its block's directory entry plus a popcount within the block."""
        blocks, bit_offsets = np.divmod(indices, 64 * _WORDS_PER_RANK)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        ).astype(np.uint64)
        words = self.bitmap.reshape(-1, _WORDS_PER_RANK)[blocks]
        popcounts = np.bitwise_count(words) - np.bitwise_count(words >> prefix_lengths)
        return self.directory[blocks].astype(np.int64) + popcounts.sum(
            axis=1, dtype=np.int64
        )


class DirectlyAddressableCodes:
    """Zero-copy reader for encoded integers in a buffer, which may be a memory-mapped file."""

    def __init__(self, words: np.ndarray):
        num_levels = int(words[0])
        level_headers = words[1 : 1 + 2 * num_levels].reshape(-1, 2).tolist()
        words = words[1 + 2 * num_levels :]
        self._count = level_headers[0][1]
        self._levels = []
        for level_num, (width, count) in enumerate(level_headers, 1):
            num_blocks = _count_rank_entries(count) if level_num < num_levels else 0
            *sections, words = np.split(
                words,
                np.cumsum(
                    [
                        _count_chunk_words(count, width),
                        num_blocks * _WORDS_PER_RANK,
                        num_blocks,
                    ]
                ),
            )
            self._levels.append(_Level(width, *sections))

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at arbitrary indices. Each costs one chunk read and one rank query per level it spans."""
        return self._read(np.asarray(indices, np.int64), are_consecutive=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``. Their chunks are contiguous, so one rank query per level is enough."""
        return self._read(np.arange(start, stop), are_consecutive=True)

    def _read(
        self, indices: np.ndarray, are_consecutive: bool, depth: int = 0
    ) -> np.ndarray:
        if (
            depth == 0
            and len(indices)
            and not 0 <= indices.min() <= indices.max() < len(self)
        ):
            raise IndexError(f"There are only {len(self)} numbers")
        level = self._levels[depth]
        values = level.chunks_at(indices)
        if len(indices) and depth + 1 < len(self._levels):
            continued = np.flatnonzero(level.is_continued(indices))
            next_indices = (
                level.rank(indices[:1]) + np.arange(len(continued))
                if are_consecutive
                else level.rank(indices[continued])
            )
            values[continued] |= (
                self._read(next_indices, are_consecutive, depth + 1) << level.width
            )
        return values


def _count_rank_entries(num_chunks: int) -> int:
    return num_chunks // (64 * _WORDS_PER_RANK) + 1


def _count_chunk_words(num_chunks: int, width: int) -> int:
    """Return the number of words needed to store the chunks, packed in groups of eight.

    Includes one padding word so that the last chunk can be read with a full 64-bit load.
    """
    return -(-(-(-num_chunks // 8) * width) // 8) + 1


def _as_words(data: np.ndarray, num_words: int) -> np.ndarray:
    return np.pad(data, (0, 8 * num_words - len(data))).view("<u8")


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the chunks. Each group of eight fills exactly ``width`` bytes, so packing is vectorized across groups."""
    groups = np.pad(chunks, (0, 8 + -len(chunks) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width + 8), np.uint8)
    for index in range(8):
        byte_offset, shift = divmod(index * width, 8)
        word_view = np.ndarray(
            len(packed), "<u8", packed, byte_offset, packed.strides[:1]
        )
        word_view |= groups[:, index].astype(np.uint64) << np.uint64(shift)
    return _as_words(
        packed[:-1, :width].ravel(), _count_chunk_words(len(chunks), width)
    )
