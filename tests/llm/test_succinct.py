"""Tests that the FM-index's succinct data structures return the same results as plain arrays."""

import heapq

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm.succinct import (
    BlockMinima,
    HuffmanWaveletTree,
    WaveletTree,
    huffman_code_lengths,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
frequencies = st.lists(st.integers(0, 3) | st.integers(0, 200), min_size=2, max_size=20)


@deterministic_settings
@given(frequencies)
def test_huffman_code_lengths_match_heap_based_optimal_cost(counts):
    heap, total_bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        total_bits += merged
    lengths = huffman_code_lengths(np.array(counts))
    assert lengths @ np.array(counts) == total_bits and (0.5**lengths).sum() == 1


@deterministic_settings
@given(frequencies)
def test_ranks_count_earlier_occurrences(counts):
    sequence = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    tree = HuffmanWaveletTree(sequence, np.array(counts))
    positions = np.arange(len(sequence) + 1)
    symbols = np.arange(len(counts))
    actual = tree.ranks(
        np.repeat(symbols, len(positions)), np.tile(positions, len(symbols))
    )
    assert actual.tolist() == [
        rank for symbol in symbols for rank in (0, *np.cumsum(sequence == symbol))
    ]


def test_wavelet_tree_detects_smaller_value_in_range():
    rng = np.random.default_rng(1)
    sequence, values = rng.integers(0, 90, (2, 500))
    ranges = np.sort(rng.integers(0, 501, (2, 500)), axis=0)
    _, has_smaller = WaveletTree(sequence, 90).narrow(values, ranges)
    assert has_smaller.tolist() == [
        (sequence[start:stop] < value).any()
        for value, start, stop in zip(values, *ranges)
    ]


def test_block_minima_finds_nearest_smaller_value_across_blocks():
    rng = np.random.default_rng(2)
    values = np.pad(np.maximum(13 - rng.geometric(0.5, 40_000), 0), 1).astype(np.uint8)
    positions = rng.integers(0, len(values), 400)
    thresholds = rng.integers(1, 14, 400)
    for step in (1, -1):
        expected = [
            position + step * np.argmax(values[position::step] < threshold)
            for position, threshold in zip(positions, thresholds)
        ]
        assert (
            BlockMinima(values).nearest_below(positions, thresholds, step).tolist()
            == expected
        )
