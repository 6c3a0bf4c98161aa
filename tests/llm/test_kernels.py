"""The algorithms that run inside tasks, against their definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from touchline.llm.boosting import BoostedTrees, IsotonicCalibrator
from touchline.llm.cells import VoronoiCells
from touchline.llm.decontamination import find_closest_match
from touchline.llm.embedding_dedup import GraphSearch, tune_beam_width
from touchline.llm.fm_index import FMIndex
from touchline.llm.hnsw import HNSWIndex
from touchline.llm.minhash import compute_shingle_sets
from touchline.llm.text import (
    RaggedArray,
    lengths_to_offsets,
    split_words,
    text_bytes,
    winnow,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts_strategy = st.lists(
    st.none() | st.text("abAé \n\t\0\xa0", max_size=40), max_size=6
)
sequences_strategy = st.lists(
    st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=4
)


def make_ragged(lists):
    return RaggedArray(
        np.array([value for own in lists for value in own], np.int64),
        lengths_to_offsets(list(map(len, lists))),
    )


@deterministic_settings
@given(texts_strategy)
def test_words_hash_alike_exactly_when_they_are_equal(column):
    words = split_words(pa.array(["cut off", *column], pa.string())[1:])
    expected = [(text or "").encode().split() for text in column]
    spellings = words.spellings().to_pylist()
    hashes = words.hashes()
    assert spellings == [word for own in expected for word in own]
    assert hashes.lengths().tolist() == list(map(len, expected))
    assert (
        len(set(zip(spellings, hashes.values)))
        == len(set(spellings))
        == len(set(hashes.values))
    )


@deterministic_settings
@given(texts_strategy, st.integers(1, 4))
def test_shingle_sets_have_the_right_size(column, length):
    expected = brute_force.near_duplicates(list(enumerate(column)), length)
    assert compute_shingle_sets(
        pa.array(column, pa.string()), length
    ).lengths().tolist() == [row[1] for row in expected]


@deterministic_settings
@given(texts_strategy, st.integers(1, 3), st.integers(0, 6))
def test_every_window_chooses_one_anchor_by_its_content(column, gram, spare):
    data = text_bytes(pa.array(column, pa.string()))
    choices, seen = {}, 0
    for owner, start, stop, anchor, _ in zip(*winnow(data, gram, gram + spare)):
        assert (
            data.offsets[owner] <= start
            and stop - 1 + gram + spare <= data.offsets[owner + 1]
        )
        for place in range(start, stop):
            window = data.values[place : place + gram + spare].tobytes()
            assert (
                0
                <= choices.setdefault(window, anchor - place)
                == anchor - place
                <= spare
            )
            seen += 1
    assert seen == np.maximum(data.lengths() - gram - spare + 1, 0).sum()


@deterministic_settings
@given(
    sequences_strategy,
    st.lists(st.integers(-1, 2), max_size=30),
    st.integers(0, 3),
    st.integers(1, 9),
)
def test_matching_statistics_count_only_earlier_documents(
    documents, motif, passage_id, depth
):
    ids = np.arange(len(documents)) // 2 * 2
    passage = motif * 12
    known = {
        tuple(window)
        for document, own in zip(documents, ids)
        for width in range(1, depth + 1)
        for window in brute_force.sliding_windows(document, width)
        if own < passage_id
    }
    expected = [
        sum(
            tuple(passage[start:stop]) in known
            for stop in range(start + 1, min(start + depth, len(passage)) + 1)
        )
        for start in range(len(passage))
    ]
    index = FMIndex(make_ragged(documents), ids, 3, depth)
    assert (
        index.matching_statistics(
            make_ragged([passage]), np.array([passage_id])
        ).tolist()
        == expected
    )


@deterministic_settings
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=20),
    st.integers(1, 5),
    st.lists(st.integers(0, 3)),
)
def test_bit_parallel_distance_equals_the_table(motif, repeats, text):
    assert find_closest_match(
        motif * repeats, text * repeats
    ) == brute_force.closest_match(motif * repeats, text * repeats)


def test_the_audit_widens_a_beam_that_misses_links():
    vectors = np.random.default_rng(1).standard_normal((1500, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = HNSWIndex.build(vectors, degree=6, beam=20)
    assert [len(layer) for layer in graph.layers] == [1500, 250, 41, 6]

    def recall(beam):
        return np.mean(
            [
                node in found
                for node, found in enumerate(graph.within(vectors, 0.98, beam))
            ]
        )

    assert recall(1) < 0.9
    assert recall(tune_beam_width(graph, vectors, GraphSearch(first_beam=1))) > 0.98


def test_boosted_trees_learn_an_interaction():
    inputs = np.random.default_rng(2).random((3000, 4))
    labels = ((inputs[:, 0] > 0.3) ^ (inputs[:, 2] > 0.6)).astype(float)
    trees = BoostedTrees.fit(inputs[:2000], labels[:2000])
    assert np.mean((trees.margins(inputs[2000:]) > 0) == labels[2000:]) > 0.97


def test_isotonic_regression_pools_violators_and_ties():
    fitted = IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 3, 4, 6]), np.array([0.0, 1, 0, 1, 0, 1])
    )
    assert fitted(np.array([0.0, 2, 4, 5, 9])).tolist() == [0, 0.5, 0.5, 0.75, 1]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 8), st.booleans()), min_size=1, max_size=30))
def test_isotonic_regression_equals_the_greatest_of_the_least_means(points):
    scores, labels = np.array(points, float).T
    fitted = IsotonicCalibrator.fit(scores, labels)
    for score in set(scores):
        lows, highs = set(scores[scores <= score]), set(scores[scores >= score])
        expected = max(
            min(labels[(scores >= low) & (scores <= high)].mean() for high in highs)
            for low in lows
        )
        assert np.isclose(fitted(score), expected)


def test_boosted_trees_equal_those_grown_by_trying_every_split():
    generator = np.random.default_rng(4)
    inputs = generator.integers(0, 9, (400, 3)).astype(float)
    labels = (inputs[:, 0] * inputs[:, 1] + generator.normal(0, 12, 400) > 18).astype(
        float
    )

    def steps(rows, slopes, curvatures, depth):
        def worth(side):
            return slopes[side].sum() ** 2 / (curvatures[side].sum() + 1)

        if not depth:
            return rows * slopes[rows].sum() / (curvatures[rows].sum() + 1)
        splits = [
            (rows & (column <= cut), rows & (column > cut))
            for column in inputs.T
            for cut in range(9)
        ]
        best = max(splits, key=lambda sides: sum(map(worth, sides)))
        return sum(steps(side, slopes, curvatures, depth - 1) for side in best)

    margins = np.full(400, np.log((labels.sum() + 0.5) / (400.5 - labels.sum())))
    for _ in range(8):
        chances = 1 / (1 + np.exp(-margins))
        margins += 0.2 * steps(
            np.ones(400, bool), labels - chances, chances * (1 - chances), 3
        )
    assert np.allclose(
        BoostedTrees.fit(inputs, labels, trees=8).margins(inputs), margins
    )


def test_of_two_linked_vectors_in_different_cells_one_borders_on_the_other_cell():
    vectors = np.random.default_rng(3).standard_normal((3000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cells, borders = VoronoiCells(vectors[[0, *range(40)]], 0.98).of(vectors)
    ones, others = np.nonzero((vectors @ vectors.T >= 0.98) & (cells[:, None] != cells))
    assert (
        len(ones) > 1000
        and (borders[ones, cells[others]] | borders[others, cells[ones]]).all()
    )
    assert borders.sum(axis=1).mean() < 2
