"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np

from tests.llm.corpus import Doc


def sliding_windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def covered_positions(starts: Iterable[int], width: int) -> set[int]:
    positions, prev_end = set(), 0
    for start in starts:
        positions.update(range(max(start, prev_end), start + width))
        prev_end = start + width
    return positions


def repeated_bytes(docs: Sequence[Doc], width: int) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed span count, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, width)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        removed = covered_positions(
            (
                start
                for start, window in enumerate(sliding_windows(text, width))
                if counts[hash(window)] > 1
            ),
            width,
        )
        kept_bytes = bytes(byte for pos, byte in enumerate(text) if pos not in removed)
        results.append(
            (
                doc_id,
                len(text),
                len(removed),
                sum(pos - 1 not in removed for pos in removed),
                kept_bytes,
            )
        )
    return results


def repeated_passages(docs: Sequence[Doc], width: int) -> list[tuple]:
    """Return (id, word count, removed word count, remaining words joined by spaces) for each document."""
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in docs
    ]
    min_id_by_window = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for window in sliding_windows(words, width):
            min_id_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, words in tokenized_docs:
        windows = [] if doc_id is None else sliding_windows(words, width)
        removed = covered_positions(
            (
                start
                for start, window in enumerate(windows)
                if min_id_by_window[window] < doc_id
            ),
            width,
        )
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), kept_text))
    return results


def repeated_lines(docs: Sequence[Doc], width: int) -> list[tuple]:
    """Return (id, non-blank line count, removed line count, remaining text) for each document.

    Different texts with the same id must not share a window of lines.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: doc[0] or 0):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for window in sliding_windows(
            non_blank_lines if doc_id is not None else [], width
        ):
            line_numbers, content = zip(*window)
            removed.update(line_numbers if content in seen else ())
            seen.add(content)
        kept_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(non_blank_lines),
            len(removed),
            None if text is None else kept_text,
        )
    return [results[doc] for doc in docs]


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def near_duplicates(docs: Sequence[Doc], shingle_words: int) -> list[tuple]:
    """Return (id, shingle count, component id, kept flag) for each document, at a Jaccard threshold of 0.8."""
    tokenized_docs = [tuple((text or "").encode().lower().split()) for _, text in docs]
    shingle_sets = [
        set(sliding_windows(words, shingle_words) or [words]) - {()}
        for words in tokenized_docs
    ]
    rows_by_shingle = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            rows_by_shingle[shingle].append(row)
    overlaps = Counter(
        pair for rows in rows_by_shingle.values() for pair in combinations(rows, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in docs]
    component_ids = min_component_ids(ids, edges)
    return [
        (ids[row], len(shingle_sets[row]), min_id, ids[row] == min_id)
        for row, min_id in enumerate(component_ids)
    ]


def similar_vectors(rows: Sequence[tuple], threshold: float) -> list[tuple]:
    """Return (id, neighbor count, component id, kept flag) for each (id, vector, label) row."""
    rows_by_label_and_dim = defaultdict(list)
    for row, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            rows_by_label_and_dim[label, len(vector)].append(row)
    edges = []
    for members in rows_by_label_and_dim.values():
        vectors = np.array([rows[row][1] for row in members])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        edges += [
            (members[a], members[b])
            for a, b in np.argwhere(vectors @ vectors.T >= threshold)
            if a != b
        ]
    ids = [row[0] for row in rows]
    degrees = Counter(src for src, _ in edges)
    return [
        (ids[row], degrees[row], min_id, ids[row] == min_id)
        for row, min_id in enumerate(min_component_ids(ids, edges))
    ]


def closest_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any substring of the text, and the first such match's end."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for stop, text_token in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_token != text_token),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], stop))
    return best


def apply_infilling(
    doc: Doc, fim_percent: int = 50, suffix_first_percent: int = 80, seed: int = 42
) -> tuple:
    """Apply the fill-in-the-middle (FIM) transform to a document.

    Return (id, transformed text, format, token count, prefix length, middle length), with lengths in characters.
    """
    doc_id, text = doc
    tokens = re.findall(
        r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text or ""
    )
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or hashes[2] % 100 >= fim_percent
    ):
        return doc_id, text, "plain", len(tokens), None, None
    middle_start, middle_end = sorted(value % (len(tokens) + 1) for value in hashes[:2])
    prefix, middle, suffix = (
        "".join(part)
        for part in (
            tokens[:middle_start],
            tokens[middle_start:middle_end],
            tokens[middle_end:],
        )
    )
    fim_format = "spm" if hashes[3] % 100 < suffix_first_percent else "psm"
    context = (
        f"<S>{suffix}<P>{prefix}" if fim_format == "spm" else f"<P>{prefix}<S>{suffix}"
    )
    return (
        doc_id,
        f"{context}<M>{middle}",
        fim_format,
        len(tokens),
        len(prefix),
        len(middle),
    )


def product_quantize(
    vectors: Sequence[Sequence[float]],
    num_subspaces: int,
    num_centroids: int,
    num_iterations: int,
) -> tuple[list, list]:
    """Return each vector's (code, squared error) and the codebooks, using exhaustive search.

    The codebooks are initialized from the first ``num_centroids`` vectors.
    """
    width = len(vectors[0]) // num_subspaces
    codes, errors, codebooks = [b""] * len(vectors), [0] * len(vectors), []
    for subspace in range(num_subspaces):
        points = [
            [math.floor(256 * x) for x in vector[subspace * width :][:width]]
            for vector in vectors
        ]
        codebook = points[:num_centroids]
        for remaining in range(num_iterations, -1, -1):
            nearest = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
                    for index, centroid in enumerate(codebook)
                )
                for point in points
            ]
            for index in range(len(codebook) if remaining else 0):
                if cluster := [
                    point
                    for point, (_, assigned) in zip(points, nearest)
                    if assigned == index
                ]:
                    codebook[index] = [
                        sum(column) // len(cluster) for column in zip(*cluster)
                    ]
        codes = [code + bytes([index]) for code, (_, index) in zip(codes, nearest)]
        errors = [error + distance for error, (distance, _) in zip(errors, nearest)]
        codebooks.append(codebook)
    return list(zip(codes, errors)), codebooks
