"""Gradient-boosted trees and isotonic calibration for a classifier's bounded training sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from touchline.llm.training import sigmoid

_BINS, _SHRINKAGE, _RIDGE = 64, 0.2, 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node ``n`` has left child ``2n + 1`` and right child ``2n + 2``. Values above the split threshold go right.
    """

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3
    ) -> BoostedTrees:
        """Fit the ensemble by Newton boosting on the logistic loss, with histogram-based split finding."""
        edges = [_compute_bin_edges(column) for column in inputs.T]
        bins = np.column_stack(
            [
                np.searchsorted(col_edges, col)
                for col_edges, col in zip(edges, inputs.T, strict=True)
            ]
        )
        base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins = np.full(len(labels), base)
        fitted_trees = []
        for _ in range(trees):
            probs = sigmoid(margins)
            features, split_bins, leaves, leaf_ids = _grow_tree(
                bins, labels - probs, probs * (1 - probs), depth
            )
            fitted_trees.append(
                (features, np.array(edges)[features, split_bins], leaves)
            )
            margins += leaves[leaf_ids]
        return cls(base, *map(np.array, zip(*fitted_trees, strict=True)))

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(inputs), len(tree_ids)), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(inputs, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_ids, nodes])
        return self.base + self.leaves[tree_ids, nodes - num_splits].sum(axis=1)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges, placed midway between observed values. Unused bins are padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = np.quantile(
            midpoints, np.linspace(0, 1, _BINS - 1), method="nearest"
        )
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level.

    Returns each split's feature, the last bin on its left side, the leaf values, and each row's leaf index.
    """
    num_rows, num_features = bins.shape
    nodes = np.zeros(num_rows, np.int64)
    features = []
    split_bins = []
    for level in range(depth):
        shape = (1 << level, num_features, _BINS)
        hist_indices = (
            (nodes[:, None] * num_features + np.arange(num_features)) * _BINS + bins
        ).ravel()
        cum_residual, cum_hessian = (
            np.bincount(hist_indices, np.repeat(values, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gains = cum_residual**2 / (cum_hessian + _RIDGE)
        gains += (cum_residual[:, :, -1:] - cum_residual) ** 2 / (
            cum_hessian[:, :, -1:] - cum_hessian + _RIDGE
        )
        feature, split_bin = np.divmod(
            gains.reshape(shape[0], -1).argmax(axis=1), _BINS
        )
        features.extend(feature)
        split_bins.extend(split_bin)
        nodes = 2 * nodes + (
            bins[np.arange(num_rows), feature[nodes]] > split_bin[nodes]
        )
    leaves = (
        _SHRINKAGE
        * np.bincount(nodes, residuals, 1 << depth)
        / (np.bincount(nodes, hessians, 1 << depth) + _RIDGE)
    )
    return np.array(features), np.array(split_bins), leaves, nodes


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear map from scores to frequencies, constant outside the fitted range."""

    scores: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit a least-squares isotonic regression with the pool adjacent violators algorithm (PAVA)."""
        values, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for high, positives, count in zip(
            values, np.bincount(inverse, labels), counts, strict=True
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((low, high, positives, count))
        table = np.array(pools)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.frequencies)
