"""Non-negative positive-unlabelled (nnPU) risk minimisation for logistic regression (Kiryo et al., 2017).

The negative-class risk is estimated as the loss of labelling every document negative, minus the positives'
contribution. This unbiased estimate is clipped at zero. With logistic loss, the total risk is then the maximum of two
convex functions, so Newton's method converges in about ten passes over the unlabelled rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from touchline.llm.training import sigmoid

# Convergence threshold on the predicted decrease in risk per step.
_TOLERANCE = 1e-6


class TaylorExpansion(NamedTuple):
    """A second-order Taylor expansion: value, gradient (``slope``) and Hessian (``curvature``)."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, flat: np.ndarray) -> TaylorExpansion:
        """Unpack a flat array containing the value, gradient and Hessian, in that order."""
        dim = int(np.sqrt(len(flat)))
        return cls(flat[0], flat[1 : dim + 1], flat[dim + 1 :].reshape(dim, dim))

    def after(self, step: np.ndarray) -> float:
        """Evaluate the quadratic approximation at ``step``."""
        return self.value + self.slope @ step + step @ self.curvature @ step / 2


def negative_class_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total logistic loss of rows labelled negative as a flat :class:`TaylorExpansion`, additive across batches."""
    logits = features @ weights
    probabilities = sigmoid(logits)
    hessian = features.T * (probabilities * (1 - probabilities)) @ features
    return np.concatenate(
        [[np.logaddexp(0, logits).sum()], probabilities @ features, hessian.ravel()]
    )


def minimise_risk(
    positives: np.ndarray,
    unlabelled_loss: Callable[[np.ndarray], np.ndarray],
    prior: float,
    initial_weights: np.ndarray,
    decay: float,
) -> np.ndarray:
    """Minimise the risk with L2 regularisation towards ``initial_weights``. Only the first weight may be negative.

    ``unlabelled_loss`` returns the mean of :func:`negative_class_loss` over the unlabelled rows.
    """

    def evaluate_branches(weights: np.ndarray) -> np.ndarray:
        delta = weights - initial_weights
        penalty = decay * np.concatenate(
            [[delta @ delta / 2], delta, np.eye(len(delta)).ravel()]
        )
        positive_risk = (
            prior * negative_class_loss(-positives, weights) / len(positives) + penalty
        )
        negative_risk = unlabelled_loss(weights) - prior * negative_class_loss(
            positives, weights
        ) / len(positives)
        return np.array([positive_risk, positive_risk + negative_risk])

    weights, current = initial_weights, evaluate_branches(initial_weights)
    while True:
        risk, step = current[:, 0].max(), _newton_step(
            current, np.append(-np.inf, -weights[1:])
        )
        predicted_decrease = risk - max(
            TaylorExpansion.of(branch).after(step) for branch in current
        )
        while (
            predicted_decrease > _TOLERANCE
            and (candidate := evaluate_branches(weights + step))[:, 0].max()
            > risk - predicted_decrease / 10
        ):
            step, predicted_decrease = step / 2, predicted_decrease / 2
        if predicted_decrease <= _TOLERANCE:
            return weights
        weights, current = weights + step, candidate


def _newton_step(branches: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
    """Find the step that minimises the maximum of two expansions by bisecting for the mixing weight that equalises them."""
    low, high = 0.0, 1.0
    for _ in range(30):
        alpha = (low + high) / 2
        step = _solve_bounded_quadratic(
            TaylorExpansion.of(np.array([1 - alpha, alpha]) @ branches), lower_bounds
        )
        first_value, second_value = (
            TaylorExpansion.of(branch).after(step) for branch in branches
        )
        low, high = (alpha, high) if second_value > first_value else (low, alpha)
    return step


def _solve_bounded_quadratic(
    quadratic: TaylorExpansion, lower_bounds: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic subject to lower bounds. Pivoting on the first violation (Murty's rule) ensures termination."""
    is_active = lower_bounds >= 0
    while True:
        step = np.where(is_active, lower_bounds, 0)
        is_free = ~is_active
        step[is_free] = np.linalg.solve(
            quadratic.curvature[is_free][:, is_free],
            -(quadratic.slope + quadratic.curvature @ step)[is_free],
        )
        violations = np.flatnonzero(
            np.where(
                is_active,
                quadratic.slope + quadratic.curvature @ step,
                step - lower_bounds,
            )
            < -1e-10
        )
        if not len(violations):
            return np.maximum(step, lower_bounds)
        is_active[violations[0]] ^= True
