"""A dual lower bound on the training objective, reusing sums the solver has already computed.

The per-row gradient coefficients ``alpha`` form a feasible dual point once both classes are scaled
to the same total. Any convex combination of such points is also feasible, and its dual objective
``mean(alpha) - |mean(alpha * y * x)|^2 / (2 * reg)`` never exceeds the primal minimum.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from pairmargin.training.probes import HingeSums

_MAX_RETAINED_POINTS = 24
_PAIRWISE_UPDATES_PER_POINT = 8


class DualLowerBound:
    """Tracks the best dual objective value found so far."""

    def __init__(self) -> None:
        self._recent: list[np.ndarray] = []
        self._mixtures: list[tuple[float, float]] = []

    def raise_by(
        self, evaluations: Iterable[tuple[HingeSums, np.ndarray]], reg: float
    ) -> None:
        """Tighten the bound with the best convex combination of new and recent points for ``reg``.

        Each evaluation includes the outliers' mean gradient contribution per class. These nearly
        cancel, so the classes are balanced by scaling only the non-outlier rows.
        """
        for sums, outlier_grads in evaluations:
            class_grads = (
                np.stack([sums.positive_pull, sums.negative_pull]) / sums.n_rows
            )
            alpha_totals = class_grads[:, -1] + outlier_grads[:, -1]
            dominant_class = alpha_totals.argmax()
            imbalance = np.ptp(alpha_totals)
            if imbalance < class_grads[dominant_class, -1]:
                class_grads[dominant_class] *= (
                    1 - imbalance / class_grads[dominant_class, -1]
                )
                positive_grad, negative_grad = class_grads + outlier_grads
                self._recent.append(
                    np.append(
                        (positive_grad - negative_grad)[:-1], 2 * alpha_totals.min()
                    )
                )
        if not self._recent or not reg:
            return
        dual_points = np.array([np.zeros_like(self._recent[0]), *self._recent])
        grads = dual_points[:, :-1]
        alpha_totals = dual_points[:, -1]
        best_point = (
            _solve_simplex_qp(alpha_totals, grads @ grads.T / reg) @ dual_points
        )
        self._recent = [*self._recent[-_MAX_RETAINED_POINTS:], best_point]
        self._mixtures.append((best_point[-1], best_point[:-1] @ best_point[:-1]))

    def at(self, reg: float) -> float:
        dual_values = [
            alpha_total - squared_norm / (2 * reg)
            for alpha_total, squared_norm in self._mixtures
            if reg
        ]
        return max([0.0, *dual_values])


def _solve_simplex_qp(linear_term: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Return simplex weights that approximately maximise ``linear_term @ w - w @ gram @ w / 2``.

    Uses greedy pairwise (SMO-style) updates: each iteration moves weight between the two points
    that improve the objective most.
    """
    weights = np.zeros(len(linear_term))
    weights[np.argmax(linear_term - gram.diagonal() / 2)] = 1.0
    squared_distances = np.maximum(
        gram.diagonal()[:, None] + gram.diagonal() - 2 * gram, 1e-30
    )
    for _ in range(_PAIRWISE_UPDATES_PER_POINT * len(linear_term)):
        gradient = linear_term - gram @ weights
        gradient_diffs = gradient[:, None] - gradient
        step_sizes = np.clip(gradient_diffs / squared_distances, 0, weights)
        improvements = step_sizes * (
            gradient_diffs - step_sizes * squared_distances / 2
        )
        target, source = np.unravel_index(improvements.argmax(), improvements.shape)
        if improvements[target, source] < 1e-9:
            break
        weights[[target, source]] += (
            step_sizes[target, source],
            -step_sizes[target, source],
        )
    return weights
