"""Cutting-plane model of the loss on outlier rows, used by the solver to choose its steps.

A row thousands of times the typical magnitude is almost a hard constraint: its hinge loss is too
steep for any smooth curvature estimate. Such rows are hashed into a few buckets, and each pass
yields one tangent plane per bucket. The planes are lower bounds on the loss, and are exact for a
single-row bucket. Each step minimizes the smooth model of all other rows plus these planes, as in
a proximal bundle method (Kiwiel, 1990). Only model-sized aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from pairmargin.training.probes import HingeSums

_PLANES_PER_BUCKET = 4
# Safety margin from each plane, relative to the weight norm, so rounding cannot push a step past it.
_CLEARANCE = 1e-11
# Cap each plane's slope at this multiple of a typical row's. A capped plane is still a lower bound,
# and still steep enough to act as a constraint.
_MAX_SLOPE = 1e6


class CuttingPlanes:
    """A bundle of cutting planes.

    Each plane is a pair of per-class gradient sums, as in ``HingeSums``, divided by the row count.
    """

    def __init__(self, n_params: int, typical_slope: float) -> None:
        self._pulls = np.zeros((0, 2, n_params))
        self._bucket = np.zeros(0, int)
        self._idle = np.zeros(0)
        self._steepest = _MAX_SLOPE * typical_slope
        self._weight_norm = 0.0

    def add(self, bucket_sums: Sequence[HingeSums], n_rows: float) -> bool:
        """Add planes from one pass's per-bucket sums, evicting the least recently used ones.

        Returns whether any new plane was added.
        """
        retained = np.argsort(self._idle, kind="stable")[
            : _PLANES_PER_BUCKET * max(len(bucket_sums), 16)
        ]
        planes = list(self._pulls[retained])
        bucket_ids = list(self._bucket[retained])
        for bucket_id, sums in enumerate(bucket_sums):
            plane = np.stack([sums.positive_pull, sums.negative_pull]) / n_rows
            plane /= max(
                1.0, np.linalg.norm(plane[0, :-1] - plane[1, :-1]) / self._steepest
            )
            bucket_planes = (
                other
                for other, other_bucket in zip(planes, bucket_ids)
                if other_bucket == bucket_id
            )
            if sums.n_violators and not any(
                np.array_equal(plane, other) for other in bucket_planes
            ):
                planes.append(plane)
                bucket_ids.append(bucket_id)
        self._pulls = np.reshape(planes, (len(planes), *self._pulls.shape[1:]))
        self._bucket = np.array(bucket_ids, int)
        self._idle = np.append(
            self._idle[retained], np.zeros(len(planes) - len(retained))
        )
        return len(planes) > len(retained)

    def steps(
        self,
        params: np.ndarray,
        gradient: np.ndarray,
        apply_inverse_hessian: Callable[[np.ndarray], np.ndarray],
        step_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best step for each length, and the planes' multiplier-weighted per-class sums.

        ``gradient`` and ``apply_inverse_hessian`` describe the smooth part of the objective.
        """
        direction = apply_inverse_hessian(-gradient)
        if not len(self._pulls):
            return np.outer(step_lengths, direction), np.zeros(
                (len(step_lengths), 2, len(params))
            )
        slopes = self._pulls[:, 0] - self._pulls[:, 1]
        basis = _compute_orthonormal_basis(
            slopes, np.array([apply_inverse_hessian(slope) for slope in slopes])
        )
        clearance = (
            _CLEARANCE * self._weight_norm * np.linalg.norm(slopes[:, :-1], axis=1)
        )
        offsets = self._pulls[:, :, -1].sum(axis=1) - slopes @ params + clearance
        projected_slopes = slopes @ basis.T
        directional_slopes = slopes @ direction
        solutions = [
            _solve_cutting_plane_qp(
                offsets - t * directional_slopes,
                t**0.5 * projected_slopes,
                self._bucket,
            )
            for t in step_lengths
        ]
        multipliers, adjustments = map(np.array, zip(*solutions))
        steps = (
            np.outer(step_lengths, direction)
            + step_lengths[:, None] ** 0.5 * adjustments @ basis
        )
        self._idle = np.where(
            multipliers.max(axis=0) > 1e-6 * multipliers.max(), 0, self._idle + 1
        )
        self._weight_norm = np.linalg.norm((params + steps)[:, :-1], axis=1).min()
        return steps, np.tensordot(multipliers, self._pulls, 1)


def _compute_orthonormal_basis(
    slopes: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Return a basis for the planes' ``directions``, orthonormal in the Hessian inner product."""
    gram = slopes @ directions.T
    norms = np.sqrt(np.maximum(gram.diagonal(), 1e-300))
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
    return (
        (eigvecs[:, eigvals > 1e-11] / eigvals[eigvals > 1e-11] ** 0.5).T
        / norms
        @ directions
    )


def _solve_cutting_plane_qp(
    offsets: np.ndarray, slopes: np.ndarray, bucket_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize ``x @ x / 2`` plus each bucket's maximum of 0 and ``offsets - slopes @ x``.

    Returns the planes' multipliers and ``x``. Uses an interior-point method, which handles slopes
    of any magnitude. ``x`` is updated incrementally, since recomputing it from the multipliers
    would cause catastrophic cancellation.
    """
    n = len(offsets)
    bucket_ids = np.unique(bucket_ids, return_inverse=True)[1]
    same_bucket = bucket_ids[:, None] == bucket_ids
    gram = slopes @ slopes.T
    multipliers = (
        0.5
        / np.bincount(bucket_ids)[bucket_ids]
        / np.maximum(np.sqrt(gram.diagonal()), 1)
    )
    x = multipliers @ slopes
    slack = np.append(multipliers, 1 - np.bincount(bucket_ids, multipliers))
    dual = 1 / slack
    for _ in range(80):
        if slack @ dual < 1e-9:
            break
        centering = 0.1 * (slack @ dual) / len(slack) / slack
        ratio = dual / slack
        newton_matrix = gram + same_bucket * ratio[n:][bucket_ids]
        newton_matrix += np.diag(ratio[:n] + 2e-15 * newton_matrix.diagonal())
        delta = np.linalg.solve(
            newton_matrix,
            offsets - slopes @ x + centering[:n] - centering[n:][bucket_ids],
        )
        slack_delta = np.append(delta, -np.bincount(bucket_ids, delta))
        dual_delta = centering - ratio * slack_delta - dual
        step_size = 1 / max(
            1.0, -1.01 * min((slack_delta / slack).min(), (dual_delta / dual).min())
        )
        slack = slack + step_size * slack_delta
        dual = dual + step_size * dual_delta
        x = x + step_size * delta @ slopes
    return slack[:n], x
