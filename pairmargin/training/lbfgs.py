"""The default solver: L-BFGS (Liu and Nocedal, 1989), adapted to need few passes over the data.

* Each pass evaluates several step lengths, so the line search needs no extra passes.
* The hinge loss is smoothed around its kink, and the smoothing width shrinks as the fit converges.
* The rows' second moments provide a preconditioner, which compensates for features that are
  unscaled or not centered.
* Large-magnitude outliers are modeled by cutting planes instead of smoothed; see ``outliers``.
* Every evaluation also yields a dual point, and therefore a lower bound on the minimum. Training
  stops when the exact objective is within ``gap_tol`` of that bound. Without regularization the
  only bound is 0, so the run continues until it stalls or reaches ``max_iter``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Iterable
from typing import NamedTuple

import numpy as np

from pairmargin.model import Model
from pairmargin.training.bound import DualLowerBound
from pairmargin.training.dataset import Moments
from pairmargin.training.outliers import CuttingPlanes
from pairmargin.training.probes import HingeSums, OutlierConfig, Probes
from pairmargin.training.settings import FitResult, TrainingProgress, TrainingSettings

_MAX_CORRECTIONS = 10
# Cutting planes for the outliers are computed at the first step length.
_STEP_LENGTHS = np.array([1.0, 0.25, 2.5])
_BACKTRACK_FACTOR = 0.04
_INITIAL_SMOOTHING_WIDTH = 0.5
_SMOOTHING_SHRINK_FACTOR = 3.0
# Shrink the smoothing width once smoothing accounts for this fraction of the duality gap.
_SMOOTHING_GAP_FRACTION = 0.25
# Assumed fraction of rows per unit of margin near the kink of the hinge loss.
_MARGIN_DENSITY = 0.25
# Limits on the number of outlier buckets and on the total parameters across them.
_OUTLIER_BUCKETS = 64
_MAX_OUTLIER_PARAMS = 2**21


class _EvaluatedPoint(NamedTuple):
    """An evaluated model. The gradient sums in ``sums`` exclude outliers; its totals include them."""

    params: np.ndarray
    sums: HingeSums
    band: float
    outlier_hinge: float = 0.0

    def objective(self, reg: float) -> float:
        return self.sums.mean_hinge + self._penalty(reg)

    def smoothed(self, reg: float) -> float:
        smoothing_term = self.band / 2 * self.sums.blur / self.sums.n_rows
        return self._shared_hinge() + smoothing_term + self._penalty(reg)

    def gradient(self, reg: float) -> np.ndarray:
        return self.sums.gradient + reg * np.append(self.params[:-1], 0.0)

    def smoothing_gap(self) -> float:
        """Return the part of the duality gap that only a smaller smoothing width can close."""
        return self.sums.mean_hinge - self._shared_hinge()

    def _shared_hinge(self) -> float:
        """Return the mean of ``1 - margin``, with each row weighted by its dual variable."""
        dual_sum = self.sums.positive_pull[-1] + self.sums.negative_pull[-1]
        return (
            dual_sum / self.sums.n_rows
            + self.params @ self.sums.gradient
            + self.outlier_hinge
        )

    def _penalty(self, reg: float) -> float:
        return reg / 2 * float(self.params[:-1] @ self.params[:-1])


def minimize(
    initial_model: Model, settings: TrainingSettings, moments: Moments
) -> Generator[Probes, list[HingeSums], FitResult]:
    """Run L-BFGS as a generator that yields each pass's probes and receives their sums.

    Violator decay adds the fraction of margin violators to the regularization strength. The solver
    then seeks a fixed point: a model that is optimal under the regularization it induces.
    """

    def effective_reg(point: _EvaluatedPoint) -> float:
        return settings.reg_param + settings.violator_decay * point.sums.violator_share

    def duality_gap(point: _EvaluatedPoint) -> float:
        return point.objective(effective_reg(point)) - bound.at(effective_reg(point))

    def evaluate(
        points: np.ndarray, plane_sums: np.ndarray
    ) -> Generator[Probes, list[HingeSums], tuple[list[_EvaluatedPoint], bool]]:
        """Return the evaluated points and whether the outliers produced a new cutting plane."""
        probe_sums = yield Probes(points, smoothing_width, outliers=outlier_config)
        evaluated = [
            _EvaluatedPoint(params, sums, smoothing_width)
            for params, sums in zip(points, probe_sums)
        ]
        if outlier_config:
            evaluated = list(
                map(_add_outlier_totals, evaluated, probe_sums[len(points) :])
            )
        bound.raise_by(
            zip((point.sums for point in evaluated), plane_sums),
            effective_reg(evaluated[0]),
        )
        return evaluated, planes.add(
            probe_sums[2 * len(points) :], evaluated[0].sums.n_rows
        )

    def get_progress() -> TrainingProgress:
        return TrainingProgress(
            len(history), best.objective(settings.reg_param), best.sums.violator_share
        )

    bound, smoothing_width, step_scale = DualLowerBound(), _INITIAL_SMOOTHING_WIDTH, 1.0
    precondition = _build_preconditioner(moments, initial_model.d, settings.reg_param)
    n_buckets = min(
        4 * moments.n_outliers,
        _OUTLIER_BUCKETS,
        _MAX_OUTLIER_PARAMS // initial_model.d**2 or 1,
    )
    outlier_config = (
        OutlierConfig(moments.outlier_floor, n_buckets) if n_buckets else None
    )
    uu, vv, uv = (mean[:: initial_model.d + 1].sum() for mean in moments[:3])
    planes = CuttingPlanes(initial_model.params.size, (uu + vv) / 2)
    halves_differ = uu + vv - 2 * uv > 1e-12 * uu
    corrections: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_MAX_CORRECTIONS)
    history: list[TrainingProgress] = []
    (current,), _ = yield from evaluate(
        initial_model.params[None, :], np.zeros((1, 2, initial_model.params.size))
    )
    best = current
    history.append(get_progress())

    while duality_gap(best) > settings.gap_tol and len(history) <= settings.max_iter:
        reg = effective_reg(current)
        gradient = current.gradient(reg)
        target_decrease = current.smoothed(reg) - bound.at(reg)
        apply_inverse_hessian = _build_inverse_hessian(
            gradient, corrections, precondition, target_decrease
        )
        steps, plane_sums = planes.steps(
            current.params, gradient, apply_inverse_hessian, step_scale * _STEP_LENGTHS
        )
        stalled = np.linalg.norm(steps[0]) <= settings.step_tol * np.linalg.norm(
            current.params
        )
        gap_to_close = settings.gap_tol if stalled else duality_gap(best)
        points = current.params + steps
        if outlier_config and not halves_differ:
            points = _symmetrize(points, initial_model.d)
        if outlier_config:
            # Also try all-zero weights, which can be optimal when outliers conflict.
            points = np.vstack(
                [points, np.append(np.zeros(initial_model.d**2), points[0, -1])]
            )
            plane_sums = np.vstack([plane_sums, plane_sums[:1]])
        if current.smoothing_gap() > _SMOOTHING_GAP_FRACTION * gap_to_close:
            smoothing_width, step_scale = (
                smoothing_width / _SMOOTHING_SHRINK_FACTOR,
                1.0,
            )
            points, plane_sums = np.vstack([points, current.params]), [
                *plane_sums,
                plane_sums[0],
            ]
            (*trials, current), has_new_plane = yield from evaluate(points, plane_sums)
        elif stalled and corrections:
            # Restart: one large row can inflate the curvature estimate until no step makes progress.
            corrections.clear()
            step_scale = 1.0
            continue
        elif stalled:
            break
        else:
            trials, has_new_plane = yield from evaluate(points, plane_sums)

        best = min([best, *trials], key=duality_gap)
        history.append(get_progress())
        best_trial = min(trials, key=lambda trial: trial.smoothed(reg))
        param_delta = best_trial.params - current.params
        grad_delta = best_trial.gradient(reg) - current.gradient(reg)
        if param_delta @ grad_delta > 1e-12 * np.linalg.norm(
            param_delta
        ) * np.linalg.norm(grad_delta):
            corrections.append((param_delta, grad_delta))
        if best_trial.smoothed(reg) < current.smoothed(reg):
            current, step_scale = best_trial, 1.0
        elif not stalled and not has_new_plane:
            step_scale *= _BACKTRACK_FACTOR

    gap = max(float(duality_gap(best)), 0.0)
    model = Model.from_params(best.params)
    return FitResult(
        model, int(best.sums.n_rows), tuple(history), gap <= settings.gap_tol, gap
    )


def _symmetrize(points: np.ndarray, d: int) -> np.ndarray:
    """Symmetrize each point's weight matrix.

    Single-vector rows keep the matrix symmetric, but steep cutting planes amplify rounding errors.
    """
    matrices = points[:, :-1].reshape(-1, d, d)
    return np.c_[
        (matrices + matrices.transpose(0, 2, 1)).reshape(-1, d * d) / 2, points[:, -1]
    ]


def _add_outlier_totals(point: _EvaluatedPoint, outlying: HingeSums) -> _EvaluatedPoint:
    totals = {
        name: getattr(point.sums, name) + getattr(outlying, name)
        for name in ("n_rows", "n_violators", "hinge")
    }
    outlier_hinge = outlying.hinge / totals["n_rows"]
    return point._replace(
        sums=point.sums._replace(**totals), outlier_hinge=outlier_hinge
    )


def _build_inverse_hessian(
    gradient: np.ndarray,
    corrections: Iterable[tuple[np.ndarray, np.ndarray]],
    precondition: Callable[[np.ndarray], np.ndarray],
    target_decrease: float,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies the approximate inverse Hessian by two-loop recursion.

    With no corrections yet, the step is scaled to lower the objective by ``target_decrease``.
    """
    corrections = list(corrections)
    if corrections:
        param_delta, grad_delta = corrections[-1]
        scale = (param_delta @ grad_delta) / (grad_delta @ precondition(grad_delta))
    else:
        slope = gradient @ precondition(gradient)
        scale = target_decrease / slope if slope > 0 and target_decrease > 0 else 1.0

    def apply_inverse_hessian(vector: np.ndarray) -> np.ndarray:
        alphas = []
        for param_delta, grad_delta in reversed(corrections):
            alphas.append(param_delta @ vector / (param_delta @ grad_delta))
            vector = vector - alphas[-1] * grad_delta
        vector = scale * precondition(vector)
        for (param_delta, grad_delta), alpha in zip(corrections, reversed(alphas)):
            vector = (
                vector
                + (alpha - grad_delta @ vector / (param_delta @ grad_delta))
                * param_delta
            )
        return vector

    return apply_inverse_hessian


def _build_preconditioner(
    moments: Moments, d: int, reg: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies the inverse of a Hessian estimate to a gradient.

    The estimate is the Kronecker product of both vectors' second moments, with the mean outer
    product absorbed into the intercept.
    """
    left_eigvals, left_eigvecs = np.linalg.eigh(moments.left.reshape(d, d))
    right_eigvals, right_eigvecs = np.linalg.eigh(moments.right.reshape(d, d))
    mean_product = moments.product
    curvature = _MARGIN_DENSITY * np.abs(np.outer(right_eigvals, left_eigvals)) + reg
    curvature = np.maximum(curvature, 1e-12 * (curvature.max() or 1.0))

    def precondition(gradient: np.ndarray) -> np.ndarray:
        centered = (gradient[:-1] - mean_product * gradient[-1]).reshape(d, d)
        rotated = right_eigvecs.T @ centered @ left_eigvecs
        weights = (right_eigvecs @ (rotated / curvature) @ left_eigvecs.T).ravel()
        return np.append(
            weights, gradient[-1] / _MARGIN_DENSITY - mean_product @ weights
        )

    return precondition
