"""Gradient descent with speculative lookahead, taking several steps per pass over the data.

The hinge loss gradient changes only when rows cross the margin, so it is easy to forecast. Each
pass evaluates the forecast path for the next few steps. Steps are then taken with the evaluated
gradients for as long as the iterates match the evaluated points; the remaining evaluations become
the next, more accurate forecast. The first point is always exact, and the result is the same as
taking one step per pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator

import numpy as np

from pairmargin.model import Model
from pairmargin.training.probes import HingeSums, Probes
from pairmargin.training.settings import FitResult, TrainingProgress, TrainingSettings

_MAX_LOOKAHEAD = 32
# Lookahead only helps while multiplying by a model is cheaper than reading a row.
_PARAMS_PER_PASS = 1024
# Treat two models as equal if they differ only by rounding error from the summation order.
_SAME_POINT_TOLERANCE = 1e-14


def take_step(
    params: np.ndarray, sums: HingeSums, step: int, settings: TrainingSettings
) -> np.ndarray:
    """Apply one gradient update followed by weight decay. ``step`` is 1-based."""
    if not sums.n_rows:
        return params
    learning_rate = settings.step_size / math.sqrt(step)
    gradient = sums.gradient
    if settings.violator_decay:
        gradient[:-1] += sums.violator_share * params[:-1]
    new_params = params - learning_rate * gradient
    new_params[:-1] *= 1 - learning_rate * settings.reg_param
    return new_params


def descend(
    initial_model: Model,
    settings: TrainingSettings,
    completed_steps: int = 0,
    on_step: Callable[[int, np.ndarray, bool], None] | None = None,
) -> Generator[Probes, list[HingeSums], FitResult]:
    """Run gradient descent as a generator that yields each pass's probes and receives their sums.

    ``on_step`` is called after each step with the step number, the updated parameters and whether
    the run has converged. With mini-batches, every history entry but the last describes a batch.
    """
    params = initial_model.params
    step = completed_steps
    lookahead = max_lookahead = max(
        1, min(_MAX_LOOKAHEAD, _PARAMS_PER_PASS // params.size)
    )
    last_step = max(settings.max_iter, step)
    converged = False
    forecast: list[HingeSums] = []
    history: list[TrainingProgress] = []
    n_sampled = 0
    while True:
        path = [params]
        for offset in range(min(lookahead - 1, last_step - step) if forecast else 0):
            forecast_sums = forecast[min(offset, len(forecast) - 1)]
            path.append(take_step(path[-1], forecast_sums, step + offset + 1, settings))
        path_sums = yield _build_probes(path, step, last_step, settings)

        for n_accepted, (point, sums) in enumerate(zip(path, path_sums)):
            forecast = path_sums[n_accepted:]
            if n_accepted and not _is_close(point, params, _SAME_POINT_TOLERANCE):
                break
            penalty = settings.reg_param / 2 * float(params[:-1] @ params[:-1])
            history.append(
                TrainingProgress(step, sums.mean_hinge + penalty, sums.violator_share)
            )
            if step == last_step:
                model = Model.from_params(params)
                return FitResult(
                    model,
                    int(sums.n_rows),
                    tuple(history),
                    converged,
                    n_drawn=n_sampled,
                )
            step = step + 1
            n_sampled = n_sampled + int(sums.n_rows)
            prev_params = params
            params = take_step(params, sums, step, settings)
            if not settings.draws_batches and _is_close(
                prev_params, params, settings.step_tol
            ):
                last_step, converged = step, True
            if on_step:
                on_step(step, params, converged)
        # Adapt the lookahead towards a multiple of the accepted steps, so erratic runs waste little.
        lookahead = min(max_lookahead, lookahead // 2 + 4 * max(n_accepted, 1))


def _is_close(other: np.ndarray, params: np.ndarray, tolerance: float) -> bool:
    delta = other - params
    return math.sqrt(delta @ delta) < tolerance * max(1.0, math.sqrt(params @ params))


def _build_probes(
    path: list[np.ndarray], step: int, last_step: int, settings: TrainingSettings
) -> Probes:
    """Build probes that evaluate each point on its next step's batch, and the final model on all rows."""
    if not settings.draws_batches:
        return Probes(np.array(path))
    multipliers = [
        0 if point_step == last_step else _odd_multiplier(settings.seed, point_step + 1)
        for point_step in range(step, step + len(path))
    ]
    return Probes(
        np.array(path), 0.0, np.array(multipliers, np.uint64), settings.batch_fraction
    )


def _odd_multiplier(seed: int, step: int) -> int:
    """Return a random odd multiplier, which permutes the 64-bit keys differently for each step."""
    return (
        int(
            np.random.SeedSequence([seed % 2**64, step]).generate_state(1, np.uint64)[0]
        )
        | 1
    )
