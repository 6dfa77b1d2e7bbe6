"""Train a single model, or several models that share passes over the data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from pairmargin.errors import InputError, ModelError, SettingsError, TrainingError
from pairmargin.model import Model
from pairmargin.training.dataset import TrainingSet
from pairmargin.training.descent import descend
from pairmargin.training.lbfgs import minimize
from pairmargin.training.probes import HingeSums, Probes, ProbeRequest, TrainingTarget
from pairmargin.training.settings import FitResult, TrainingSettings

# Soft limit on the model parameters sent to executors per pass; excess runs wait for a later pass.
MAX_PARAMS_PER_PASS = 2**20

Solver = Generator[Probes, list[HingeSums], FitResult]

_log = logging.getLogger(__name__)


class TrainingRun(NamedTuple):
    """The settings, target rows and optional initial model (default: zeros) for one fit."""

    settings: TrainingSettings = TrainingSettings()
    target: TrainingTarget = TrainingTarget()
    start: Model | None = None


def fit(
    rows: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    d: int | None = None,
    start: Model | None = None,
) -> FitResult:
    """Train a model on validated rows, where ``label`` is 1 or -1 and ``features`` is valid.

    Rows of length ``2 * d`` are packed pairs. Without ``d`` or a ``start`` model, all rows are
    treated as single vectors and must have the same length.
    """
    seed = settings.seed if settings.draws_batches else None
    with TrainingSet(rows, d or (start and start.d), seed=seed) as training_set:
        return fit_runs(training_set, [TrainingRun(settings, start=start)])[0]


def fit_runs(training_set: TrainingSet, runs: Sequence[TrainingRun]) -> list[FitResult]:
    """Train all runs on shared passes, taking as many passes as the slowest run would alone."""
    results = run_solvers(
        training_set.measure,
        [(run.target, _create_solver(training_set, run)) for run in runs],
    )
    for run, result in zip(runs, results):
        if result.gap is not None and not result.converged:
            _report_gap(result.gap, run.settings)
    return results


def _report_gap(gap: float, settings: TrainingSettings) -> None:
    message = f"training stopped up to {gap:.2g} above the minimum"
    is_regularized = settings.reg_param > 0 or settings.violator_decay
    if is_regularized and not gap <= settings.max_gap:
        raise TrainingError(f"{message}; allow more iterations, or a larger max_gap")
    _log.warning(message)


def _create_solver(training_set: TrainingSet, run: TrainingRun) -> Solver:
    if not training_set.count(run.target):
        raise InputError("there are no usable training rows")
    if run.settings.draws_batches and training_set.seed is None:
        raise SettingsError("random batches need a training set with a seed")
    initial_model = run.start or Model.zeros(training_set.d)
    if initial_model.d != training_set.d:
        raise ModelError(
            f"the starting model has width {initial_model.d}, not {training_set.d}"
        )
    if run.settings.solver == "gd":
        return descend(initial_model, run.settings)
    return minimize(initial_model, run.settings, training_set.moments)


def run_solvers(
    evaluate: Callable[[Sequence[ProbeRequest]], list[list[HingeSums]]],
    solvers: Sequence[tuple[TrainingTarget, Solver]],
) -> list[FitResult]:
    """Run all solvers to completion, batching their probes into shared passes."""
    pending = {index: next(solver) for index, (_, solver) in enumerate(solvers)}
    results: dict[int, FitResult] = {}
    while pending:
        scheduled, n_params = [], 0
        for index, probes in pending.items():
            if n_params < MAX_PARAMS_PER_PASS:
                scheduled.append(index)
                n_params += probes.n_sums * probes.points.shape[1]
        sums_per_solver = evaluate(
            [(solvers[index][0], pending[index]) for index in scheduled]
        )
        for index, sums in zip(scheduled, sums_per_solver):
            try:
                pending[index] = solvers[index][1].send(sums)
            except StopIteration as stop:
                results[index] = stop.value
                del pending[index]
    return [results[index] for index in range(len(solvers))]
