"""Training settings and result types."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pairmargin.errors import SettingsError
from pairmargin.model import Model

SOLVERS = ("lbfgs", "gd")


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for minimising ``mean(max(0, 1 - y * f)) + reg_param / 2 * sum(weights ** 2)``.

    Attributes:
        solver: ``lbfgs`` approaches the minimum in few passes. ``gd`` follows a fixed learning
            rate schedule, so its model is exactly reproducible.
        max_iter: the maximum number of iterations.
        reg_param: the L2 regularization strength for the weights.
        violator_decay: whether each margin violator also adds the weight matrix to the gradient.
            This acts as extra regularization equal to the fraction of violators.
        gap_tol: ``lbfgs`` stops once its optimality gap is proven to be within this tolerance.
        max_gap: ``lbfgs`` fails if it ends without proving a gap within this limit. Infinity
            disables the check, as does an unregularized run, for which no bound is available.
        step_tol: a step shorter than this, relative to the model, is treated as no change.
        step_size: the ``gd`` learning rate at step t is ``step_size / sqrt(t)``.
        batch_fraction: the probability that ``gd`` samples a row into each step's mini-batch.
        seed: the random seed for mini-batch sampling.
    """

    solver: str = "lbfgs"
    max_iter: int = 100
    reg_param: float = 0.1
    violator_decay: bool = False
    gap_tol: float = 1e-3
    max_gap: float = 0.01
    step_tol: float = 1e-9
    step_size: float = 0.01
    batch_fraction: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.solver not in SOLVERS:
            raise SettingsError(f"solver must be one of {SOLVERS}, not {self.solver!r}")
        for name in ("max_iter", "reg_param", "gap_tol", "max_gap", "step_tol"):
            if not getattr(self, name) >= 0:
                raise SettingsError(f"{name} must not be negative")
        if not self.step_size > 0:
            raise SettingsError("step_size must be positive")
        if not 0 < self.batch_fraction <= 1:
            raise SettingsError("batch_fraction must be above 0 and at most 1")
        if self.draws_batches and self.solver != "gd":
            raise SettingsError("only the gd solver can train on random batches")

    @property
    def draws_batches(self) -> bool:
        return self.batch_fraction < 1


class TrainingProgress(NamedTuple):
    """Training metrics after ``iteration`` steps."""

    iteration: int
    objective: float
    violator_share: float


@dataclass(frozen=True)
class FitResult:
    """A trained model and its training history. The last ``history`` entry describes the model.

    ``gap`` is an upper bound on the optimality gap, if the solver can compute one.
    """

    model: Model
    n_rows: int
    history: tuple[TrainingProgress, ...]
    converged: bool
    gap: float | None = None
    n_drawn: int | None = None

    @property
    def objective(self) -> float:
        return self.history[-1].objective

    @property
    def n_iterations(self) -> int:
        return self.history[-1].iteration

    def as_record(self) -> dict:
        return {
            **self.model.as_record(),
            "n_rows": self.n_rows,
            "n_iterations": self.n_iterations,
            "objective": self.objective,
            "violator_share": self.history[-1].violator_share,
            "converged": self.converged,
            "gap": self.gap,
            "n_drawn": self.n_drawn,
        }
