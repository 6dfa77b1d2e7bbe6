"""Training artifacts: the bilinear model, its feature scaler and its decision threshold."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from pairmargin.errors import ModelError

# Models are sent to every task. At this width a model takes 32 MiB.
MAX_WIDTH = 2048


@dataclass(frozen=True, eq=False)
class Model:
    """A bilinear model that scores a vector pair as ``u'Av + b`` and a single one as ``x'Ax + b``.

    ``weights`` stores the square matrix in column-major order: ``A[i, j] = weights[i + d * j]``.
    Invalid weights or an invalid intercept raise ``ModelError`` on construction.
    """

    weights: np.ndarray
    intercept: float

    def __post_init__(self) -> None:
        weights = np.array(self.weights, dtype=np.float64)
        d = math.isqrt(weights.size)
        if weights.ndim != 1 or d * d != weights.size:
            raise ModelError(
                f"weights of shape {weights.shape} are not a flat square matrix"
            )
        if not 1 <= d <= MAX_WIDTH:
            raise ModelError(f"the width must be between 1 and {MAX_WIDTH}, not {d}")
        if (
            self.intercept is None
            or not np.isfinite(np.append(weights, self.intercept)).all()
        ):
            raise ModelError("weights and intercept must be finite")
        weights.flags.writeable = False
        object.__setattr__(self, "weights", weights)
        object.__setattr__(self, "intercept", float(self.intercept))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Model) and np.array_equal(self.params, other.params)

    @classmethod
    def zeros(cls, d: int) -> Model:
        return cls(np.zeros(d * d), 0.0)

    @classmethod
    def from_matrix(cls, matrix: np.ndarray, intercept: float) -> Model:
        return cls(np.ravel(matrix, order="F"), intercept)

    @classmethod
    def from_params(cls, params: np.ndarray) -> Model:
        return cls(params[:-1], params[-1])

    @property
    def d(self) -> int:
        """The dimension of a single feature vector."""
        return math.isqrt(self.weights.size)

    @property
    def matrix(self) -> np.ndarray:
        return self.weights.reshape(self.d, self.d, order="F")

    @property
    def params(self) -> np.ndarray:
        """The weights followed by the intercept."""
        return np.append(self.weights, self.intercept)

    def penalty(self, reg_param: float) -> float:
        """Return the L2 term of the training objective. The intercept is not regularized."""
        return reg_param / 2 * float(self.weights @ self.weights)

    def transposed(self) -> Model:
        """Return a model that scores ``(u, v)`` as this one scores ``(v, u)``."""
        return Model.from_matrix(self.matrix.T, self.intercept)

    def without_feature(self, feature_index: int) -> Model:
        """Return a model that scores every vector as if the given feature were 0."""
        matrix = self.matrix.copy()
        matrix[feature_index, :] = matrix[:, feature_index] = 0.0
        return Model.from_matrix(matrix, self.intercept)

    def as_record(self) -> dict:
        """Return the fields of this model's row in a model table."""
        return {"d": self.d, "weights": self.weights, "intercept": self.intercept}


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and sample standard deviations, with flags for centering and scaling."""

    means: tuple[float, ...]
    stds: tuple[float, ...]
    with_mean: bool = False
    with_std: bool = False

    def __post_init__(self) -> None:
        values = np.array([*self.means, *self.stds], dtype=np.float64)
        if len(self.means) != len(self.stds) or not np.isfinite(values).all():
            raise ModelError("a scaler needs one finite mean and deviation per feature")
        object.__setattr__(self, "means", tuple(self.means))
        object.__setattr__(self, "stds", tuple(self.stds))

    @property
    def d(self) -> int:
        return len(self.means)


@dataclass(frozen=True)
class Classifier:
    """The model, optional scaler and decision threshold needed to classify raw vectors."""

    model: Model
    scaler: Scaler | None = None
    threshold: float = 0.0

    def __post_init__(self) -> None:
        if self.scaler is not None and self.scaler.d != self.model.d:
            raise ModelError(
                f"the scaler has width {self.scaler.d}, the model {self.model.d}"
            )
        if math.isnan(self.threshold):
            raise ModelError("the threshold must be a number")
