"""A two-layer MLP with calibrated probabilities, trained on a bounded sample of feature rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_HIDDEN = 32
_STEPS = 600
_BATCH = 256
_DECAY = 3e-3
_FOLDS = 4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def run_adam(
    weights: list[np.ndarray],
    gradient_fn: Callable[[], list[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015), decaying ``rate`` to zero."""
    first_moments, second_moments = (
        [np.zeros_like(w) for w in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, gradient_fn()
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


@dataclass(frozen=True)
class MLP:
    """Binary classifier with standardized inputs, one ReLU hidden layer and temperature scaling."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w_hidden, b_hidden, w_out, b_out = self.weights
        # Unlike a BLAS matmul, einsum gives bitwise-identical results for a row in any batch.
        hidden = (
            np.einsum("ij,jk->ik", (features - self.center) / self.scale, w_hidden)
            + b_hidden
        )
        return (np.maximum(hidden, 0) * w_out).sum(axis=1) + b_out

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_mlp(features: np.ndarray, labels: np.ndarray) -> MLP:
    """Train an MLP on examples of both classes and calibrate it on out-of-fold logits."""
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    oof_logits = np.zeros(len(labels))
    for held_out_fold in np.unique(fold_ids):
        is_train = fold_ids != held_out_fold
        oof_logits[~is_train] = _train(features[is_train], labels[is_train]).logits(
            features[~is_train]
        )
    return replace(
        _train(features, labels), temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss.

    Platt's label smoothing keeps the temperature away from zero.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return min(
        np.geomspace(0.1, 20, 200).tolist(),
        key=lambda t: (np.logaddexp(0, logits / t) - targets * logits / t).mean(),
    )


def _train(features: np.ndarray, labels: np.ndarray) -> MLP:
    rng = np.random.default_rng(0)
    center = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    inputs = (features - center) / scale
    n_features = features.shape[1]
    w_hidden = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN))
    w_out = rng.normal(0, 0.1, _HIDDEN)
    b_hidden, b_out = np.zeros(_HIDDEN), np.zeros(1)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(labels), size=_BATCH)
        hidden = np.maximum(inputs[batch] @ w_hidden + b_hidden, 0)
        grad_logits = (sigmoid(hidden @ w_out + b_out) - labels[batch]) / _BATCH
        grad_hidden = np.outer(grad_logits, w_out) * (hidden > 0)
        return [
            inputs[batch].T @ grad_hidden + _DECAY * w_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + _DECAY * w_out,
            grad_logits.sum(keepdims=True),
        ]

    weights = [w_hidden, b_hidden, w_out, b_out]
    run_adam(weights, compute_gradients, _STEPS, rate=0.02)
    return MLP(center, scale, weights)
