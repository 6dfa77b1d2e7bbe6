"""Brute-force reference implementations for validating the distributed computations."""

from typing import NamedTuple

import numpy as np

from tests.compare import run_sql


class Examples(NamedTuple):
    """An in-memory dataset with a label of 1 or -1 and two feature vectors per row."""

    y: np.ndarray
    u: np.ndarray
    v: np.ndarray

    @classmethod
    def from_sql(cls, data_dir: str, from_clause: str) -> "Examples":
        _, rows = run_sql(data_dir, f"SELECT y, u, v FROM {from_clause}")
        return cls(*(np.array(column, dtype=float) for column in zip(*rows)))

    @classmethod
    def random(cls, n: int, d: int, pairs: bool = False, seed: int = 0) -> "Examples":
        rng = np.random.default_rng(seed)
        u = rng.normal(size=(n, d))
        v = rng.normal(size=(n, d)) if pairs else u
        return cls(np.sign(u[:, 0] * v[:, 1] + 0.2 + 0.3 * rng.normal(size=n)), u, v)

    def frame(self, spark, partitions: int = 3):
        features = self.u if self.u is self.v else np.hstack([self.u, self.v])
        rows = zip(range(len(self.y)), self.y.tolist(), features.tolist())
        df = spark.createDataFrame(
            rows, "id bigint, label double, features array<double>"
        )
        return df.repartition(partitions, "id")

    def where(self, mask: np.ndarray) -> "Examples":
        return Examples(self.y[mask], self.u[mask], self.v[mask])

    def scores(self, model) -> np.ndarray:
        """Score each row. ``model`` can be any object with ``weights`` and ``intercept``."""
        d = self.u.shape[1]
        matrix = np.reshape(model.weights, (d, d), order="F")
        return (
            np.array([u @ matrix @ v for u, v in zip(self.u, self.v)]) + model.intercept
        )

    def objective(self, model, reg: float = 0.1) -> float:
        hinge = np.maximum(0, 1 - self.y * self.scores(model)).mean()
        return hinge + reg / 2 * np.square(model.weights).sum()

    def descend(
        self, n_steps: int, step_size: float, violator_decay: bool, reg: float = 0.1
    ) -> np.ndarray:
        """Run full-batch gradient descent and return the weights followed by the intercept."""
        matrix = np.zeros((self.u.shape[1],) * 2)
        intercept = 0.0
        n = len(self.y)
        for step in range(1, n_steps + 1):
            scores = ((self.u @ matrix) * self.v).sum(axis=1) + intercept
            y, u, v = self.where(self.y * scores < 1)
            gradient = (violator_decay * len(y) * matrix - (u * y[:, None]).T @ v) / n
            learning_rate = step_size / np.sqrt(step)
            matrix = (1 - reg * learning_rate) * (matrix - learning_rate * gradient)
            intercept += learning_rate * y.sum() / n
        return np.append(matrix.ravel(order="F"), intercept)

    def minimum(self, reg: float = 0.1) -> float:
        """Return a tight lower bound on the objective by solving the dual problem with SMO."""
        y, n = self.y, len(self.y)
        kernel = (self.u @ self.u.T) * (self.v @ self.v.T) / reg
        low = np.minimum(y, 0) / n
        high = np.maximum(y, 0) / n
        dual, gradient = np.zeros(n), y.copy()
        for _ in range(300_000):
            feasible_gradient = np.where(dual < high - 1e-15, gradient, -np.inf)
            i = feasible_gradient.argmax()
            gains = np.where(
                dual > low + 1e-15, np.maximum(feasible_gradient[i] - gradient, 0), 0
            )
            if gains.max() < 1e-3:
                break
            curvature = np.maximum(
                kernel[i, i] + kernel.diagonal() - 2 * kernel[i], 1e-12
            )
            j = (gains**2 / curvature).argmax()
            delta = min(gains[j] / curvature[j], high[i] - dual[i], dual[j] - low[j])
            dual[[i, j]] += delta, -delta
            gradient -= delta * (kernel[i] - kernel[j])
        return dual @ y - dual @ kernel @ dual / 2


def roc_area(scores: np.ndarray, y: np.ndarray) -> float:
    positives = scores[y > 0]
    negatives = np.sort(scores[y < 0])
    if not len(positives) or not len(negatives):
        return float(len(positives) > 0)
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def counts_at_thresholds(
    scores: np.ndarray, y: np.ndarray, thresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Count the positives and the negatives that score at or above each threshold."""
    scores_by_class = np.sort(scores[y > 0]), np.sort(scores[y < 0])
    return tuple(
        len(values) - values.searchsorted(thresholds) for values in scores_by_class
    )


def metrics(scores: np.ndarray, y: np.ndarray) -> dict:
    """Return AUROC, AUPRC, the threshold that maximises F1, and the F1 and accuracy at it."""
    thresholds = np.unique(scores)[::-1]
    tp, fp = counts_at_thresholds(scores, y, thresholds)
    f1 = 2 * tp / (tp + fp + tp[-1])
    precision = tp / (tp + fp)
    trapezoid_heights = (precision + np.append(precision[0], precision[:-1])) / 2
    best_index = f1.argmax()
    return {
        "threshold": thresholds[best_index],
        "best_f1": f1[best_index],
        "auroc": roc_area(scores, y),
        "auprc": np.diff(tp, prepend=0) @ trapezoid_heights / max(tp[-1], 1),
        "accuracy": np.mean((scores >= thresholds[best_index]) == (y > 0)),
    }


def log_loss(scores: np.ndarray, y: np.ndarray, slope: float, bias: float) -> float:
    return np.logaddexp(0, -y * (slope * scores + bias)).mean()


def min_log_loss(scores: np.ndarray, y: np.ndarray) -> float:
    """Minimise the log loss of a logistic calibration by ternary search over slope and bias."""
    median = np.median(scores)
    offsets = scores - median
    scale = np.median(np.abs(offsets[offsets != 0])) if offsets.any() else 1.0

    def minimise(loss_fn) -> float:
        low, high = -12.0, 12.0
        for _ in range(32):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right)
                if loss_fn(np.sinh(left)) < loss_fn(np.sinh(right))
                else (left, high)
            )
        return loss_fn(np.sinh(low))

    return minimise(
        lambda slope: minimise(lambda bias: log_loss(offsets / scale, y, slope, bias))
    )


def exact_top_matches(
    ids: np.ndarray, vectors: np.ndarray, model, top: int
) -> list[tuple]:
    """Score all ordered pairs and return each ID's top ``(left_id, rank, right_id, score)`` rows."""
    rows = []
    for left_id, u in zip(ids.tolist(), vectors):
        scores = (vectors * (u @ model.matrix)).sum(axis=1) + model.intercept
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: top + 1] if ids[i] != left_id
        ][:top]
        rows += [
            (left_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return rows
