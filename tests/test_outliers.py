"""Check that the default trainer converges when some rows are scaled up by factors of thousands."""

import numpy as np
import pyarrow as pa
import pytest

from pairmargin import Model, TrainingSettings
from pairmargin.training.dataset import (
    iter_labeled_blocks,
    moments_from_totals,
    sum_moments,
)
from pairmargin.training.fit import fit, run_solvers
from pairmargin.training.lbfgs import minimize
from pairmargin.training.probes import TrainingTarget, parse_totals, sum_blocks
from tests.brute import Examples

WIDTHS = {"single": 5, "pair": 5, "wide": 12, "sparse": 16}


def make_data_with_outliers(
    kind: str, n_scaled: int, factor: float, seed: int
) -> tuple[Examples, pa.Table]:
    n = 500
    d = WIDTHS[kind]
    rng = np.random.default_rng(seed)
    y, u, v = Examples.random(n, d, pairs=kind in ("pair", "wide"), seed=seed)
    scale = np.where(rng.permutation(n) < n_scaled, factor, 1)[:, None]
    if kind == "sparse":
        scale = scale * ((np.arange(d) < 2) | (rng.random((n, d)) < 0.1))
    u, v = u * scale, v * scale
    if kind == "sparse":
        features = [
            {"dim": d, "indices": np.flatnonzero(x), "vals": x[x != 0]} for x in u
        ]
    else:
        features = list(u if kind == "single" else np.hstack([u, v]))
    return Examples(y, u, v), pa.table({"label": y, "features": features})


def minimum(examples: Examples, reg: float = 0.1) -> float:
    """Return the minimum objective, accurate to about 0.0001, using a log-barrier Newton method."""
    y, u, v = examples
    outer_products = (v[:, :, None] * u[:, None, :]).reshape(len(y), -1)
    z = y[:, None] * np.column_stack([outer_products, np.ones(len(y))])
    penalty = np.append(np.full(outer_products.shape[1], reg * len(y)), 0)

    def evaluate_barrier(
        w: np.ndarray, mu: float
    ) -> tuple[float, np.ndarray, np.ndarray]:
        violation = 1 - z @ w
        min_slack = mu + 2 * mu**2 / (np.hypot(violation, 2 * mu) + np.abs(violation))
        loss = min_slack + np.maximum(violation, 0)
        surplus = min_slack + np.maximum(-violation, 0)
        return (
            penalty @ w**2 / 2 + (loss - mu * np.log(loss * surplus)).sum(),
            loss,
            surplus,
        )

    w = np.zeros(z.shape[1])
    for mu in np.geomspace(1, 1e-4, 5):
        for _ in range(300):
            value, loss, surplus = evaluate_barrier(w, mu)
            gradient = penalty * w - z.T @ (mu / surplus)
            hessian = np.diag(penalty) + (z.T * (mu / (loss**2 + surplus**2))) @ z
            step = -np.linalg.solve(
                hessian + 1e-13 * np.diag(hessian.diagonal()), gradient
            )
            candidates = w + np.outer(4 * 0.5 ** np.arange(12), step)
            w = candidates[
                np.argmin(
                    [evaluate_barrier(candidate, mu)[0] for candidate in candidates]
                )
            ]
            if value - evaluate_barrier(w, mu)[0] < 0.01 * mu:
                break
    return examples.objective(Model.from_params(w), reg)


@pytest.mark.parametrize(
    "n_scaled, factor", [(12, 1e3), (12, 1e4), (50, 20), (50, 1e3), (50, 1e4)]
)
@pytest.mark.parametrize("kind", WIDTHS)
def test_solver_converges_to_reference_minimum(kind, n_scaled, factor):
    for seed in range(5):
        (examples, table), d = (
            make_data_with_outliers(kind, n_scaled, factor, seed),
            WIDTHS[kind],
        )
        blocks = list(iter_labeled_blocks(table.to_batches(), d))
        geometric_mean = np.exp(
            np.log(np.hstack([block.rows.mean_squares() for block in blocks])).mean()
        )
        moments = moments_from_totals(
            sum_moments(blocks, d, len(table), geometric_mean),
            len(table),
            geometric_mean,
        )
        (result,) = run_solvers(
            lambda requests: parse_totals(sum_blocks(blocks, requests), requests),
            [(TrainingTarget(), minimize(Model.zeros(d), TrainingSettings(), moments))],
        )
        assert result.n_iterations <= 100 and result.gap <= 0.01
        assert result.objective == pytest.approx(examples.objective(result.model))
        assert -0.002 < result.objective - minimum(examples) <= result.gap + 1e-6
        is_symmetric = np.array_equal(result.model.matrix, result.model.matrix.T)
        assert is_symmetric or kind in ("pair", "wide")


@pytest.mark.parametrize("kind", WIDTHS)
def test_distributed_fit_converges_to_reference_minimum(spark, kind):
    examples, table = make_data_with_outliers(kind, 12, 1e4, seed=7)
    result = fit(spark.createDataFrame(table).repartition(3), d=WIDTHS[kind])
    assert examples.objective(result.model) == pytest.approx(
        minimum(examples), abs=0.002
    )
