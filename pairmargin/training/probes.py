"""Solver requests for one pass over the data, and the per-task aggregation that computes them.

Scanning the rows costs far more than scoring them with one more model. Each pass therefore
evaluates many candidate models (probes) for any number of training runs at once.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence
from typing import NamedTuple

import numpy as np

from pairmargin.functions.blocks import Block

_N_SCALARS = 4
_MAX_KEY = 2**64 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TrainingTarget(NamedTuple):
    """A one-vs-rest target: label ``positive`` against all others, on the rows in ``groups``."""

    groups: Container[int] | None = None
    positive: float = 1.0

    def covers(self, group: int) -> bool:
        return self.groups is None or group in self.groups


class OutlierConfig(NamedTuple):
    """Rows with a mean square above ``floor`` are summed separately, in ``n_buckets`` buckets."""

    floor: float
    n_buckets: int


class Probes(NamedTuple):
    """Candidate models to evaluate.

    Attributes:
        points: one row of weights and intercept per probe.
        band: the smoothing width of the hinge loss; 0 disables smoothing.
        draws: per probe, a multiplier for the rows' random keys that samples a mini-batch of about
            ``fraction`` of the rows. A multiplier of 0 selects every row.
        outliers: if set, the result holds the inlier sums per probe, then the outlier sums per
            probe, then the sums for each outlier bucket evaluated at the first probe.
    """

    points: np.ndarray
    band: float = 0.0
    draws: np.ndarray | None = None
    fraction: float = 1.0
    outliers: OutlierConfig | None = None

    @property
    def n_sums(self) -> int:
        return (
            2 * len(self.points) + self.outliers.n_buckets
            if self.outliers
            else len(self.points)
        )


class HingeSums(NamedTuple):
    """Hinge loss and gradient aggregates for one probe.

    Each row contributes to the gradient with a coefficient: 1 inside the margin, 0 outside it, and
    interpolated within the smoothing band. ``positive_pull`` and ``negative_pull`` hold the
    per-class sum of that coefficient times the row's outer product, followed by the sum of the
    coefficients. ``blur`` is the sum of ``coefficient * (1 - coefficient)``.
    """

    n_rows: float
    n_violators: float
    hinge: float
    blur: float
    positive_pull: np.ndarray
    negative_pull: np.ndarray

    @classmethod
    def from_array(cls, totals: np.ndarray) -> HingeSums:
        return cls(*totals[:_N_SCALARS].tolist(), *totals[_N_SCALARS:].reshape(2, -1))

    @property
    def mean_hinge(self) -> float:
        return self.hinge / max(self.n_rows, 1)

    @property
    def violator_share(self) -> float:
        return self.n_violators / max(self.n_rows, 1)

    @property
    def gradient(self) -> np.ndarray:
        """The gradient of the mean loss, excluding regularization."""
        return (self.negative_pull - self.positive_pull) / max(self.n_rows, 1)


class LabeledBlock(NamedTuple):
    """Rows with the same group and label, plus optional random keys for mini-batch sampling."""

    group: int
    label: float
    rows: Block
    keys: np.ndarray | None = None


ProbeRequest = tuple[TrainingTarget, Probes]


def totals_shape(requests: Sequence[ProbeRequest]) -> tuple[int, int]:
    n_params = requests[0][1].points.shape[1]
    return sum(probes.n_sums for _, probes in requests), _N_SCALARS + 2 * n_params


def sum_blocks(
    blocks: Iterable[LabeledBlock], requests: Sequence[ProbeRequest]
) -> np.ndarray:
    """Return one row of totals per probe. Totals are additive across disjoint sets of blocks."""
    totals = np.zeros(totals_shape(requests))
    views = _split_totals_by_request(totals, requests)
    for block in blocks:
        for (target, probes), view in zip(requests, views):
            if target.covers(block.group):
                _accumulate_block(view, block, block.label == target.positive, probes)
    return totals


def parse_totals(
    totals: np.ndarray, requests: Sequence[ProbeRequest]
) -> list[list[HingeSums]]:
    """Unpack the totals into a list of per-probe ``HingeSums`` for each request."""
    return [
        list(map(HingeSums.from_array, view))
        for view in _split_totals_by_request(totals, requests)
    ]


def _split_totals_by_request(
    totals: np.ndarray, requests: Sequence[ProbeRequest]
) -> list[np.ndarray]:
    views, start = [], 0
    for _, probes in requests:
        views.append(totals[start : start + probes.n_sums])
        start += probes.n_sums
    return views


def _accumulate_block(
    totals: np.ndarray, block: LabeledBlock, is_positive: bool, probes: Probes
) -> None:
    rows, points = block.rows, probes.points

    def accumulate(
        offset: int, mask: np.ndarray, params: np.ndarray, smoothing: float = 0.0
    ) -> None:
        if n_selected := np.count_nonzero(mask):
            subset = rows if n_selected == rows.n_rows else rows.where(mask)
            _accumulate_rows(
                totals[offset : offset + len(params)],
                subset,
                is_positive,
                params,
                smoothing,
            )

    if probes.draws is not None:
        for i, multiplier in enumerate(probes.draws):
            is_sampled = multiplier * block.keys <= np.uint64(
                probes.fraction * _MAX_KEY
            )
            accumulate(i, is_sampled, points[i : i + 1])
    elif probes.outliers:
        mean_squares = rows.mean_squares()
        is_outlier = mean_squares > probes.outliers.floor
        accumulate(0, ~is_outlier, points, probes.band)
        accumulate(len(points), is_outlier, points)
        buckets = (
            mean_squares.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(40)
        ) % probes.outliers.n_buckets
        for i in set(buckets[is_outlier].tolist()):
            accumulate(2 * len(points) + i, is_outlier & (buckets == i), points[:1])
    else:
        _accumulate_rows(totals, rows, is_positive, points, probes.band)


def _accumulate_rows(
    totals: np.ndarray,
    rows: Block,
    is_positive: bool,
    params: np.ndarray,
    smoothing: float,
) -> None:
    signed_params = params if is_positive else -params
    margins = rows.scores(signed_params[:, :-1])
    margins += signed_params[:, -1:]
    is_violator = margins < 1
    totals[:, 0] += rows.n_rows

    if smoothing:
        slack = np.subtract(1, margins, out=margins)
        coefficients = np.clip(slack / smoothing + 0.5, 0, 1)
    else:
        coefficients = is_violator.astype(np.float64)
    grad_sums = np.column_stack(
        [rows.outer_sums(coefficients), coefficients.sum(axis=1)]
    )
    start = _N_SCALARS if is_positive else _N_SCALARS + grad_sums.shape[1]
    totals[:, start : start + grad_sums.shape[1]] += grad_sums

    if smoothing:
        totals[:, 1] += is_violator.sum(axis=1)
        totals[:, 2] += np.maximum(slack, 0).sum(axis=1)
        totals[:, 3] += grad_sums[:, -1] - np.einsum(
            "kn,kn->k", coefficients, coefficients
        )
    else:
        # For a fixed set of violators the loss is linear in the parameters, so no rescan is needed.
        totals[:, 1] += grad_sums[:, -1]
        totals[:, 2] += grad_sums[:, -1] - np.einsum(
            "kp,kp->k", signed_params, grad_sums
        )
