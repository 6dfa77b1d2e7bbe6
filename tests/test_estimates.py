"""Test that approximate metrics stay within their error bounds across score distributions."""

import numpy as np
import pyarrow as pa
import pytest

from pairmargin import TrainingError
from pairmargin.operators import calibration, estimates
from pairmargin.queries import evaluation
from pairmargin.queries import fragments as sql
from pairmargin.streaming import roc_sketch
from tests import brute
from tests.compare import run_sql

SCORE_DISTRIBUTIONS = {
    "smooth": lambda z, y: z,
    "tied": lambda z, y: np.where(np.abs(z) < 0.5, 0.0, np.clip(z, -1.5, 1.5)),
    "crowded": lambda z, y: 1e6 + z * 1e-4,
    "extreme": lambda z, y: np.where((np.abs(z) > 2.5) & (z * y > 0), y * 1e150, z),
    "separable": lambda z, y: 40 - y * np.abs(z),
    "constant": lambda z, y: z * 0 + 0.1,
}


def sample_scores(distribution: str, n: int = 40_000) -> tuple[np.ndarray, np.ndarray]:
    """Return scores and labels, sorted by score so that no partition is a representative sample."""
    rng = np.random.default_rng(0)
    y = np.where(rng.random(n) < 0.3, 1.0, -1.0)
    scores = SCORE_DISTRIBUTIONS[distribution](rng.normal(0.6 * y), y)
    order = np.argsort(scores)
    return scores[order], y[order]


def frame(spark, *distributions: str, n: int = 40_000):
    tables = [
        pa.table([[name] * n, *sample_scores(name, n)], ["shape", "score", "label"])
        for name in distributions
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
def test_approx_curve_summary_is_close_to_exact_metrics(spark, shape):
    scores, y = sample_scores(shape)
    (estimate,) = estimates.approx_curve_summary(frame(spark, shape)).collect()
    exact = brute.metrics(scores, y)
    assert (estimate.n_pos, estimate.n_neg) == ((y > 0).sum(), (y < 0).sum())
    for name in ("auroc", "auprc", "best_f1"):
        assert estimate[name] == pytest.approx(exact[name], abs=0.001)
    tp, fp = brute.counts_at_thresholds(scores, y, estimate.threshold)
    assert estimate.best_f1 == pytest.approx(2 * tp / (tp + fp + estimate.n_pos))


def assert_within_rank_error(
    sorted_values: np.ndarray, values, ranks, tolerance: float
) -> None:
    """Assert that each value occurs within ``tolerance`` of its expected 1-based rank."""
    first = sorted_values.searchsorted(values) + 1
    last = sorted_values.searchsorted(values, "right")
    assert np.all(
        (first <= last) & (first - tolerance <= ranks) & (ranks <= last + tolerance)
    )


@pytest.mark.parametrize(
    "shape, n", [("smooth", 500_000), ("tied", 40_000), ("extreme", 7)]
)
def test_downsample_curve_points(spark, shape, n):
    scores, y = sample_scores(shape, n)
    points = (
        estimates.downsample_curve_points(frame(spark, shape, n=n))
        .toPandas()
        .sort_values("point_no")
    )
    assert points.point_no.tolist() == list(range(1, 1001))
    assert (
        points.threshold.is_monotonic_decreasing and points.threshold.min() == scores[0]
    )
    assert_within_rank_error(
        -scores[::-1], -points.threshold, points.point_no * n / 1000, n / 2000 + 1
    )
    tp, fp = brute.counts_at_thresholds(scores, y, points.threshold)
    expected = [tp, fp, tp / (tp + fp), tp / tp[-1], fp / fp[-1]]
    np.testing.assert_allclose(
        points[["tp", "fp", "precision", "recall", "fpr"]].T, expected
    )


def test_class_quantiles(spark):
    rows = estimates.class_quantiles(
        frame(spark, *SCORE_DISTRIBUTIONS), [1, 50, 99], ["shape"]
    ).collect()
    assert len(rows) == len(SCORE_DISTRIBUTIONS) * 2 * 3
    for row in rows:
        scores, y = sample_scores(row.shape)
        class_scores = scores[(y > 0) == row.is_positive]
        assert row.n_rows == len(class_scores)
        assert_within_rank_error(
            class_scores,
            row.score,
            row.pct * len(class_scores) / 100,
            0.002 * len(class_scores) + 1,
        )


@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
@pytest.mark.parametrize("shuffled", [False, True])
def test_roc_sketch_error_and_size_stay_bounded_across_merges(shape, shuffled):
    scores, y = sample_scores(shape, 300_000)
    order = (
        np.random.default_rng(1).permutation(len(y)) if shuffled else np.arange(len(y))
    )
    sketch_scores = np.empty(0)
    weights = np.empty(0, int)
    for batch_indices in np.split(order, 150):
        sketch_scores = np.append(sketch_scores, scores[batch_indices])
        weights = roc_sketch.compact(
            sketch_scores, np.append(weights, y[batch_indices].astype(int))
        )
        sketch_scores = sketch_scores[weights != 0]
        weights = weights[weights != 0]
    expected_auroc = pytest.approx(brute.roc_area(scores, y), abs=0.002)
    assert roc_sketch.summarize(sketch_scores, weights) == (
        (y > 0).sum(),
        (y < 0).sum(),
        expected_auroc,
    )
    assert len(sketch_scores) < 20_000


def assert_calibrated(row, scores: np.ndarray, y: np.ndarray) -> None:
    assert (row.n_pos, row.n_neg) == ((y > 0).sum(), (y < 0).sum())
    assert row.log_loss == pytest.approx(brute.log_loss(scores, y, row.slope, row.bias))
    assert row.log_loss <= brute.min_log_loss(scores, y) + 2e-4


def test_calibration(spark):
    rows = calibration.calibrate(
        frame(spark, *SCORE_DISTRIBUTIONS, n=3000), "shape"
    ).collect()
    assert len(rows) == len(SCORE_DISTRIBUTIONS)
    for row in rows:
        assert_calibrated(row, *sample_scores(row.shape, 3000))


def test_calibration_raises_when_tolerance_cannot_be_met(spark):
    with pytest.raises(TrainingError, match="cannot get within"):
        calibration.calibrate(frame(spark, "smooth", n=3000), "shape", tolerance=1e-12)


def test_calibration_handles_dominant_outlier(spark):
    scores = np.array([1.0, -1.0, 1e100])
    y = np.array([1.0, -1.0, -1.0])
    scored_df = spark.createDataFrame(
        pa.table([[0] * 3, scores, y], ["group", "score", "label"])
    )
    assert_calibrated(calibration.calibrate(scored_df, "group").first(), scores, y)


def test_every_scorer_with_both_classes_is_calibrated(spark, tables):
    query = f"""
        SELECT scorer, list(score), list(y) FROM {sql.LABELED_SCORES} GROUP BY 1 HAVING min(y) < max(y)"""
    expected = {
        scorer: map(np.array, columns) for scorer, *columns in run_sql(tables, query)[1]
    }
    rows = evaluation.calibrate_scores(spark, tables).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert_calibrated(row, *expected[row.scorer])


def test_calibrated_probabilities_match_observed_positive_rates(spark):
    scored_df = frame(spark, "smooth", "separable")
    calibrated_df = calibration.with_probability(
        scored_df, calibration.calibrate(scored_df, "shape"), "shape"
    )
    bands = calibration.reliability_curve(calibrated_df, "shape", bands=5).collect()
    assert sum(band.n_rows for band in bands) == scored_df.count()
    assert {band.band for band in bands} == {0, 1, 2, 3, 4}
    for band in bands:
        assert abs(band.positive_share - band.mean_probability) < 2 / band.n_rows**0.5
