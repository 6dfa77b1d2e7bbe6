"""Check that built-in jobs with approximate or nondeterministic results meet their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from pairmargin.operators.calibration import calibrate
from pairmargin.operators.preparation import split
from pairmargin.queries import fragments as sql
from pairmargin.queries.inputs import load_labeled_scores, load_stored_model
from tests import brute
from tests.compare import run_sql
from tests.test_estimates import assert_within_rank_error

JOBS = [
    "approx_curve_metrics",
    "approx_score_quantiles",
    "thinned_curves",
    "stream_running_auroc",
    "calibration_reliability",
    "synth_single_vector",
    "synth_vector_pairs",
    "compress_pair_model",
]


def load_labeled_scores_by_group(
    tables_dir: str, group_by: str = "0", where: str = "true"
) -> dict:
    """Return a mapping from each group key to its scores (ascending) and their labels."""
    agg_exprs = "list(score ORDER BY score, y), list(y ORDER BY score, y)"
    _, rows = run_sql(
        tables_dir,
        f"SELECT {group_by}, {agg_exprs} FROM {sql.LABELED_SCORES} WHERE {where} GROUP BY 1",
    )
    return {key: (np.array(scores), np.array(y)) for key, scores, y in rows}


def test_approx_curve_metrics(run_job, tables):
    (row,), (scores, y) = (
        run_job("approx_curve_metrics", tables)[1],
        load_labeled_scores_by_group(tables)[0],
    )
    assert (row.n_pos, row.n_neg) == (sum(y > 0), sum(y < 0))
    for metric in ("auroc", "auprc", "best_f1"):
        assert row[metric] == pytest.approx(brute.metrics(scores, y)[metric], abs=0.002)


def test_approx_score_quantiles(run_job, tables):
    actual = defaultdict(list)
    groups = load_labeled_scores_by_group(tables, "(source_id, y > 0)")
    for row in run_job("approx_score_quantiles", tables)[1]:
        actual[row.source_id, row.is_positive].append((row.pct, row.score, row.n_rows))
    assert actual.keys() == groups.keys()
    for key, (scores, _) in groups.items():
        (percentiles, values, row_counts), n = np.array(sorted(actual[key])).T, len(
            scores
        )
        assert percentiles.tolist() == [1, 5, 25, 50, 75, 95, 99] and set(
            row_counts
        ) == {n}
        assert_within_rank_error(scores, values, percentiles * n / 100, 0.005 * n + 1)


def test_thinned_curves(run_job, tables):
    point_numbers, thresholds, tp, fp, *_ = np.array(
        sorted(run_job("thinned_curves", tables)[1])
    ).T
    scores, y = load_labeled_scores_by_group(tables)[0]
    assert point_numbers.tolist() == list(range(1, 1001))
    assert_within_rank_error(
        -scores[::-1], -thresholds, point_numbers * len(y) / 1000, len(y) / 2000 + 1
    )
    np.testing.assert_array_equal(
        [tp, fp], brute.counts_at_thresholds(scores, y, thresholds)
    )


def test_stream_running_auroc(run_job, tables):
    rows = run_job("stream_running_auroc", tables)[1]
    groups = load_labeled_scores_by_group(tables, "scorer")
    assert len(rows) == len(groups)
    for scorer, *metrics in rows:
        scores, y = groups[scorer]
        expected = [sum(y > 0), sum(y < 0), brute.roc_area(scores, y)]
        assert metrics == pytest.approx(expected, abs=0.005)


def test_calibration_reliability_uses_held_out_requests(spark, run_job, tables):
    train_df, _ = split(load_labeled_scores(spark, tables), "request_id")
    held_out = load_labeled_scores_by_group(
        tables, "scorer", f"NOT {sql.is_train_sql('request_id')}"
    )
    expected = []
    for calibration in calibrate(train_df, "scorer").collect():
        scores, y = held_out.get(calibration.scorer, np.zeros((2, 0)))
        probabilities = np.exp(
            -np.logaddexp(0, -(calibration.slope * scores + calibration.bias))
        )
        bin_ids = np.minimum(probabilities * 10, 9).astype(int)
        for bin_id in set(bin_ids.tolist()):
            in_bin = bin_ids == bin_id
            means = probabilities[in_bin].mean(), (y[in_bin] > 0).mean()
            expected.append((calibration.scorer, bin_id, int(in_bin.sum()), *means))
    actual = {row[:2]: row[2:] for row in run_job("calibration_reliability", tables)[1]}
    assert actual == {row[:2]: pytest.approx(row[2:], abs=1e-5) for row in expected}


def poisson(mean: float):
    pmf = [math.exp(-mean) * mean**k / math.factorial(k) for k in range(40)]
    return lambda x: np.cumsum(pmf)[x.astype(int)]


@pytest.mark.parametrize(
    "name, copies, laws",
    [
        (
            "synth_single_vector",
            1,
            (lambda x: 1 - (1 - x) ** 3, lambda x: 1 - np.exp(-x / 2)),
        ),
        ("synth_vector_pairs", 2, (poisson(2), poisson(1))),
    ],
)
def test_synthetic_tables_match_expected_distributions(
    run_job, tables, name, copies, laws
):
    ids, labels, features = map(np.array, zip(*sorted(run_job(name, tables)[1])))
    n_per_class = run_sql(tables, "SELECT count(*) // 2 FROM labeled_vectors")[1][0][0]
    assert (
        ids.tolist() == list(range(2 * n_per_class))
        and labels.tolist() == [1] * n_per_class + [-1] * n_per_class
    )
    np.testing.assert_array_equal(features, np.tile(features[:, :5], copies))
    for cdf, samples in zip(laws, np.split(features, 2)):
        for values in np.sort(samples, axis=0).T:
            empirical_cdf = values.searchsorted(values, "right") / n_per_class
            assert np.abs(empirical_cdf - cdf(values)).max() <= 3 / n_per_class**0.5


def test_compress_pair_model(spark, run_job, tables):
    pairs_sql = f"""(
        SELECT {sql.SIGNED_LABEL} AS y, l.x AS u, r.x AS v FROM pair_judgments
        JOIN {sql.ENTITIES} l ON l.entity_id = left_id
        JOIN {sql.ENTITIES} r ON r.entity_id = right_id WHERE y IS NOT NULL)"""
    y, u, v = brute.Examples.from_sql(tables, pairs_sql)
    model = load_stored_model(spark, tables, "wide_live", 64)
    left, singular_values, right = np.linalg.svd(model.matrix)
    scores_by_rank = np.cumsum(
        [a @ left * singular_values * (right @ b) for a, b in zip(u, v)], axis=1
    )
    rows = sorted(run_job("compress_pair_model", tables)[1])
    assert [row.model_rank for row in rows] == [2, 4, 8, 16, 32, 64] and rows[
        -1
    ].rms_error == 0
    for row in rows:
        scores = scores_by_rank[:, row.model_rank - 1]
        rmse = np.sqrt(np.mean((scores - scores_by_rank[:, -1]) ** 2))
        assert row[1:4] == pytest.approx(
            (len(y), rmse, brute.roc_area(scores, y)), abs=1e-3
        )
    within_tolerance = [row for row in rows if row.auroc >= rows[-1].auroc - 0.01]
    assert [row for row in rows if row.chosen] == within_tolerance[:1]
