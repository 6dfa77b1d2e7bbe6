"""Tests for jobs with non-exact models: check near-optimality and the derived metrics."""

import numpy as np
import pytest

from pairmargin.queries import fragments as sql
from pairmargin.queries import training
from tests import brute
from tests.brute import Examples
from tests.compare import assert_same_rows, run_sql

JOBS = [
    "train_evaluate",
    "train_evaluate_pairs",
    "train_evaluate_standardized",
    "train_evaluate_synthetic",
    "train_evaluate_keyless",
    "train_serve_sparse",
    "train_ml_stages",
    "fit_lbfgs",
    "fit_lbfgs_violator_decay",
    "fit_minibatch",
    "fit_sparse",
    "fit_linked_pairs",
    "fit_one_vs_rest",
    "tune_regularization",
    "cross_validate",
    "backtest_weekly",
    "retrain_and_promote",
]


@pytest.fixture
def rows_of(run_job):
    return lambda job_name, data_dir: run_job(job_name, data_dir)[1]


def load_train_test_split(
    data_dir: str, source_sql: str, key: str
) -> tuple[Examples, Examples]:
    conditions = sql.is_train_sql(key), f"NOT {sql.is_train_sql(key)}"
    return tuple(
        Examples.from_sql(data_dir, f"{source_sql} WHERE {condition}")
        for condition in conditions
    )


def assert_near_optimum(result, train: Examples, reg: float = 0.1) -> None:
    assert result.objective == pytest.approx(train.objective(result, reg))
    assert -1e-9 <= result.objective - train.minimum(reg) <= 0.005


def assert_test_metrics_match(
    result, train: Examples, test: Examples, reg: float = 0.1
) -> None:
    assert (result.n_train, result.n_test) == (len(train.y), len(test.y))
    assert_near_optimum(result, train, reg)
    expected = brute.metrics(test.scores(result), test.y)
    reported = {
        name: value for name, value in result.asDict().items() if name in expected
    }
    assert reported == pytest.approx({name: expected[name] for name in reported})


def count(data_dir: str, source_sql: str) -> int:
    return run_sql(data_dir, f"SELECT count(*) FROM {source_sql}")[1][0][0]


def test_train_evaluate(rows_of, tables):
    (result,) = rows_of("train_evaluate", tables)
    assert_test_metrics_match(
        result, *load_train_test_split(tables, sql.VALID_LABELED_VECTORS, "vector_id")
    )
    assert result.n_train + result.n_test + result.n_skipped == count(
        tables, "labeled_vectors"
    )
    assert result.weighted_recall == result.weighted_tpr == result.accuracy


def test_train_evaluate_pairs(rows_of, tables):
    (result,) = rows_of("train_evaluate_pairs", tables)
    assert_test_metrics_match(
        result, *load_train_test_split(tables, sql.VALID_LABELED_PAIRS, "pair_id")
    )
    assert result.n_train + result.n_test + result.n_skipped == count(
        tables, "labeled_pairs"
    )


def test_train_evaluate_standardized(rows_of, tables):
    (result,) = rows_of("train_evaluate_standardized", tables)
    source_sql = f"(SELECT *, features AS u, features AS v FROM {sql.READINGS} WHERE y IS NOT NULL)"
    train, test = load_train_test_split(tables, source_sql, "reading_id")
    means = train.u.mean(axis=0)
    stds = train.u.std(axis=0, ddof=1)
    stds[np.ptp(train.u, axis=0) == 0] = 0
    assert result.means == pytest.approx(means) and result.stds == pytest.approx(stds)
    assert result.stds[-1] == 0

    def standardize(examples: Examples) -> Examples:
        z = (examples.u - means) / np.where(stds > 0, stds, np.inf)
        return Examples(examples.y, z, z)

    assert_test_metrics_match(result, standardize(train), standardize(test))


def test_train_evaluate_synthetic(rows_of, sample_tables):
    (result,) = rows_of("train_evaluate_synthetic", sample_tables)
    assert result.n_rows == result.n_train + result.n_test
    assert result.n_rows == count(sample_tables, "labeled_vectors") // 2 * 2
    assert abs(result.n_train / result.n_rows - 0.7) <= 2.5 / result.n_rows**0.5
    assert result.auroc >= 0.99 and result.accuracy >= 0.96


def test_ml_stages_auroc_matches_standardized_job(rows_of, tables):
    _, y, scores, predictions = np.array(rows_of("train_ml_stages", tables)).T
    (baseline,) = rows_of("train_evaluate_standardized", tables)
    assert len(y) == baseline.n_test and np.array_equal(predictions > 0, scores >= 0)
    assert brute.roc_area(scores, y) == pytest.approx(baseline.auroc, abs=0.02)


def test_fit_lbfgs(rows_of, tables):
    (result,) = rows_of("fit_lbfgs", tables)
    examples = Examples.from_sql(tables, sql.VALID_LABELED_VECTORS)
    assert (result.n_rows, result.d) == (
        len(examples.y),
        5,
    ) and 1 <= result.n_iterations <= 100
    assert_near_optimum(result, examples)
    matrix = np.reshape(result.weights, (5, 5))
    np.testing.assert_allclose(matrix, matrix.T, atol=1e-12)


def test_violator_decay_adds_violator_fraction_to_regularization(rows_of, tables):
    (result,) = rows_of("fit_lbfgs_violator_decay", tables)
    examples = Examples.from_sql(tables, sql.VALID_LABELED_VECTORS)
    reg = 0.1 + np.mean(examples.y * examples.scores(result) < 1)
    assert result.effective_reg_param == pytest.approx(reg)
    assert result.objective == pytest.approx(examples.objective(result))
    assert examples.objective(result, reg) - examples.minimum(reg) <= 0.005


def test_fit_minibatch_approximates_full_batch_objective(rows_of, sample_tables):
    (result,) = rows_of("fit_minibatch", sample_tables)
    examples = Examples.from_sql(sample_tables, sql.VALID_LABELED_VECTORS)
    full_batch = run_sql(
        sample_tables, f"SELECT objective FROM ({training.FIT_GD_RESTART_SQL})"
    )
    assert result.n_rows == len(examples.y)
    assert result.n_drawn == pytest.approx(10 * result.n_rows, rel=0.05)
    assert result.objective == pytest.approx(examples.objective(result))
    assert result.objective == pytest.approx(full_batch[1][0][0], abs=0.01)


SPARSE_AS_DENSE = f"""(
    SELECT *, [coalesce(vals[list_position(ix, i::INT)], 0) FOR i IN range(256)] AS u, u AS v
    FROM {sql.SPARSE} WHERE y IS NOT NULL)"""


def test_fit_sparse(rows_of, tables):
    (result,) = rows_of("fit_sparse", tables)
    assert_test_metrics_match(
        result, *load_train_test_split(tables, SPARSE_AS_DENSE, "sparse_id")
    )


def test_train_serve_sparse(rows_of, tables):
    rows_by_id = {row.sparse_id: row for row in rows_of("train_serve_sparse", tables)}
    model, (train, test) = rows_by_id.pop(None), load_train_test_split(
        tables, SPARSE_AS_DENSE, "sparse_id"
    )
    assert_near_optimum(model, train)
    assert model.threshold == pytest.approx(
        brute.metrics(test.scores(model), test.y)["threshold"]
    )
    assert len(rows_by_id) == count(tables, "sparse_vectors")
    role_sql = f"CASE WHEN y IS NULL THEN 'unlabeled' WHEN {sql.is_train_sql('sparse_id')} THEN 'train' END"
    matrix = np.reshape(model.weights, (256, 256))
    _, valid_rows = run_sql(
        tables, f"SELECT sparse_id, {role_sql}, ix, vals FROM {sql.SPARSE}"
    )
    for sparse_id, role, indices, x in valid_rows:
        row, score = (
            rows_by_id.pop(sparse_id),
            x @ matrix[indices][:, indices] @ x + model.intercept,
        )
        assert (row.role, row.score) == (role or "test", pytest.approx(score))
        assert row.prediction == (1 if row.score >= model.threshold else -1)
    assert {row[1:4] for row in rows_by_id.values()} == {("rejected", None, None)}


def test_train_evaluate_keyless(rows_of, tables):
    model, *rows = sorted(
        rows_of("train_evaluate_keyless", tables), key=lambda row: row.side
    )
    valid_rows = run_sql(
        tables, f"SELECT y, features FROM {sql.VALID_LABELED_VECTORS}"
    )[1]
    assert_same_rows([(row.label, row.features) for row in rows], valid_rows)
    split, y, x, scores = (np.array(column) for column in list(zip(*rows))[:4])
    assert scores == pytest.approx(Examples(y, x, x).scores(model))
    assert abs((split == "train").mean() - 0.7) <= 2.5 / len(rows) ** 0.5
    assert_near_optimum(model, Examples(y, x, x).where(split == "train"))
    expected = brute.metrics(scores[split == "test"], y[split == "test"])
    assert model[-3:] == pytest.approx(
        [expected[name] for name in model.__fields__[-3:]]
    )


def test_fit_linked_pairs(rows_of, tables):
    (result,) = rows_of("fit_linked_pairs", tables)
    source_sql = f"""(
        SELECT judgment_id, {sql.SIGNED_LABEL} AS y, l.x AS u, r.x AS v FROM pair_judgments
        JOIN {sql.ENTITIES} l ON l.entity_id = left_id
        JOIN {sql.ENTITIES} r ON r.entity_id = right_id WHERE y IS NOT NULL)"""
    assert_test_metrics_match(
        result, *load_train_test_split(tables, source_sql, "judgment_id")
    )


def test_fit_one_vs_rest(rows_of, tables):
    results = sorted(rows_of("fit_one_vs_rest", tables))
    source_sql = f"(SELECT *, category AS y, x AS u, x AS v FROM {sql.ENTITIES} WHERE y IS NOT NULL)"
    train, test = load_train_test_split(tables, source_sql, "entity_id")
    categories = np.unique(train.y)
    assert [result.category for result in results] == categories.tolist()
    predictions = categories[
        np.argmax([test.scores(result) for result in results], axis=0)
    ]
    for result in results:
        train_mask, test_mask, pred_mask = (
            values == result.category for values in (train.y, test.y, predictions)
        )
        assert_near_optimum(result, train._replace(y=np.where(train_mask, 1.0, -1.0)))
        assert (result.n_train, result.n_test) == (train_mask.sum(), test_mask.sum())
        assert (result.n_assigned, result.n_correct) == (
            pred_mask.sum(),
            (test_mask & pred_mask).sum(),
        )


def test_tune_regularization(rows_of, tables):
    results = sorted(rows_of("tune_regularization", tables))
    assert [result.reg_param for result in results] == [0.001, 0.01, 0.1, 1.0]
    train, test = load_train_test_split(tables, sql.VALID_LABELED_VECTORS, "vector_id")
    best = max(results, key=lambda result: (result.auroc, result.reg_param))
    for result in results:
        assert_test_metrics_match(result, train, test, result.reg_param)
        assert result.chosen == (result is best)


def test_cross_validate(rows_of, tables):
    results = rows_of("cross_validate", tables)
    assert sorted(result.fold for result in results) == [0, 1, 2, 3, 4]
    fold_sql = "('0x' || md5('42:' || pair_id || ':fold')[:8])::BIGINT % 5"
    for result in results:
        train = Examples.from_sql(
            tables, f"{sql.VALID_LABELED_PAIRS} WHERE {fold_sql} <> {result.fold}"
        )
        test = Examples.from_sql(
            tables, f"{sql.VALID_LABELED_PAIRS} WHERE {fold_sql} = {result.fold}"
        )
        scores = test.scores(result)
        assert (result.n_train, result.n_test) == (len(train.y), len(test.y))
        assert_near_optimum(result, train)
        assert result.auroc == pytest.approx(brute.roc_area(scores, test.y))
        assert result.accuracy == pytest.approx(np.mean((scores >= 0) == (test.y > 0)))


def test_backtest_weekly(rows_of, tables):
    results = sorted(rows_of("backtest_weekly", tables))
    source_sql = f"""(
        SELECT *, date_trunc('week', make_timestamp(epoch_us(observed_at)))::DATE AS observed,
               make_timestamp(epoch_us(greatest(observed_at, arrived_at))) AS known
        FROM {sql.VALID_LABELED_VECTORS} WHERE observed_at IS NOT NULL)"""
    weeks_sql = f"SELECT DISTINCT observed FROM {source_sql} WHERE observed > (SELECT min(known) FROM {source_sql})"
    assert [(result.week_start,) for result in results] == sorted(
        run_sql(tables, weeks_sql)[1]
    )
    for result in results:
        train = Examples.from_sql(
            tables, f"{source_sql} WHERE known < DATE '{result.week_start}'"
        )
        test = Examples.from_sql(
            tables, f"{source_sql} WHERE observed = DATE '{result.week_start}'"
        )
        assert_test_metrics_match(result, train, test)


def test_retrain_and_promote(spark, rows_of, tables):
    (result,) = rows_of("retrain_and_promote", tables)
    train, test = load_train_test_split(tables, sql.VALID_LABELED_VECTORS, "vector_id")
    models_df = spark.read.parquet(f"{tables}/stored_models.parquet")
    live_model = models_df.where("model_name = 'quad_live'").first()
    assert_test_metrics_match(result, train, test)
    assert result.new_auroc == pytest.approx(
        brute.roc_area(test.scores(result), test.y)
    )
    assert result.live_auroc == pytest.approx(
        brute.roc_area(test.scores(live_model), test.y)
    )
    assert result.promoted == (result.new_auroc > result.live_auroc)
