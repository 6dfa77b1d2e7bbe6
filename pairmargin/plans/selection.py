"""Hyperparameter tuning and model validation. Models in a job share passes over the training data.

All jobs expect validated rows; see ``operators.preparation``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, when

from pairmargin.frames import collect_at_most, create_local_df
from pairmargin.functions.dates import utc_week, week_start
from pairmargin.functions.draws import assign_fold
from pairmargin.model import Model
from pairmargin.operators.curves import class_counts, roc_aucs, roc_aucs_from_counts
from pairmargin.operators.preparation import split
from pairmargin.operators.scoring import score_by_key, score_with_all_models, with_score
from pairmargin.sources.folders import materialize, short_lived_tables
from pairmargin.sources.models import save_model
from pairmargin.training.dataset import TrainingSet
from pairmargin.training.fit import TrainingRun, fit, fit_runs
from pairmargin.training.per_group import fit_per_group
from pairmargin.training.probes import TrainingTarget
from pairmargin.training.settings import FitResult, TrainingSettings

_MODEL_SCHEMA = "weights array<double>, intercept double, objective double"
_MODEL_COLUMNS = ("weights", "intercept", "objective")
_MAX_WEEKS = 10_000


def _fit_to_record(result: FitResult, **fields: object) -> dict:
    return {**result.as_record(), "n_train": result.n_rows, **fields}


def _n_test_column() -> Column:
    return (col("n_pos") + col("n_neg")).alias("n_test")


@short_lived_tables()
def held_out_areas(test: DataFrame, models: Sequence[Model]) -> tuple[int, list[float]]:
    """Return the row count of a dense test set and each model's ROC AUC on it."""
    scored_df = score_with_all_models(test, models, models[0].d)
    auc_rows = sorted(roc_aucs(scored_df, ["model_no"]).collect())
    if not auc_rows:
        return 0, [0.0] * len(models)
    return auc_rows[0].n_pos + auc_rows[0].n_neg, [row.auroc for row in auc_rows]


@short_lived_tables()
def fit_and_test(
    rows: DataFrame, key: str, d: int, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Split by ``key``, fit a model on the training set and report its ROC AUC on the test set."""
    train_df, test_df = split(rows, key)
    fit_result = fit(train_df, settings, d)
    auc_row = (
        roc_aucs(with_score(test_df, fit_result.model))
        .select(_n_test_column(), "auroc")
        .first()
    )
    schema = f"n_train bigint, n_test bigint, {_MODEL_SCHEMA}, auroc double"
    return create_local_df(
        rows.sparkSession, [_fit_to_record(fit_result, **auc_row.asDict())], schema
    )


def choose_regularization(
    rows: DataFrame,
    key: str,
    d: int,
    reg_params: Sequence[float],
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a model per regularization strength and save the one with the best held-out ROC AUC.

    The saved model is marked ``chosen``. Ties go to the stronger regularization.
    """
    train_df, test_df = split(rows, key)
    with TrainingSet(train_df, d) as dataset:
        fit_results = fit_runs(
            dataset,
            [TrainingRun(replace(settings, reg_param=value)) for value in reg_params],
        )
    n_test, aucs = held_out_areas(test_df, [result.model for result in fit_results])
    best_idx = max(range(len(fit_results)), key=lambda i: (aucs[i], reg_params[i]))
    save_model(rows.sparkSession, fit_results[best_idx].model, model_path)
    records = (
        _fit_to_record(
            result,
            reg_param=reg_params[i],
            n_test=n_test,
            auroc=aucs[i],
            chosen=i == best_idx,
        )
        for i, result in enumerate(fit_results)
    )
    schema = f"reg_param double, n_train bigint, n_test bigint, {_MODEL_SCHEMA}, auroc double"
    return create_local_df(rows.sparkSession, records, f"{schema}, chosen boolean")


def choose_step_size(
    rows: DataFrame, d: int, step_sizes: Sequence[float], settings: TrainingSettings
) -> DataFrame:
    """Run gradient descent with each step size and mark the lowest objective as ``chosen``.

    Ties go to the smaller step size.
    """
    with TrainingSet(rows, d) as dataset:
        runs = [
            TrainingRun(replace(settings, solver="gd", step_size=size))
            for size in step_sizes
        ]
        fit_results = fit_runs(dataset, runs)
    best_idx = min(
        range(len(fit_results)), key=lambda i: (fit_results[i].objective, step_sizes[i])
    )
    records = (
        _fit_to_record(result, step_size=step_sizes[i], chosen=i == best_idx)
        for i, result in enumerate(fit_results)
    )
    return create_local_df(
        rows.sparkSession, records, f"step_size double, {_MODEL_SCHEMA}, chosen boolean"
    )


def run_cross_validation(
    rows: DataFrame,
    key: str,
    d: int,
    n_folds: int = 5,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run k-fold cross-validation and return each fold's model, held-out ROC AUC and accuracy."""
    rows = rows.select(
        "label", "features", assign_fold(col(key), n_folds).alias("fold")
    )
    with TrainingSet(rows, d, group=col("fold")) as dataset:
        test_folds = dataset.groups if len(dataset.groups) > 1 else []
        fit_results = fit_runs(
            dataset,
            [
                TrainingRun(settings, TrainingTarget({*test_folds} - {fold}))
                for fold in test_folds
            ],
        )
    records = (
        _fit_to_record(result, fold=fold)
        for fold, result in zip(test_folds, fit_results)
    )
    models_df = create_local_df(
        rows.sparkSession, records, f"fold int, n_train bigint, {_MODEL_SCHEMA}"
    )
    n_correct = when(col("threshold") >= 0, col("pos")).otherwise(col("neg"))
    counts_df = class_counts(score_by_key(rows, models_df, "fold", d), ["fold"])
    return (
        roc_aucs_from_counts(
            counts_df.withColumn("right", n_correct), ["fold"], also_sum=["right"]
        )
        .join(models_df, "fold")
        .select("fold", "n_train", _n_test_column(), *_MODEL_COLUMNS, "auroc", "right")
        .withColumn("accuracy", col("right") / col("n_test"))
        .drop("right")
    )


def run_weekly_backtest(
    rows: DataFrame, d: int, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """For each week, train on all data available before its Monday and report that week's ROC AUC.

    A row is tested in the week of its ``observed_at``, but is only available for training after
    both its ``observed_at`` and ``arrived_at``.
    """
    rows = rows.where(col("observed_at").isNotNull()).select(
        "label",
        "features",
        utc_week(col("observed_at")).alias("week"),
        utc_week(greatest("observed_at", "arrived_at")).alias("week_known"),
    )
    observed_weeks = collect_at_most(
        rows.select("week").distinct(), _MAX_WEEKS, "weeks"
    )
    with TrainingSet(rows, d, group=col("week_known")) as dataset:
        first_week = min(dataset.groups, default=0)
        test_weeks = sorted(row.week for row in observed_weeks if row.week > first_week)
        fit_results = fit_runs(
            dataset,
            [
                TrainingRun(settings, TrainingTarget(range(first_week, week)))
                for week in test_weeks
            ],
        )
    records = (
        _fit_to_record(result, week=week)
        for week, result in zip(test_weeks, fit_results)
    )
    models_df = create_local_df(
        rows.sparkSession, records, f"week int, n_train bigint, {_MODEL_SCHEMA}"
    )
    week_start_col = week_start(col("week")).alias("week_start")
    return (
        roc_aucs(score_by_key(rows, models_df, "week", d), ["week"])
        .join(models_df, "week")
        .select(week_start_col, "n_train", _n_test_column(), *_MODEL_COLUMNS, "auroc")
    )


def compare_group_and_global_models(
    rows: DataFrame, key: str, by: str, d: int, settings: TrainingSettings
) -> DataFrame:
    """Return each group's held-out ROC AUC for its own model and for the global model.

    Groups with no training rows or no test rows are excluded.
    """
    train_df, test_df = split(rows, key)
    group_models_df = materialize(fit_per_group(train_df, by, d, settings))
    global_scored_df = with_score(
        test_df, fit(train_df, settings, d).model
    ).withColumnRenamed("score", "shared")
    stack_expr = "stack(2, 'own_auroc', score, 'shared_auroc', shared) AS (kind, score)"
    scored_df = score_by_key(global_scored_df, group_models_df, by, d).select(
        by, "label", expr(stack_expr)
    )
    grouped_aucs = roc_aucs(scored_df, [by, "kind"]).groupBy(by, "n_pos", "n_neg")
    return grouped_aucs.pivot("kind", ["own_auroc", "shared_auroc"]).max("auroc")
