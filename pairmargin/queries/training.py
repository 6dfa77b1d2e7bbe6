"""Training queries for dense, sparse and linked-pair data, using L-BFGS or gradient descent.

Also covers resuming from a checkpoint and warm-starting from a stored model.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pairmargin.frames import create_local_df
from pairmargin.operators.linking import build_packed_pairs
from pairmargin.operators.preparation import labelled, filter_valid_rows
from pairmargin.plans import retraining
from pairmargin.plans.experiment import HIGH_ITERATION_SETTINGS
from pairmargin.plans.multiclass import train_one_vs_rest
from pairmargin.plans.selection import fit_and_test
from pairmargin.queries import fragments as sql
from pairmargin.queries.inputs import (
    GD_DECAY_SETTINGS,
    ENTITY_WIDTH,
    SPARSE_WIDTH,
    WIDTH,
    load_valid_entities,
    load_stored_model,
    load_valid_labeled_pairs,
    load_valid_labeled_vectors,
)
from pairmargin.sources import tables
from pairmargin.sources.folders import new_temp_path, temporary_table
from pairmargin.training.dataset import TrainingSet
from pairmargin.training.fit import TrainingRun, fit, fit_runs
from pairmargin.training.settings import FitResult, TrainingSettings

_MODEL = "weights array<double>, intercept double, objective double"
_BOTH_RUNS = f"""(
    SELECT decay AS run, decay, 0.01 AS step_size, {sql.ZERO_MODEL} AS w
    FROM unnest([false, true]) d(decay))"""


def fit_lbfgs(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on all valid labeled vectors using L-BFGS with default settings."""
    fit_result = fit(load_valid_labeled_vectors(spark, folder))
    schema = f"n_rows bigint, d int, n_iterations int, {_MODEL}"
    return create_local_df(spark, [fit_result.as_record()], schema)


def fit_lbfgs_violator_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model at which the gradient, including violator decay, is zero.

    ``effective_reg_param`` is the regularization strength that gives the same model without decay.
    """
    settings = TrainingSettings(violator_decay=True)
    record = fit(load_valid_labeled_vectors(spark, folder), settings).as_record()
    record["effective_reg_param"] = settings.reg_param + record["violator_share"]
    schema = f"n_rows bigint, d int, n_iterations int, {_MODEL}, violator_share double"
    return create_local_df(spark, [record], f"{schema}, effective_reg_param double")


def _fit_with_and_without_decay(rows: DataFrame) -> dict[bool, FitResult]:
    """Run gradient descent with default settings, with and without violator decay."""
    runs = [
        TrainingRun(TrainingSettings("gd", violator_decay=decay))
        for decay in (False, True)
    ]
    with TrainingSet(rows, WIDTH) as training_set:
        return dict(zip((False, True), fit_runs(training_set, runs)))


def fit_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Run gradient descent on mixed single vectors and pairs, with and without violator decay."""
    results_by_decay = _fit_with_and_without_decay(
        load_valid_labeled_pairs(spark, folder)
    )
    records = (
        {
            **fit_result.as_record(),
            "violator_decay": decay,
            "n_steps": fit_result.n_iterations,
        }
        for decay, fit_result in results_by_decay.items()
    )
    schema = f"violator_decay boolean, n_rows bigint, n_steps int, {_MODEL}"
    return create_local_df(spark, records, schema)


def _until_converged_sql(history_sql: str) -> str:
    """Build SQL that truncates each run's history at the first step below the tolerance."""
    return f"""(
    SELECT * FROM (
        SELECT *, sqrt(list_dot_product(next_w, next_w)) AS next_size,
               list_distance(w, next_w) < 1e-9 * greatest(1, next_size) AS next_is_last
        FROM {history_sql})
    QUALIFY t <= coalesce(min(t + 1) FILTER (next_is_last) OVER (PARTITION BY run), 100))"""


FIT_GD_SQL = f"""
SELECT decay AS violator_decay, n_rows, t AS n_steps, weights, intercept, objective
FROM {_until_converged_sql(sql.gradient_descent_sql(sql.VALID_LABELED_PAIRS, _BOTH_RUNS))}
QUALIFY t = max(t) OVER (PARTITION BY run)"""


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the objective after each gradient descent step, for checking convergence."""
    records = (
        {"violator_decay": decay, **progress._asdict()}
        for decay, fit_result in _fit_with_and_without_decay(
            load_valid_labeled_vectors(spark, folder)
        ).items()
        for progress in fit_result.history
    )
    schema = (
        "violator_decay boolean, iteration int, objective double, violator_share double"
    )
    return create_local_df(spark, records, schema)


TRAINING_SUMMARY_SQL = f"""
SELECT decay AS violator_decay, t AS iteration, objective, violator_share
FROM {_until_converged_sql(sql.gradient_descent_sql(sql.VALID_LABELED_VECTORS, _BOTH_RUNS))}"""


def fit_gd_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop gradient descent after step 40, then resume it using only its checkpoint."""
    train_df = load_valid_labeled_vectors(spark, folder)
    output_path = new_temp_path(spark, "descent")
    retraining.resume_training(
        train_df, WIDTH, output_path, GD_DECAY_SETTINGS, stop_after=40
    )
    return retraining.resume_training(train_df, WIDTH, output_path, GD_DECAY_SETTINGS)


FIT_GD_RESTART_SQL = f"""
SELECT n_rows, 40 AS resumed_after, weights, intercept, objective
FROM {sql.gradient_descent_sql(sql.VALID_LABELED_VECTORS, sql.DECAY_RUN)} WHERE t = 100"""


def fit_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the outdated pair model, warm-starting gradient descent from its weights."""
    train_df = load_valid_labeled_pairs(spark, folder)
    initial_model = load_stored_model(spark, folder, "pair_old")
    return retraining.retrain_with_warm_start(
        train_df, initial_model, new_temp_path(spark, "refreshed"), GD_DECAY_SETTINGS
    )


FIT_WARM_START_SQL = f"""
SELECT n_rows, weights, intercept, objective, first(objective) OVER (ORDER BY t) AS start_objective
FROM {sql.gradient_descent_sql(sql.VALID_LABELED_PAIRS, sql.warm_start_run_sql("pair_old"))} QUALIFY t = 100"""


def fit_minibatch(spark: SparkSession, folder: str) -> DataFrame:
    """Run mini-batch SGD, drawing a new random 10% sample of the vectors at each step."""
    settings = replace(GD_DECAY_SETTINGS, batch_fraction=0.1)
    fit_result = fit(load_valid_labeled_vectors(spark, folder), settings, WIDTH)
    return create_local_df(
        spark, [fit_result.as_record()], f"n_rows bigint, n_drawn bigint, {_MODEL}"
    )


def fit_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Train one model per source and write them to a single model table."""
    train_df = load_valid_labeled_vectors(spark, folder)
    output_path = new_temp_path(spark, "feed-models")
    models_df = retraining.train_models_per_group(
        train_df, "source_id", WIDTH, output_path, GD_DECAY_SETTINGS
    )
    return models_df.select("source_id", "n_rows", "weights", "intercept", "objective")


FIT_PER_SOURCE_SQL = f"""
SELECT run AS source_id, n_rows, weights, intercept, objective
FROM {sql.descent_per_source_sql(sql.VALID_LABELED_VECTORS)}"""


def fit_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all pairwise feature interactions of the sparse vectors and evaluate on held-out rows."""
    valid_df = filter_valid_rows(
        tables.SPARSE_VECTORS.load(spark, folder), SPARSE_WIDTH
    )
    return fit_and_test(valid_df, "sparse_id", SPARSE_WIDTH)


def fit_linked_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a directed match score between entities from labeled pair judgments."""
    judgments_df = labelled(tables.PAIR_JUDGMENTS.load(spark, folder))
    pairs_df = build_packed_pairs(
        judgments_df, tables.ENTITY_VECTORS.load(spark, folder), ENTITY_WIDTH
    )
    with temporary_table(
        pairs_df.select("judgment_id", "label", "features")
    ) as materialized_df:
        return fit_and_test(materialized_df, "judgment_id", ENTITY_WIDTH)


def fit_one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Train a one-vs-rest classifier with one binary model per entity category."""
    return train_one_vs_rest(
        load_valid_entities(spark, folder),
        "entity_id",
        ENTITY_WIDTH,
        HIGH_ITERATION_SETTINGS,
    )
