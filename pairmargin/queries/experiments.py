"""Experiment queries: training with holdout evaluation, tuning, validation and model promotion."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from pairmargin.errors import InputError
from pairmargin.frames import union_all
from pairmargin.ml import MarginClassifier
from pairmargin.operators.preparation import labelled, split, filter_valid_rows
from pairmargin.operators.scoring import classify, with_score
from pairmargin.plans import retraining, selection
from pairmargin.plans.experiment import (
    HIGH_ITERATION_SETTINGS,
    Experiment,
    run_acceptance_test,
    train_and_evaluate,
    with_train_test_split,
)
from pairmargin.queries import fragments as sql
from pairmargin.queries.inputs import (
    GD_DECAY_SETTINGS,
    READING_WIDTH,
    SPARSE_WIDTH,
    WIDTH,
    load_valid_labeled_pairs,
    load_valid_labeled_vectors,
)
from pairmargin.sources import tables
from pairmargin.sources.folders import new_temp_path
from pairmargin.sources.models import ModelRegistry, load_classifier
from pairmargin.sources.quarantine import write_with_quarantine

_MODEL = ("weights", "intercept", "objective")
_METRICS = ("threshold", "best_f1", "auroc", "auprc", "accuracy")
_WEIGHTED = (
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "weighted_tpr",
    "weighted_fpr",
)


def _run_experiment(
    spark: SparkSession, folder: str, table: tables.Table, **choices
) -> DataFrame:
    df = table.load(spark, folder)
    output_path = new_temp_path(spark, "experiment")
    experiment = Experiment(table.key, pairs=table.holds_pairs, **choices)
    return train_and_evaluate(df, output_path, experiment)


def train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labeled vectors and return the reloaded model with all its test metrics."""
    report_df = _run_experiment(
        spark, folder, tables.LABELED_VECTORS, d=WIDTH, keep_statistics=True
    )
    return report_df.select(
        "n_train", "n_test", "n_skipped", *_MODEL, *_METRICS, *_WEIGHTED
    )


def train_evaluate_synthetic(spark: SparkSession, folder: str) -> DataFrame:
    """Verify an installation by training and evaluating on synthetic data sized like the input."""
    n_rows = tables.LABELED_VECTORS.load(spark, folder).count()
    report_df = run_acceptance_test(
        spark, new_temp_path(spark, "acceptance"), n_rows, WIDTH
    )
    return report_df.select("n_rows", "n_train", "n_test", *_MODEL, *_METRICS)


def train_evaluate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate a model of the interactions between the two vectors of a packed pair."""
    report_df = _run_experiment(spark, folder, tables.LABELED_PAIRS, d=WIDTH)
    return report_df.select("n_train", "n_test", "n_skipped", *_MODEL, *_METRICS)


def train_evaluate_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """Train without a key column and return each valid row's split and score, plus the model."""
    df = tables.LABELED_VECTORS.load(spark, folder).select("label", "features")
    experiment = Experiment(key=None, d=WIDTH)
    output_path = new_temp_path(spark, "experiment")
    report_df = train_and_evaluate(df, output_path, experiment).withColumn(
        "side", lit("model")
    )
    valid_df = labelled(with_train_test_split(df, experiment).where("side IS NOT NULL"))
    scored_df = with_score(
        valid_df, load_classifier(spark, f"{output_path}/model").model
    )
    return union_all(
        [
            scored_df.select("side", "label", "features", "score"),
            report_df.select("side", *_MODEL, "threshold", "accuracy", "auroc"),
        ]
    )


def train_serve_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate on the sparse vectors, then classify all of them with the saved model."""
    table = tables.SPARSE_VECTORS
    output_path = new_temp_path(spark, "experiment")
    df = table.load(spark, folder)
    experiment = Experiment(table.key, SPARSE_WIDTH)
    report_df = train_and_evaluate(df, output_path, experiment).withColumn(
        "role", lit("model")
    )
    predictions_df = classify(
        with_train_test_split(df, experiment),
        load_classifier(spark, f"{output_path}/model"),
    )
    role = when(col("fault").isNull(), coalesce("side", lit("unlabeled")))
    predictions_df = predictions_df.select(
        table.key,
        role.otherwise("rejected").alias("role"),
        "score",
        "prediction",
        "fault",
    )
    written_df = write_with_quarantine(
        predictions_df, col("fault").isNull(), f"{output_path}/scores"
    )
    return union_all(
        [
            written_df.drop("fault", "outcome"),
            report_df.select("role", *_MODEL, "threshold"),
        ]
    )


def train_evaluate_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate on mixed-unit readings, standardized with training set statistics."""
    report_df = _run_experiment(
        spark, folder, tables.READINGS, d=READING_WIDTH, with_mean=True, with_std=True
    )
    return report_df.select("n_train", "n_test", "means", "stds", *_MODEL, *_METRICS)


def train_ml_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a ``pyspark.ml`` pipeline, then classify the held-out readings."""
    valid_df = filter_valid_rows(tables.READINGS.load(spark, folder), READING_WIDTH)
    train_df, test_df = split(valid_df, "reading_id")
    if train_df.isEmpty():
        raise InputError("there are no usable training rows")
    stages = [
        VectorAssembler(
            inputCols=list(tables.READINGS.feature_columns), outputCol="assembled"
        ),
        StandardScaler(inputCol="assembled", outputCol="standardized", withMean=True),
        MarginClassifier(featuresCol="standardized", rawPredictionCol="score"),
    ]
    pipeline_path = new_temp_path(spark, "stages")
    Pipeline(stages=stages).fit(train_df).save(pipeline_path)
    predictions_df = PipelineModel.load(pipeline_path).transform(test_df)
    return predictions_df.select("reading_id", "label", "score", "prediction")


def train_evaluate_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate with gradient descent, which gives a reproducible model and metrics."""
    report_df = _run_experiment(
        spark, folder, tables.LABELED_VECTORS, d=WIDTH, settings=GD_DECAY_SETTINGS
    )
    return report_df.select("n_train", "n_test", *_MODEL, *_METRICS)


_TESTED_DESCENT = f"""
sided AS (SELECT *, {sql.is_train_sql("vector_id")} AS trains FROM {sql.VALID_LABELED_VECTORS}),
m AS MATERIALIZED (FROM {sql.gradient_descent_sql("(FROM sided WHERE trains)", sql.DECAY_RUN)} WHERE t = 100),
tested AS (SELECT source_id, y, {sql.score()} AS score FROM sided, m WHERE NOT trains)"""

TRAIN_EVALUATE_GD_SQL = f"""
WITH {_TESTED_DESCENT}
SELECT n_rows AS n_train, n_pos + n_neg AS n_test, weights, intercept, objective, threshold,
       best_f1, auroc, auprc, (tp + n_neg - fp) / n_test AS accuracy
FROM m, {sql.summary("tested")}"""


def tune_regularization(spark: SparkSession, folder: str) -> DataFrame:
    """Compare four regularization strengths and save the model that ranks held-out rows best."""
    df = load_valid_labeled_vectors(spark, folder)
    model_path = new_temp_path(spark, "tuned")
    reg_params = [0.001, 0.01, 0.1, 1.0]
    return selection.choose_regularization(
        df, "vector_id", WIDTH, reg_params, model_path
    )


def tune_step_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compare five step sizes and flag the one with the lowest objective after equal iterations."""
    step_sizes = [0.0001, 0.001, 0.01, 0.1, 1.0]
    return selection.choose_step_size(
        load_valid_labeled_vectors(spark, folder), WIDTH, step_sizes, GD_DECAY_SETTINGS
    )


_STEP_SIZE_RUNS = f"""(
    SELECT step_size AS run, true AS decay, step_size, {sql.ZERO_MODEL} AS w
    FROM unnest([0.0001, 0.001, 0.01, 0.1, 1]) s(step_size))"""

TUNE_STEP_SIZE_SQL = f"""
SELECT step_size, weights, intercept, objective,
       row_number() OVER (ORDER BY objective, step_size) = 1 AS chosen
FROM {sql.gradient_descent_sql(sql.VALID_LABELED_VECTORS, _STEP_SIZE_RUNS)} WHERE t = 100"""


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a pair model's metrics and their variability with 5-fold cross-validation."""
    return selection.run_cross_validation(
        load_valid_labeled_pairs(spark, folder),
        "pair_id",
        WIDTH,
        5,
        HIGH_ITERATION_SETTINGS,
    )


def backtest_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest retraining every Monday and report the metrics for each week."""
    return selection.run_weekly_backtest(
        load_valid_labeled_vectors(spark, folder), WIDTH
    )


def compare_source_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the test AUROC of each per-source model with that of the global model."""
    df = load_valid_labeled_vectors(spark, folder)
    return selection.compare_group_and_global_models(
        df, "vector_id", "source_id", WIDTH, GD_DECAY_SETTINGS
    )


COMPARE_SOURCE_MODELS_SQL = f"""
WITH {_TESTED_DESCENT},
own_tested AS (
    SELECT source_id, y, {sql.score(model="own")} AS score
    FROM sided JOIN {sql.descent_per_source_sql("(FROM sided WHERE trains)")} own
        ON run IS NOT DISTINCT FROM source_id
    WHERE NOT trains)
SELECT a.grp AS source_id, a.n_pos, a.n_neg, a.auroc AS own_auroc, b.auroc AS shared_auroc
FROM {sql.summary("own_tested", "source_id")} a
JOIN {sql.summary("tested", "source_id")} b ON a.grp IS NOT DISTINCT FROM b.grp"""


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Run champion/challenger promotion for the live model on a copy of the model table."""
    registry = ModelRegistry(spark, new_temp_path(spark, "registry"))
    registry.create(tables.STORED_MODELS.load(spark, folder))
    return retraining.train_and_promote_challenger(
        load_valid_labeled_vectors(spark, folder), "vector_id", registry, "quad_live"
    )
