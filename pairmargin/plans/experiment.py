"""Main pipeline: split, scale, train, select a threshold, evaluate on the test set and save."""

from __future__ import annotations

import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pairmargin.errors import ModelError
from pairmargin.frames import cached, create_local_df
from pairmargin.functions.draws import DEFAULT_SEED, TRAIN_SHARE, is_training
from pairmargin.functions.vectors import apply_scaler
from pairmargin.model import Classifier, Scaler
from pairmargin.operators.preparation import labelled, coerce_features, with_status
from pairmargin.operators.scaling import fit_scaler
from pairmargin.plans.evaluation import METRICS_SCHEMA, judge
from pairmargin.sources.folders import materialize, short_lived_tables, write_table
from pairmargin.sources.models import load_classifier, save_classifier
from pairmargin.sources.synthetic import single_vectors, vector_pairs
from pairmargin.training.dataset import with_random_keys
from pairmargin.training.fit import fit
from pairmargin.training.settings import FitResult, TrainingSettings

HIGH_ITERATION_SETTINGS = TrainingSettings(max_iter=400)

_REPORT = (
    "n_rows bigint, n_train bigint, n_test bigint, n_skipped bigint, means array<double>, "
    "stds array<double>, weights array<double>, intercept double, objective double, "
    f"{METRICS_SCHEMA}, n_iterations int, converged boolean, gap double, seconds double"
)


@dataclass(frozen=True)
class Experiment:
    """Configuration for training and evaluating a model.

    Attributes:
        key: the column that determines the train/test split. If ``None``, each row is assigned
            independently, including duplicates, and the split is reproducible across runs.
        d: the dimension of a single vector. Rows of other lengths are quarantined.
        pairs: also accept rows of length ``2 * d`` as packed pairs.
        with_mean, with_std: center and scale the features using training set statistics.
        keep_statistics: fit the scaler even if scaling is disabled, so that the report and the
            saved model include the training feature statistics.
        threshold: a fixed decision threshold. Defaults to the best-F1 threshold on the test set.
    """

    key: str | None
    d: int
    pairs: bool = False
    settings: TrainingSettings = HIGH_ITERATION_SETTINGS
    with_mean: bool = False
    with_std: bool = False
    keep_statistics: bool = False
    train_share: float = TRAIN_SHARE
    seed: int = DEFAULT_SEED
    threshold: float | None = None


def with_train_test_split(rows: DataFrame, experiment: Experiment) -> DataFrame:
    """Coerce ``features``, add a ``status`` and set ``side`` to train or test for valid rows."""
    d = experiment.d
    pairs = experiment.pairs
    key = experiment.key
    rows = coerce_features(rows, d, pairs, experiment.with_mean or experiment.with_std)
    if key is None:
        rows = with_random_keys(rows.select("label", "features"), experiment.seed)
        key = "key"
    is_train = is_training(col(key), experiment.train_share, experiment.seed)
    split_col = when(col("status") == "ok", when(is_train, "train").otherwise("test"))
    return with_status(rows, d, pairs).withColumn("side", split_col)


def _scale_and_fit(
    train_df: DataFrame, experiment: Experiment
) -> tuple[Scaler | None, FitResult]:
    if not (experiment.with_mean or experiment.with_std or experiment.keep_statistics):
        return None, fit(train_df, experiment.settings, experiment.d)
    with cached(train_df.select("label", "features")) as train_df:
        dense_df = coerce_features(train_df, experiment.d, dense=True)
        scaler = fit_scaler(
            dense_df, experiment.d, experiment.with_mean, experiment.with_std
        )
        train_df = train_df.withColumn(
            "features", apply_scaler(col("features"), scaler)
        )
        return scaler, fit(train_df, experiment.settings, experiment.d)


@short_lived_tables()
def train_and_evaluate(
    rows: DataFrame, output: str, experiment: Experiment
) -> DataFrame:
    """Run an experiment on unvalidated labeled rows and return a single-row report.

    ``features`` may be numeric arrays, sparse structs or Spark vectors. ``rows`` is scanned twice:
    once for the training rows and once for the rest. Writes ``quarantine``, ``model``, ``report``
    and the test set's ``thresholds``, ``pr_curve`` and ``roc_curve`` under ``output``. The report
    describes the model as reloaded from storage.
    """
    spark = rows.sparkSession
    start_time = time.monotonic()
    rows = with_train_test_split(rows, experiment)
    is_train = col("side").eqNullSafe("train")
    non_train_df = materialize(rows.where(~is_train).drop("side"))
    n_skipped = write_table(
        non_train_df.where("status != 'ok'"), f"{output}/quarantine"
    ).count()
    scaler, fit_result = _scale_and_fit(labelled(rows.where(is_train)), experiment)
    test_df = labelled(non_train_df.where("status = 'ok'"))
    metrics = judge(
        test_df, Classifier(fit_result.model, scaler), output, experiment.threshold
    )

    classifier = Classifier(fit_result.model, scaler, metrics["threshold"] or 0.0)
    save_classifier(spark, classifier, f"{output}/model")
    reloaded = load_classifier(spark, f"{output}/model")
    if reloaded != classifier:
        raise ModelError(
            f"the model in {output}/model is not the one that was just saved"
        )

    n_test = metrics["n_pos"] + metrics["n_neg"]
    report = {
        **fit_result.as_record(),
        **reloaded.model.as_record(),
        **(asdict(reloaded.scaler) if scaler else {}),
        **metrics,
        "n_rows": fit_result.n_rows + n_test + n_skipped,
        "n_train": fit_result.n_rows,
        "n_test": n_test,
        "n_skipped": n_skipped,
        "seconds": time.monotonic() - start_time,
    }
    return write_table(create_local_df(spark, [report], _REPORT), f"{output}/report")


def run_acceptance_test(
    spark: SparkSession,
    output: str,
    n_rows: int = 100_000,
    d: int = 5,
    seed: int = DEFAULT_SEED,
    pairs: bool = False,
    settings: TrainingSettings = HIGH_ITERATION_SETTINGS,
) -> DataFrame:
    """Run the pipeline on synthetic data. Expect ROC AUC above 0.99 for single vectors with d=5."""
    rows = (vector_pairs if pairs else single_vectors)(spark, n_rows, d, seed)
    return train_and_evaluate(
        rows, output, Experiment("id", d, pairs, settings, seed=seed)
    )
