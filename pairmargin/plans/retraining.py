"""Jobs that train on valid rows and save models: warm start, resume, promotion and per-group fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from pairmargin.frames import create_local_df
from pairmargin.model import Model
from pairmargin.operators.preparation import split
from pairmargin.plans.selection import held_out_areas
from pairmargin.sources.folders import write_table
from pairmargin.sources.models import ModelRegistry, get_model_by_name, save_model
from pairmargin.training.fit import fit
from pairmargin.training.per_group import fit_per_group
from pairmargin.training.resumable import fit_resumably
from pairmargin.training.settings import TrainingSettings

_MODEL_SCHEMA = "weights array<double>, intercept double, objective double"


def retrain_with_warm_start(
    rows: DataFrame, initial_model: Model, model_path: str, settings: TrainingSettings
) -> DataFrame:
    """Warm-start training from an existing model and save the result as a new model."""
    fit_result = fit(rows, settings, start=initial_model)
    save_model(rows.sparkSession, fit_result.model, model_path)
    record = {
        **fit_result.as_record(),
        "start_objective": fit_result.history[0].objective,
    }
    schema = f"n_rows bigint, {_MODEL_SCHEMA}, start_objective double"
    return create_local_df(rows.sparkSession, [record], schema)


def resume_training(
    rows: DataFrame,
    d: int,
    output: str,
    settings: TrainingSettings,
    stop_after: int | None = None,
) -> DataFrame:
    """Start gradient descent, or resume it from the checkpoint in ``<output>/state``.

    The model is saved to ``<output>/model`` once training converges or reaches ``max_iter``.
    """
    state_path = f"{output}/state"
    fit_result, resumed_after = fit_resumably(
        rows, settings, state_path, d, stop_after=stop_after
    )
    if fit_result.converged or fit_result.n_iterations == settings.max_iter:
        save_model(rows.sparkSession, fit_result.model, f"{output}/model")
    record = {**fit_result.as_record(), "resumed_after": resumed_after}
    return create_local_df(
        rows.sparkSession,
        [record],
        f"n_rows bigint, resumed_after int, {_MODEL_SCHEMA}",
    )


def train_and_promote_challenger(
    rows: DataFrame,
    key: str,
    registry: ModelRegistry,
    name: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a challenger and publish it as ``name`` only if it beats the live model's test ROC AUC."""
    live_model = get_model_by_name(registry.models(), name)
    train_df, test_df = split(rows, key)
    fit_result = fit(train_df, settings, live_model.d)
    n_test, (live_auroc, new_auroc) = held_out_areas(
        test_df, [live_model, fit_result.model]
    )
    promoted = new_auroc > live_auroc
    if promoted:
        registry.publish(name, fit_result.model)
    record = {
        **fit_result.as_record(),
        "n_train": fit_result.n_rows,
        "n_test": n_test,
        "live_auroc": live_auroc,
        "new_auroc": new_auroc,
        "promoted": promoted,
    }
    schema = f"n_train bigint, n_test bigint, {_MODEL_SCHEMA}, live_auroc double, new_auroc double"
    return create_local_df(rows.sparkSession, [record], f"{schema}, promoted boolean")


def train_models_per_group(
    rows: DataFrame, by: str, d: int, output: str, settings: TrainingSettings
) -> DataFrame:
    """Train one model per group, named ``<by>=<value>``, and write them to ``<output>/models``."""
    model_name = concat_ws("=", lit(by), col(by).cast("string"))
    models_df = fit_per_group(rows, by, d, settings).withColumn(
        "model_name", model_name
    )
    return write_table(models_df, f"{output}/models")
