"""Gradient descent with checkpointing, so that a long run can resume after an interruption."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame

from pairmargin.errors import InputError, SettingsError, StateError
from pairmargin.frames import create_local_df
from pairmargin.model import Model
from pairmargin.sources.versions import VersionedTable
from pairmargin.training.dataset import TrainingSet
from pairmargin.training.descent import descend
from pairmargin.training.fit import run_solvers
from pairmargin.training.probes import TrainingTarget
from pairmargin.training.settings import FitResult, TrainingSettings

_STATE_SCHEMA = (
    "step int, weights array<double>, intercept double, converged boolean, run string"
)


def fit_resumably(
    df: DataFrame,
    settings: TrainingSettings,
    state_path: str,
    d: int | None = None,
    checkpoint_interval: int = 20,
    stop_after: int | None = None,
) -> tuple[FitResult, int]:
    """Resume from the latest complete checkpoint in ``state_path``, or start from a zero model.

    Returns the fit result and the step it resumed from. ``stop_after`` ends this call early at
    that step. A checkpoint saved with different settings or a different row count is rejected.
    """
    if settings.solver != "gd":
        raise SettingsError("only the gd solver can be resumed")
    spark = df.sparkSession
    state_table = VersionedTable(spark, state_path, _STATE_SCHEMA)
    with TrainingSet(
        df, d, seed=settings.seed if settings.draws_batches else None
    ) as data:
        if not data.count():
            raise InputError("there are no usable training rows")
        run_config = {**asdict(settings), "d": data.d, "n_rows": data.count()}
        initial_model, steps_done, already_converged = _load_latest_state(
            state_table, run_config
        )
        last_step = (
            settings.max_iter
            if stop_after is None
            else min(stop_after, settings.max_iter)
        )

        def save_checkpoint(step: int, params: np.ndarray, converged: bool) -> None:
            if converged or step == last_step or step % checkpoint_interval == 0:
                state = {
                    "step": step,
                    "converged": converged,
                    "run": json.dumps(run_config),
                }
                state.update(Model.from_params(params).as_record())
                state_table.write(create_local_df(spark, [state], _STATE_SCHEMA))

        resume_settings = replace(
            settings, max_iter=steps_done if already_converged else last_step
        )
        (result,) = run_solvers(
            data.measure,
            [
                (
                    TrainingTarget(),
                    descend(
                        initial_model, resume_settings, steps_done, save_checkpoint
                    ),
                )
            ],
        )
    return replace(result, converged=already_converged or result.converged), steps_done


def _load_latest_state(
    state_table: VersionedTable, run_config: dict
) -> tuple[Model, int, bool]:
    """Return the checkpointed model, its step number, and whether the run had already converged."""
    version = state_table.latest()
    if version is None:
        return Model.zeros(run_config["d"]), 0, False
    state = state_table.read(version).first()
    saved_config = json.loads(state.run)
    if mismatched_keys := [
        key for key in run_config if saved_config.get(key) != run_config[key]
    ]:
        raise StateError(
            f"the state in {state_table.path} was saved with other {', '.join(mismatched_keys)}"
        )
    return Model(state.weights, state.intercept), state.step, state.converged
