"""Train a model online from a stream, with one gradient descent step per arrival week.

A week's rows are all evaluated against the same model, so their sums accumulate across
micro-batches and the week's step is recomputed whenever rows are added. Valid rows are also staged,
partitioned by week. If late data arrives for an earlier week, all later weeks are recomputed, so
the result is independent of batching and delivery order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pairmargin.frames import collect_at_most, create_local_df
from pairmargin.functions.dates import utc_week, week_start
from pairmargin.model import Model
from pairmargin.operators.preparation import filter_valid_rows
from pairmargin.sources.folders import read_table, write_table
from pairmargin.sources.models import save_models
from pairmargin.sources.tables import LABELED_VECTORS
from pairmargin.sources.versions import VersionedTable
from pairmargin.streaming import runner
from pairmargin.streaming.runner import StreamOptions
from pairmargin.training.descent import take_step
from pairmargin.training.gradient import compute_hinge_totals
from pairmargin.training.probes import HingeSums
from pairmargin.training.settings import TrainingSettings

_MAX_WEEKS = 10_000
_RETAINED_VERSIONS = 32
_STAGED_ROW_SCHEMA = "label double, features array<double>, batch bigint, week int"
_STEP_SCHEMA = (
    "week int, step int, n_rows bigint, hinge_before double, d int, weights array<double>, "
    "intercept double, sums array<double>"
)


@dataclass(frozen=True)
class OnlineFit:
    """Weekly learning from ``initial``. The model after step n is in ``<output>/models/step=n``."""

    spark: SparkSession
    output: str
    initial: Model
    settings: TrainingSettings

    def start(
        self, input_path: str, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        vectors_df = runner.read_file_stream(
            self.spark, LABELED_VECTORS, input_path, options
        )
        week = utc_week(col("arrived_at")).alias("week")
        valid_df = filter_valid_rows(vectors_df, self.initial.d).select(
            "label", "features", week
        )
        writer = valid_df.writeStream.foreachBatch(self.learn)
        return runner.start(self.spark, writer, self.output, options)

    def read(self) -> DataFrame:
        """Return each week's pre-step loss and updated model. The last week may be incomplete."""
        steps_df = self._steps.read(self._steps.latest())
        week_start_col = week_start(col("week")).alias("week_start")
        return steps_df.select(
            week_start_col, "step", "n_rows", "hinge_before", "weights", "intercept"
        )

    @property
    def _steps(self) -> VersionedTable:
        """The step history table, with a full snapshot per micro-batch."""
        return VersionedTable(self.spark, f"{self.output}/steps", _STEP_SCHEMA)

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        """Train on one micro-batch. The step history is written last and commits the batch."""
        if self._steps.has(batch_id):
            return
        staged_batch_df = write_table(
            batch_df, f"{self.output}/rows/batch={batch_id}", partition_by=["week"]
        )
        batch_weeks = collect_at_most(
            staged_batch_df.select("week").distinct(), _MAX_WEEKS, "weeks"
        )
        if not batch_weeks:
            return
        saved_steps = collect_at_most(
            self._steps.read(self._steps.latest()), _MAX_WEEKS, "weeks"
        )
        steps = {row.week: row.asDict() for row in saved_steps}
        first_week = min(batch_weeks).week
        model = self.initial
        for step_number, week in enumerate(
            sorted({*steps, *(row.week for row in batch_weeks)}), 1
        ):
            if week >= first_week:
                sums = self._week_sums(
                    week, model, staged_batch_df, steps.get(week), week == first_week
                )
                steps[week] = self._step(week, step_number, model, sums)
            model = Model(steps[week]["weights"], steps[week]["intercept"])
        steps_df = create_local_df(self.spark, steps.values(), _STEP_SCHEMA)
        save_models(
            steps_df.where(col("week") >= first_week), f"{self.output}/models", "step"
        )
        self._steps.write(steps_df, batch_id)
        self._steps.discard_own_before(batch_id - _RETAINED_VERSIONS)

    def _week_sums(
        self,
        week: int,
        model: Model,
        batch_df: DataFrame,
        saved_step: dict | None,
        is_same_model: bool,
    ) -> np.ndarray:
        """Compute a week's hinge sums, reusing those in ``saved_step`` if the model is the same."""
        in_week = col("week") == week
        if saved_step and not is_same_model:
            staged_df = read_table(
                self.spark, f"{self.output}/rows", _STAGED_ROW_SCHEMA
            )
            return compute_hinge_totals(staged_df.where(in_week), model)
        return compute_hinge_totals(batch_df.where(in_week), model) + (
            saved_step["sums"] if saved_step else 0
        )

    def _step(
        self, week: int, step_number: int, model: Model, totals: np.ndarray
    ) -> dict:
        sums = HingeSums.from_array(totals)
        updated_model = Model.from_params(
            take_step(model.params, sums, step_number, self.settings)
        )
        return {
            **updated_model.as_record(),
            "week": week,
            "step": step_number,
            "n_rows": int(sums.n_rows),
            "hinge_before": sums.mean_hinge,
            "sums": totals,
        }
