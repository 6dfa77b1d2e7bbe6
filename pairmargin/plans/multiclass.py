"""One-vs-rest multiclass classification using binary models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from pairmargin.errors import InputError
from pairmargin.frames import create_local_df
from pairmargin.operators.preparation import split
from pairmargin.operators.scoring import with_best_model
from pairmargin.training.dataset import TrainingSet
from pairmargin.training.fit import TrainingRun, fit_runs
from pairmargin.training.probes import TrainingTarget
from pairmargin.training.settings import TrainingSettings

# Caps memory use: the driver holds all models and their solver state, and ships models to every task.
MAX_WEIGHTS = 2**22

_TEST_COUNT_COLUMNS = ("n_test", "n_assigned", "n_correct")
_RESULT_SCHEMA = (
    "category int, n_train bigint, n_test bigint, weights array<double>, intercept double, "
    "objective double, n_assigned bigint, n_correct bigint"
)


def train_one_vs_rest(
    rows: DataFrame, key: str, d: int, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train a one-vs-rest model per ``category`` on valid rows and classify the test set.

    Each test row is assigned the highest-scoring category. Ties go to the smaller category value.
    """
    category = col("category")
    train_df, test_df = split(rows.where(category.isNotNull()), key)
    with TrainingSet(train_df.withColumn("label", category), d) as dataset:
        categories = [int(label) for label in dataset.labels]
        if len(categories) * d**2 > MAX_WEIGHTS:
            raise InputError(
                f"{len(categories)} models of width {d} exceed {MAX_WEIGHTS} weights"
            )
        fit_results = fit_runs(
            dataset,
            [
                TrainingRun(settings, TrainingTarget(positive=value))
                for value in categories
            ],
        )
        records = {
            value: {
                **result.as_record(),
                **dict.fromkeys(_TEST_COUNT_COLUMNS, 0),
                "category": value,
                "n_train": dataset.count(label=value),
            }
            for value, result in zip(categories, fit_results)
        }
    if categories:
        best_model_df = with_best_model(
            test_df, [result.model for result in fit_results]
        )
        predictions_df = best_model_df.select(
            category, get(lit(categories), "model_no").alias("assigned")
        )
        for counts in (
            _count_test_predictions(predictions_df)
            .where(category.isin(categories))
            .collect()
        ):
            records[counts.category].update(counts.asDict())
    return create_local_df(rows.sparkSession, records.values(), _RESULT_SCHEMA)


def _count_test_predictions(predictions_df: DataFrame) -> DataFrame:
    """Count the actual, predicted and correctly predicted rows for each category."""
    stack_expr = "stack(2, category, 1, 0, 0, assigned, 0, 1, int(assigned = category))"
    stacked_df = predictions_df.selectExpr(
        f"{stack_expr} AS (category, {', '.join(_TEST_COUNT_COLUMNS)})"
    )
    return stacked_df.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in _TEST_COUNT_COLUMNS)
    )
