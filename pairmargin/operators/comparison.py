"""Compare models on the same valid rows, sharing each scan across all models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from pairmargin.functions.scores import (
    dense_score,
    hinge,
    predicted_class,
    violates_margin,
)
from pairmargin.model import Model
from pairmargin.operators.curves import (
    class_counts,
    curve_summary,
    roc_aucs_from_counts,
)
from pairmargin.operators.scoring import score_with_all_models
from pairmargin.session import min_partitions
from pairmargin.sources.folders import materialize
from pairmargin.sources.models import evaluate_all_models

# Counting or sorting scores takes up to about 200 bytes of task memory per score.
SCORES_PER_TASK = 2**20


def _select_by_model(values: Sequence, element_type: str) -> Column:
    """Return the element of ``values`` indexed by each row's ``model_no``."""
    return get(lit(list(values)).cast(f"array<{element_type}>"), "model_no")


def compute_objectives(
    rows: DataFrame, models: DataFrame, d: int, reg_param: float
) -> DataFrame:
    """Compute the training objective and its terms for every valid model of dimension ``d``."""
    margin = col("label") * col("score")

    def evaluate_batch(batch: dict[str, Model]) -> DataFrame:
        penalty = _select_by_model(
            [model.penalty(reg_param) for model in batch.values()], "double"
        )
        scored = score_with_all_models(rows, list(batch.values()), d)
        losses = scored.groupBy("model_no").agg(
            count("*").alias("n_rows"),
            count_if(violates_margin(margin)).alias("n_violators"),
            avg(hinge(margin)).alias("mean_hinge"),
        )
        return losses.select(
            _select_by_model(list(batch), "string").alias("model_name"),
            "n_rows",
            "n_violators",
            "mean_hinge",
            penalty.alias("penalty"),
            (col("mean_hinge") + penalty).alias("objective"),
        )

    return evaluate_all_models(models, d, evaluate_batch)


def build_leaderboard(rows: DataFrame, models: DataFrame, d: int) -> DataFrame:
    """Compute ROC AUC, PR AUC and ROC AUC rank (``place``) per valid model of dimension ``d``.

    Each row yields one score per model, so partitions are sized by score count, not input size.
    """
    partition_counts = rows.groupBy(spark_partition_id()).count()
    n_rows, max_partition_rows = (
        partition_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )

    def evaluate_batch(batch: dict[str, Model]) -> DataFrame:
        n_partitions = math.ceil(n_rows * len(batch) / SCORES_PER_TASK)
        partitioned = (
            rows.repartition(n_partitions)
            if max_partition_rows * len(batch) > SCORES_PER_TASK
            else rows
        )
        model_name = _select_by_model(list(batch), "string")
        with min_partitions(rows.sparkSession, n_partitions):
            summary = curve_summary(
                score_with_all_models(partitioned, list(batch.values()), d),
                ["model_no"],
            )
            return materialize(
                summary.select(model_name.alias("model_name"), "auroc", "auprc")
            )

    rank = F.rank().over(Window.orderBy(desc("auroc")))
    return evaluate_all_models(models, d, evaluate_batch).withColumn("place", rank)


def run_feature_ablation(rows: DataFrame, model: Model) -> DataFrame:
    """Compute the loss and ROC AUC with each feature ablated, alongside the baseline ROC AUC."""
    variants = [*map(model.without_feature, range(model.d)), model]
    score = col("threshold")
    counts = class_counts(
        score_with_all_models(rows, variants, model.d), ["model_no"]
    ).withColumn("loss", col("pos") * hinge(score) + col("neg") * hinge(-score))
    is_baseline = col("model_no") == model.d
    base_auroc = F.max(when(is_baseline, col("auroc"))).over(Window.partitionBy())
    return (
        roc_aucs_from_counts(counts, ["model_no"], also_sum=["loss"])
        .withColumn("base_auroc", base_auroc)
        .where(~is_baseline)
        .withColumn("mean_hinge", col("loss") / (col("n_pos") + col("n_neg")))
        .select(col("model_no").alias("feature"), "mean_hinge", "auroc", "base_auroc")
    )


def mcnemar_test(
    rows: DataFrame, first: Model, second: Model, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the per-group contingency table and McNemar's statistic for two models.

    A statistic above 3.84 is significant at the 5% level. It is null if the models never disagree.
    """
    scored = rows.select(
        *by,
        "label",
        dense_score(first).alias("first"),
        dense_score(second).alias("second"),
    )
    first_correct = predicted_class(col("first")) == col("label")
    second_correct = predicted_class(col("second")) == col("label")
    counts = scored.groupBy(*by).agg(
        count_if(first_correct & second_correct).alias("both_right"),
        count_if(first_correct & ~second_correct).alias("only_first"),
        count_if(~first_correct & second_correct).alias("only_second"),
        count_if(~first_correct & ~second_correct).alias("both_wrong"),
    )
    only_first = col("only_first")
    only_second = col("only_second")
    mcnemar = try_divide((only_first - only_second) ** 2, only_first + only_second)
    return counts.withColumn("mcnemar", mcnemar)
