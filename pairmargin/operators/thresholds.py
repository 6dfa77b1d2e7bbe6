"""Decision threshold selection and classification metrics.

Inputs follow the conventions of ``operators.curves``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, inline, lit, struct, when

from pairmargin.functions import rates
from pairmargin.functions.checks import is_finite, is_positive, outcome_sign
from pairmargin.functions.scores import hinge, predicted_class
from pairmargin.operators.curves import curve_summary, with_outcome
from pairmargin.operators.running import counts_per_score, with_running_totals


def best_f1(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the threshold that maximizes F1 for each group, with its precision and recall."""
    return curve_summary(scored_df, by).select(
        *by,
        "threshold",
        col("best_f1").alias("f1"),
        rates.precision().alias("precision"),
        rates.recall().alias("recall"),
    )


def classify_at_best_f1(log_df: DataFrame) -> DataFrame:
    """Classify all finite scores using the threshold that maximizes F1 on the labeled rows."""
    threshold = lit(best_f1(with_outcome(log_df)).first().threshold).cast("double")
    return log_df.where(is_finite(col("score"))).withColumns(
        {"threshold": threshold, "prediction": predicted_class(col("score"), threshold)}
    )


def find_thresholds_for_precision(
    points_df: DataFrame, targets_pct: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest threshold that maximizes recall for each group and precision target.

    Precision is not monotonic in the threshold, so every curve point is a candidate. The threshold
    is null if no point meets the target.
    """
    tp, fp = col("tp"), col("fp")
    point = struct("tp", "threshold", "fp", "n_pos")
    best_points = [
        struct(
            lit(target).alias("target_pct"),
            F.max(when(100 * tp >= target * (tp + fp), point)).alias("point"),
        )
        for target in targets_pct
    ]
    return (
        points_df.groupBy(*by)
        .agg(array(*best_points).alias("choices"))
        .select(*by, inline("choices"))
        .select(*by, "target_pct", "point.*")
        .withColumns({"precision": rates.precision(), "recall": rates.recall()})
        .drop("tp", "fp", "n_pos")
    )


def tune_and_evaluate_threshold(
    scored_df: DataFrame, tuning_filter: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Select the best-F1 threshold on rows matching ``tuning_filter`` and evaluate it on the rest.

    Running counts for both splits are computed together, so the test metrics need no second pass.
    """
    positive = is_positive(col("label"))
    is_tuning = col("is_tuning")
    conditions = {
        "tune_pos": is_tuning & positive,
        "tune_neg": is_tuning & ~positive,
        "pos": ~is_tuning & positive,
        "neg": ~is_tuning & ~positive,
    }
    counts_df = counts_per_score(
        scored_df.withColumn("is_tuning", tuning_filter), conditions, by
    )
    tune_f1 = rates.f1_from_counts(
        *map(col, ("running_tune_pos", "running_tune_neg", "total_tune_pos"))
    )
    candidate = struct(
        tune_f1.alias("tune_f1"),
        "threshold",
        (col("total_tune_pos") + col("total_tune_neg")).alias("n_tune"),
        col("running_pos").alias("tp"),
        col("running_neg").alias("fp"),
        col("total_pos").alias("n_pos"),
        col("total_neg").alias("n_neg"),
    )
    best_df = (
        with_running_totals(counts_df, list(conditions), by)
        .where(col("tune_pos") + col("tune_neg") > 0)
        .groupBy(*by)
        .agg(F.max(candidate).alias("chosen"))
        .select(*by, "chosen.*")
    )
    return best_df.select(
        *by,
        "n_tune",
        (col("n_pos") + col("n_neg")).alias("n_test"),
        "threshold",
        "tune_f1",
        rates.f1().alias("test_f1"),
        rates.accuracy().alias("test_accuracy"),
    ).where(col("n_test") > 0)


def compute_confusion_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = 0.0
) -> DataFrame:
    """Compute the confusion matrix, mean hinge loss and class-weighted metrics for each group.

    Uses a single aggregation, so it also works on streaming DataFrames.
    """
    positive = is_positive(col("label"))
    predicted_positive = col("score") >= threshold
    counts_df = scored_df.groupBy(*by).agg(
        count_if(predicted_positive & positive).alias("tp"),
        count_if(predicted_positive & ~positive).alias("fp"),
        count_if(~predicted_positive & ~positive).alias("tn"),
        count_if(~predicted_positive & positive).alias("fn"),
        avg(hinge(outcome_sign(col("label")) * col("score"))).alias("mean_hinge"),
    )
    class_sizes = {"n_pos": col("tp") + col("fn"), "n_neg": col("fp") + col("tn")}
    return (
        counts_df.withColumns(class_sizes)
        .withColumns(rates.class_weighted_metrics())
        .drop(*class_sizes)
    )
