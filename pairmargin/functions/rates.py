"""Classification metrics as expressions over count columns.

The expressions read ``tp`` and ``fp`` (true and false positive counts) and ``n_pos`` and
``n_neg`` (the number of rows in each class).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when


def _counts() -> tuple[Column, Column, Column, Column]:
    return col("tp"), col("fp"), col("n_pos"), col("n_neg")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)


def precision() -> Column:
    return safe_divide(col("tp"), col("tp") + col("fp"))


def recall() -> Column:
    return safe_divide(col("tp"), col("n_pos"))


def false_positive_rate() -> Column:
    return safe_divide(col("fp"), col("n_neg"))


def f1_from_counts(tp: Column, fp: Column, support: Column) -> Column:
    """Compute F1 with a single division of integer counts, so equal ratios tie exactly."""
    return safe_divide(2 * tp, tp + fp + support)


def f1() -> Column:
    return f1_from_counts(col("tp"), col("fp"), col("n_pos"))


def accuracy() -> Column:
    tp, fp, n_pos, n_neg = _counts()
    return try_divide(tp + n_neg - fp, n_pos + n_neg)


def class_weighted_metrics() -> dict[str, Column]:
    """Return accuracy and the support-weighted averages of the per-class metrics."""
    tp, fp, n_pos, n_neg = _counts()
    tn, fn = n_neg - fp, n_pos - tp

    def weighted_average(pos_metric: Column, neg_metric: Column) -> Column:
        return try_divide(n_pos * pos_metric + n_neg * neg_metric, n_pos + n_neg)

    is_single_class = (n_pos == 0) != (n_neg == 0)
    return {
        "accuracy": accuracy(),
        "weighted_precision": weighted_average(precision(), safe_divide(tn, tn + fn)),
        "weighted_recall": accuracy(),
        "weighted_f1": weighted_average(f1(), f1_from_counts(tn, fn, n_neg)),
        "weighted_tpr": accuracy(),
        "weighted_fpr": when(is_single_class, math.nan).otherwise(
            weighted_average(false_positive_rate(), safe_divide(fn, n_pos))
        ),
    }


def roc_auc(net_concordant_pairs: Column) -> Column:
    """Compute ROC AUC from the number of concordant minus discordant positive-negative pairs.

    Returns 0 if there are no positives, and 1 if there are positives but no negatives.
    """
    n_pos, n_neg = col("n_pos"), col("n_neg")
    n_pairs = n_pos.cast("double") * n_neg
    auc = (n_pairs + net_concordant_pairs.cast("double")) / (2 * n_pairs)
    return when(n_pos == 0, 0.0).when(n_neg == 0, 1.0).otherwise(auc)
