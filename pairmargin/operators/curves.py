"""Exact precision-recall and ROC analysis. Scores are not binned, and tied scores form one point.

``scored`` rows need a non-null ``score`` and ``label``; ``with_outcome`` selects them from a log.
Labels above 0.5 are positive, and scores at or above a threshold are predicted positive.
``by`` lists the grouping columns. Each group is evaluated separately, including the null group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from pairmargin.functions import rates
from pairmargin.functions.checks import is_finite, is_positive
from pairmargin.functions.dates import utc_day
from pairmargin.operators.running import (
    counts_per_score,
    repartition_and_sort_buckets,
    with_running_totals,
)

_Z_95 = 1.96


def with_outcome(log: DataFrame) -> DataFrame:
    """Filter to rows with a finite score and label, and normalise a score of -0.0 to 0.0."""
    score = col("score")
    return log.where(is_finite(score) & is_finite(col("label"))).withColumn(
        "score", score + 0.0
    )


def class_counts(
    scored: DataFrame, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Count positives (``pos``), negatives (``neg``) and any extra ``conditions`` per score."""
    positive = is_positive(col("label"))
    return counts_per_score(
        scored, {"pos": positive, "neg": ~positive, **conditions}, by
    )


def curve_points(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the base table for all curves, with one row per group and distinct score.

    ``point_no`` numbers the scores in descending order, and ``pos`` and ``neg`` count the rows
    whose score equals ``threshold``. The other counts are the inputs to ``functions.rates``.
    """
    counts = class_counts(scored, by).withColumn("points", lit(1))
    return with_running_totals(counts, ["pos", "neg", "points"], by).select(
        *by,
        "bucket",
        col("running_points").alias("point_no"),
        "threshold",
        "pos",
        "neg",
        col("running_pos").alias("tp"),
        col("running_neg").alias("fp"),
        col("total_pos").alias("n_pos"),
        col("total_neg").alias("n_neg"),
    )


def with_threshold_metrics(points: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` at every threshold."""
    metrics = {
        "precision": rates.precision(),
        "recall": rates.recall(),
        "f1": rates.f1(),
    }
    return points.withColumns(metrics)


def pr_curve(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the precision-recall curve, starting at recall 0 with the top score's precision."""
    point_no = col("point_no")
    precision = rates.precision()
    start = _vertex_struct(point_no - 1, None, recall=lit(0.0), precision=precision)
    current = _vertex_struct(
        point_no, col("threshold"), recall=rates.recall(), precision=precision
    )
    return _explode_vertices(points, by, when(point_no == 1, start), current)


def roc_curve(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ROC curve, with (0, 0) prepended and (1, 1) appended."""
    point_no = col("point_no")
    is_last = col("tp") + col("fp") == col("n_pos") + col("n_neg")
    start = _vertex_struct(point_no - 1, None, fpr=lit(0.0), tpr=lit(0.0))
    current = _vertex_struct(
        point_no, col("threshold"), fpr=rates.false_positive_rate(), tpr=rates.recall()
    )
    end = _vertex_struct(point_no + 1, None, fpr=lit(1.0), tpr=lit(1.0))
    return _explode_vertices(
        points, by, when(point_no == 1, start), current, when(is_last, end)
    )


def _vertex_struct(
    point_no: Column, threshold: Column | None, **coordinates: Column
) -> Column:
    return struct(
        point_no.alias("point_no"),
        lit(threshold).cast("double").alias("threshold"),
        *(value.alias(name) for name, value in coordinates.items()),
    )


def _explode_vertices(
    points: DataFrame, by: Sequence[str], *vertices: Column
) -> DataFrame:
    """Emit curve endpoints from the first and last rows, so ``points`` is computed only once."""
    exploded = points.select(*by, explode(array(*vertices)).alias("vertex"))
    return exploded.where(col("vertex").isNotNull()).select(*by, "vertex.*")


def _net_concordant_pairs(tp: Column, fp: Column) -> Column:
    """Return concordant minus discordant pairs between a row and those scored at or above it."""
    return col("neg").cast("double") * tp - col("pos").cast("double") * fp


def _exact_sum(value: Column) -> Column:
    """Sum integer values exactly, regardless of row order, so that identical rankings tie."""
    return F.sum(value.cast("decimal(38,0)"))


def _count_sum(name: str) -> Column:
    return coalesce(F.sum(name), lit(0))


def summarize(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ROC AUC, PR AUC, best-F1 threshold and the counts at that threshold.

    Ties on F1 are broken by the highest threshold.
    """
    tp = col("tp")
    fp = col("fp")
    pos = col("pos")
    prev_precision = coalesce(
        try_divide(tp - pos, tp + fp - pos - col("neg")), rates.precision()
    )
    buckets = points.groupBy("bucket", *by).agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(_net_concordant_pairs(tp, fp)).alias("lead"),
        F.sum(pos * (prev_precision + rates.precision()) / 2).alias("precision_sum"),
        F.max(struct(rates.f1().alias("best_f1"), "threshold", "tp", "fp")).alias(
            "best"
        ),
    )
    groups = buckets.groupBy(*by).agg(
        _count_sum("pos").alias("n_pos"),
        _count_sum("neg").alias("n_neg"),
        _exact_sum(col("lead")).alias("lead"),
        F.sum("precision_sum").alias("precision_sum"),
        F.max("best").alias("best"),
    )
    return groups.select(
        *by,
        "n_pos",
        "n_neg",
        rates.roc_auc(col("lead")).alias("auroc"),
        rates.safe_divide(col("precision_sum"), col("n_pos")).alias("auprc"),
        "best.*",
    )


def curve_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``summarize`` metrics directly from scored rows."""
    return summarize(curve_points(scored, by), by)


def roc_aucs(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's class counts and ROC AUC. Cheaper than ``curve_summary``."""
    return roc_aucs_from_counts(class_counts(scored, by), by)


def roc_aucs_from_counts(
    counts: DataFrame, by: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Compute ``roc_aucs`` from ``class_counts`` output, and total the ``also_sum`` columns."""
    return _compute_roc_aucs(repartition_and_sort_buckets(counts, by), by, also_sum)


def _compute_roc_aucs(
    counts: DataFrame, by: Sequence[str], also_sum: Sequence[str]
) -> DataFrame:
    """Compute ROC AUC from net concordant pairs within, then across, buckets. Scores may repeat."""
    sum_cols = ["pos", "neg", *also_sum]

    def net_concordant_within(*keys: str, order: Column) -> Column:
        at_or_above = Window.partitionBy(*keys).orderBy(order)
        return _net_concordant_pairs(
            F.sum("pos").over(at_or_above), F.sum("neg").over(at_or_above)
        )

    buckets = (
        counts.withColumn(
            "inner", net_concordant_within("bucket", *by, order=desc("threshold"))
        )
        .groupBy(*by, "bucket")
        .agg(*(F.sum(name).alias(name) for name in [*sum_cols, "inner"]))
    )
    groups = (
        buckets.withColumn("outer", net_concordant_within(*by, order=asc("bucket")))
        .groupBy(*by)
        .agg(
            *(_count_sum(name).alias(name) for name in sum_cols),
            _exact_sum(col("inner") + col("outer")).alias("lead"),
        )
        .withColumnsRenamed({"pos": "n_pos", "neg": "n_neg"})
    )
    return groups.withColumn("auroc", rates.roc_auc(col("lead"))).drop("lead")


def rolling_roc_aucs(
    scored: DataFrame, time_col: str, days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC over the trailing ``days`` UTC dates for each ``end_date`` a group has rows on."""
    daily_counts = class_counts(
        scored.withColumn("day", utc_day(col(time_col))), [*by, "day"]
    )
    # All windows share the same buckets, so daily counts are shuffled once and exploded afterwards.
    age = col("age")
    windows = (
        repartition_and_sort_buckets(daily_counts, by)
        .withColumn("age", explode(lit(list(range(days)))))
        .withColumn("end_date", date_from_unix_date(col("day") + age))
        .withColumn("on_end_date", (age == 0).cast("int"))
    )
    aucs = _compute_roc_aucs(windows, [*by, "end_date"], also_sum=["on_end_date"])
    return aucs.where(col("on_end_date") > 0).drop("on_end_date")


def roc_auc_intervals(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUCs with 95% confidence intervals (DeLong et al., 1988).

    Groups with fewer than two rows in either class are dropped.
    """
    pos, neg, n_pos, n_neg = map(col, ("pos", "neg", "n_pos", "n_neg"))
    pos_placement = (n_neg - col("fp") + neg / 2) / n_neg
    neg_placement = (col("tp") - pos / 2) / n_pos

    def variance_of_mean(
        count: Column, placement: Column, class_size: Column
    ) -> Column:
        sum_of_squares = (
            F.sum(count * placement * placement)
            - F.sum(count * placement) ** 2 / class_size
        )
        return greatest(sum_of_squares, lit(0.0)) / (class_size - 1) / class_size

    variance = variance_of_mean(pos, pos_placement, n_pos) + variance_of_mean(
        neg, neg_placement, n_neg
    )
    aucs = (
        points.where((n_pos >= 2) & (n_neg >= 2))
        .groupBy(*by, "n_pos", "n_neg")
        .agg(
            (F.sum(pos * pos_placement) / n_pos).alias("auroc"),
            sqrt(variance).alias("std_error"),
        )
    )
    half_width = _Z_95 * col("std_error")
    return aucs.withColumns(
        {
            "ci_low": greatest(col("auroc") - half_width, lit(0.0)),
            "ci_high": least(col("auroc") + half_width, lit(1.0)),
        }
    )
