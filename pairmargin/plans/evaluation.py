"""Evaluate a model on labeled data and write its curves and metrics report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairmargin.frames import create_local_df
from pairmargin.functions import rates
from pairmargin.functions.vectors import is_scaling_enabled, apply_scaler
from pairmargin.model import Classifier
from pairmargin.operators import curves
from pairmargin.operators.preparation import filter_valid_rows, coerce_features
from pairmargin.operators.scoring import with_score
from pairmargin.sources.folders import short_lived_tables, write_table
from pairmargin.sources.models import load_classifier
from pairmargin.sources.tables import LABELED_VECTORS, PlainTable, Table

METRICS_SCHEMA = (
    "threshold double, best_f1 double, auroc double, auprc double, accuracy double, "
    "weighted_precision double, weighted_recall double, weighted_f1 double, weighted_tpr double, "
    "weighted_fpr double"
)


@short_lived_tables()
def judge(
    rows: DataFrame, classifier: Classifier, output: str, threshold: float | None = None
) -> dict:
    """Score valid rows, write ``thresholds``, ``pr_curve`` and ``roc_curve``, and return metrics.

    Accuracy and the class-weighted metrics are computed at ``threshold``. It defaults to the
    threshold that maximizes F1 on these same rows, which makes the metrics slightly optimistic.
    """
    rows = rows.withColumn("features", apply_scaler(col("features"), classifier.scaler))
    points_df = curves.with_threshold_metrics(
        curves.curve_points(with_score(rows, classifier.model))
    )
    points_df = write_table(points_df, f"{output}/thresholds")
    write_table(curves.pr_curve(points_df), f"{output}/pr_curve")
    write_table(curves.roc_curve(points_df), f"{output}/roc_curve")
    summary_df = curves.summarize(points_df)
    if threshold is not None:
        tp, fp = (
            points_df.where(col("threshold") >= threshold)
            .agg(F.max("tp"), F.max("fp"))
            .first()
        )
        counts = {"tp": lit(tp or 0).cast("bigint"), "fp": lit(fp or 0).cast("bigint")}
        summary_df = summary_df.withColumns(
            {**counts, "threshold": lit(float(threshold))}
        )
    return summary_df.withColumns(rates.class_weighted_metrics()).first().asDict()


def evaluate(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output: str,
    table: Table | PlainTable = LABELED_VECTORS,
    threshold: float | None = None,
) -> DataFrame:
    """Evaluate a saved model on a full table. ``<output>/report`` is empty if no rows are valid."""
    classifier = load_classifier(spark, model_path)
    d = classifier.model.d
    pairs = table.holds_pairs
    rows = table.read(spark, input_path)
    valid_df = filter_valid_rows(
        coerce_features(rows, d, pairs, is_scaling_enabled(classifier.scaler)), d, pairs
    )
    metrics = judge(valid_df, classifier, output, threshold)
    n_rows = metrics["n_pos"] + metrics["n_neg"]
    report = (
        [{**metrics, "n_rows": n_rows, "n_skipped": rows.count() - n_rows}]
        if n_rows
        else []
    )
    schema = f"n_rows bigint, n_skipped bigint, {METRICS_SCHEMA}"
    return write_table(create_local_df(spark, report, schema), f"{output}/report")
