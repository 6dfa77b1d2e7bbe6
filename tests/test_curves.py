from math import nan

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from pairmargin import queries
from pairmargin.operators import curves, running, thresholds
from tests.compare import assert_matches_sql, statement_of


def make_scored_df(spark, scores, labels):
    rows = zip(map(float, scores), map(float, labels))
    return spark.createDataFrame(rows, "score double, label double")


def test_curves_match_hand_computed_values(spark):
    scored_df = make_scored_df(
        spark, [2, 1, 1, 0.5, 0, -0.5, -1, -2, -3], [1, 1, -1, 1, -1, -1, 1, -1, -1]
    )
    points_df = curves.curve_points(scored_df)
    (summary,) = curves.summarize(points_df).collect()
    assert summary == pytest.approx((4, 5, 0.775, 0.7693452381, 0.75, 0.5, 3, 1))
    pr = sorted(curves.pr_curve(points_df).collect())
    roc = sorted(curves.roc_curve(points_df).collect())
    assert len(pr) == 9 and pr[:3] == [
        (0, None, 0, 1),
        (1, 2, 0.25, 1),
        (2, 1, 0.5, 2 / 3),
    ]
    assert roc[0] == (0, None, 0, 0) and roc[-2:] == [(8, -3, 1, 1), (9, None, 1, 1)]


@pytest.mark.parametrize(
    "labels, auroc, auprc, threshold",
    [
        ([1, -1, -1, 1], 0.5, 0.7083333, 4),
        ([-1, 1], 0, 0.25, 3),
        ([-1, -1], 0, 0, 4),
        ([1, 1], 1, 1, 3),
    ],
    ids=["tied F1", "top row negative", "no positives", "no negatives"],
)
def test_curve_summary_edge_cases(spark, labels, auroc, auprc, threshold):
    summary = curves.curve_summary(make_scored_df(spark, [4, 3, 2, 1], labels)).first()
    assert (summary.auroc, summary.auprc) == pytest.approx((auroc, auprc))
    assert summary.threshold == threshold


@pytest.mark.parametrize(
    "scores, labels, expected",
    [
        ([1, 1, 1], [1, -1, -1], (1 / 3, 1 / 9, 1 / 6, 1 / 3)),
        ([1, -1], [1, 1], (0.5, 1, 2 / 3, nan)),
    ],
    ids=["a class never predicted", "one true class"],
)
def test_weighted_metrics_edge_cases(spark, scores, labels, expected):
    metrics_df = thresholds.compute_confusion_metrics(
        make_scored_df(spark, scores, labels)
    )
    selected_df = metrics_df.select(
        "accuracy", "weighted_precision", "weighted_f1", "weighted_fpr"
    )
    assert selected_df.first() == pytest.approx(expected, nan_ok=True)


def test_metrics_match_spark_ml_evaluators(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_BUCKET", 40)
    rng = np.random.default_rng(0)
    labels = rng.random(3000) < 0.3
    scored_df = make_scored_df(spark, np.floor(300 * rng.normal(labels)), labels)

    summary = curves.curve_summary(scored_df).first()
    for actual, name in [
        (summary.auroc, "areaUnderROC"),
        (summary.auprc, "areaUnderPR"),
    ]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", metricName=name, numBins=0
        )
        assert actual == pytest.approx(evaluator.evaluate(scored_df), abs=1e-12)

    metrics = thresholds.compute_confusion_metrics(scored_df).first()
    predictions_df = scored_df.selectExpr("label", "double(score >= 0) AS prediction")
    for actual, name in [
        (metrics.accuracy, "accuracy"),
        (metrics.weighted_precision, "weightedPrecision"),
        (metrics.weighted_recall, "weightedRecall"),
        (metrics.weighted_f1, "weightedFMeasure"),
        (metrics.weighted_tpr, "weightedTruePositiveRate"),
        (metrics.weighted_fpr, "weightedFalsePositiveRate"),
    ]:
        evaluator = MulticlassClassificationEvaluator(metricName=name)
        assert actual == pytest.approx(evaluator.evaluate(predictions_df), abs=1e-12)


@pytest.mark.parametrize(
    "name",
    [
        "pr_curve",
        "roc_curve",
        "metrics_by_source",
        "rolling_auroc",
        "auroc_interval",
        "threshold_holdout",
        "feature_ablation",
    ],
)
def test_results_are_independent_of_bucket_size(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(running, "ROWS_PER_BUCKET", 7)
    result_df = queries.get_jobs_by_name()[name](spark, awkward_tables)
    assert_matches_sql(
        result_df.columns, result_df.collect(), awkward_tables, statement_of(name)
    )


def test_bucket_size_is_bounded_for_skewed_or_tied_scores(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_BUCKET", 1000)
    score_expr = (
        "CASE id % 3 WHEN 0 THEN 0D WHEN 1 THEN 0.5 + id * 1e-15 ELSE exp(id / 100) END"
    )
    counts_df = curves.class_counts(
        spark.range(60_000).selectExpr(f"{score_expr} score", "id % 2 label")
    )
    assert (
        max(row["count"] for row in counts_df.groupBy("bucket").count().collect())
        < 2500
    )
