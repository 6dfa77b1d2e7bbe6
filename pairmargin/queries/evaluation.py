"""Evaluation queries over the score log: ROC/PR curves, AUC, thresholds and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairmargin.functions.draws import is_training
from pairmargin.operators import calibration, curves, estimates, thresholds
from pairmargin.operators.preparation import split
from pairmargin.plans.upkeep import OutcomeTable
from pairmargin.queries import fragments as sql
from pairmargin.queries.inputs import load_labeled_scores
from pairmargin.sources.folders import new_temp_path
from pairmargin.sources.tables import LATE_LABELS, SCORE_LOG

_SCORER = ["scorer"]
_POINTS = sql.points(sql.LABELED_SCORES)
_SCORER_POINTS = sql.points(sql.LABELED_SCORES, "scorer")


def metrics_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact precision, recall and F1 at every distinct score."""
    points_df = curves.with_threshold_metrics(
        curves.curve_points(load_labeled_scores(spark, folder))
    )
    return points_df.select("threshold", "tp", "fp", "precision", "recall", "f1")


METRICS_BY_THRESHOLD_SQL = (
    f"SELECT threshold, tp, fp, precision, recall, f1 FROM {_POINTS}"
)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact precision-recall curve across all scorers."""
    return curves.pr_curve(curves.curve_points(load_labeled_scores(spark, folder)))


PR_CURVE_SQL = f"""
WITH points AS {_POINTS}
SELECT point_no, threshold, recall, precision FROM points
UNION ALL SELECT 0, NULL, 0, precision FROM points WHERE point_no = 1"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC curve across all scorers."""
    return curves.roc_curve(curves.curve_points(load_labeled_scores(spark, folder)))


ROC_CURVE_SQL = f"""
WITH points AS {_POINTS}
SELECT point_no, threshold, fpr, recall AS tpr FROM points
UNION ALL SELECT 0, NULL, 0, 0 FROM points HAVING count(*) > 0
UNION ALL SELECT count(*) + 1, NULL, 1, 1 FROM points HAVING count(*) > 0"""


def curve_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact AUROC and AUPRC."""
    summary_df = curves.curve_summary(load_labeled_scores(spark, folder))
    return summary_df.select("n_pos", "n_neg", "auroc", "auprc")


CURVE_AREAS_SQL = f"""
SELECT coalesce(max(n_pos), 0) AS n_pos, coalesce(max(n_neg), 0) AS n_neg,
       coalesce(max(auroc), 0) AS auroc, coalesce(max(auprc), 0) AS auprc
FROM {sql.summary(sql.LABELED_SCORES)}"""


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each scorer."""
    return thresholds.best_f1(load_labeled_scores(spark, folder), _SCORER)


BEST_F1_THRESHOLD_SQL = f"""
SELECT grp AS scorer, threshold, f1, precision, recall FROM {sql.summary(sql.LABELED_SCORES, "scorer")}"""


def classify_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the logged scores at the threshold that maximizes F1 on the labeled rows."""
    predictions_df = thresholds.classify_at_best_f1(SCORE_LOG.load(spark, folder))
    return predictions_df.select("request_id", "score", "threshold", "prediction")


CLASSIFY_THRESHOLD_SQL = f"""
SELECT request_id, score, threshold, (2 * (score >= threshold)::INT - 1)::DOUBLE AS prediction
FROM score_log, (SELECT max(threshold) AS threshold FROM {sql.summary(sql.LABELED_SCORES)})
WHERE isfinite(score)"""


def weighted_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts, accuracy and class-weighted metrics per scorer at threshold 0."""
    return thresholds.compute_confusion_metrics(
        load_labeled_scores(spark, folder), _SCORER
    ).drop("mean_hinge")


WEIGHTED_CLASS_METRICS_SQL = f"""
SELECT *, {sql.CLASS_WEIGHTED_METRICS}
FROM (SELECT scorer, {sql.CONFUSION_COUNTS} FROM {sql.LABELED_SCORES} GROUP BY scorer)"""


def rolling_auroc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact AUROC per scorer over a rolling 7-day window to detect model degradation."""
    return curves.rolling_roc_aucs(
        load_labeled_scores(spark, folder), "scored_at", days=7, by=_SCORER
    )


ROLLING_AUROC_SQL = f"""
WITH dated AS (SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS day FROM {sql.LABELED_SCORES}),
windows AS (
    SELECT e.scorer, e.day AS end_date, y, score
    FROM (SELECT DISTINCT scorer, day FROM dated) e
    JOIN dated r ON r.scorer IS NOT DISTINCT FROM e.scorer AND r.day BETWEEN e.day - 6 AND e.day)
SELECT grp.scorer AS scorer, grp.end_date AS end_date, n_pos, n_neg, auroc
FROM {sql.summary("windows", "struct_pack(scorer, end_date)")}"""


def metrics_with_late_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late and corrected labels into an outcome table and recompute per-scorer metrics."""
    outcome_table = OutcomeTable(spark, new_temp_path(spark, "outcomes"))
    outcome_table.add_requests(SCORE_LOG.load(spark, folder))
    outcome_table.merge(LATE_LABELS.load(spark, folder))
    return outcome_table.metrics()


METRICS_WITH_LATE_LABELS_SQL = f"""
WITH reports AS (
    SELECT request_id, label AS reported FROM late_labels WHERE isfinite(label)
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY labeled_at DESC NULLS LAST, feedback_id DESC) = 1),
requests AS (
    SELECT DISTINCT request_id, scorer, score + 0.0 AS score, reported,
           coalesce(reported, label) AS outcome,
           CASE WHEN isfinite(outcome) THEN if(outcome > 0.5, 1, -1) END AS y
    FROM score_log LEFT JOIN reports USING (request_id) WHERE isfinite(score))
SELECT scorer, n_requests, n_late, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg,
       coalesce(auroc, 0) AS auroc
FROM (SELECT scorer, count(*) AS n_requests, count(reported) AS n_late FROM requests GROUP BY ALL)
LEFT JOIN {sql.summary("(FROM requests WHERE y IS NOT NULL)", "scorer")}
    ON grp IS NOT DISTINCT FROM scorer"""


def threshold_for_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Find per-scorer thresholds that maximize recall at 80, 90, 95 and 99% minimum precision."""
    points_df = curves.curve_points(load_labeled_scores(spark, folder), _SCORER)
    return thresholds.find_thresholds_for_precision(
        points_df, [80, 90, 95, 99], _SCORER
    )


THRESHOLD_FOR_PRECISION_SQL = f"""
SELECT grp AS scorer, target_pct, if(qualifies, threshold, NULL) AS threshold,
       if(qualifies, precision, NULL) AS precision, if(qualifies, recall, NULL) AS recall
FROM (SELECT *, 100 * tp >= target_pct * (tp + fp) AS qualifies
      FROM {_SCORER_POINTS}, unnest([80, 90, 95, 99]) t(target_pct))
QUALIFY row_number() OVER (
    PARTITION BY grp, target_pct ORDER BY qualifies DESC, tp DESC, point_no) = 1"""


def threshold_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each scorer's threshold on 70% of the requests and evaluate it on the held-out 30%."""
    is_tuning_row = is_training(col("request_id"))
    return thresholds.tune_and_evaluate_threshold(
        load_labeled_scores(spark, folder), is_tuning_row, _SCORER
    )


THRESHOLD_HOLDOUT_SQL = f"""
WITH sided AS (SELECT *, {sql.is_train_sql("request_id")} AS tunes FROM {sql.LABELED_SCORES})
SELECT scorer, n_pos + n_neg AS n_tune, count(*) AS n_test, threshold, f1 AS tune_f1,
       2 * count(*) FILTER (score >= threshold AND y = 1)
           / greatest(count(*) FILTER (score >= threshold) + count(*) FILTER (y = 1), 1) AS test_f1,
       avg(((score >= threshold) = (y = 1))::INT) AS test_accuracy
FROM sided JOIN {sql.summary("(FROM sided WHERE tunes)", "scorer")}
    ON grp IS NOT DISTINCT FROM scorer
WHERE NOT tunes GROUP BY ALL"""


def auroc_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute AUROC per scorer with a 95% confidence interval to quantify sampling noise."""
    points_df = curves.curve_points(load_labeled_scores(spark, folder), _SCORER)
    return curves.roc_auc_intervals(points_df, _SCORER)


AUROC_INTERVAL_SQL = f"""
WITH placed AS (
    SELECT scorer, n_pos, n_neg, if(y = 1, (n_neg - fp + neg / 2) / n_neg, NULL) AS p,
           if(y = -1, (tp - pos / 2) / n_pos, NULL) AS q
    FROM {sql.LABELED_SCORES} JOIN {_SCORER_POINTS} ON grp IS NOT DISTINCT FROM scorer AND threshold = score
    WHERE n_pos >= 2 AND n_neg >= 2)
SELECT scorer, n_pos, n_neg, avg(p) AS auroc,
       sqrt(var_samp(p) / n_pos + var_samp(q) / n_neg) AS std_error,
       greatest(auroc - 1.96 * std_error, 0) AS ci_low,
       least(auroc + 1.96 * std_error, 1) AS ci_high
FROM placed GROUP BY scorer, n_pos, n_neg"""


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic calibration from raw scores to probabilities for each scorer."""
    return calibration.calibrate(load_labeled_scores(spark, folder), "scorer")


def calibration_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each scorer on 70% of its requests and compute a reliability curve on the rest."""
    train_df, test_df = split(load_labeled_scores(spark, folder), "request_id")
    calibrators = calibration.calibrate(train_df, "scorer")
    return calibration.reliability_curve(
        calibration.with_probability(test_df, calibrators, "scorer"), "scorer"
    )


def approx_curve_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate AUROC, AUPRC and the best-F1 threshold without sorting or shuffling the log."""
    summary_df = estimates.approx_curve_summary(load_labeled_scores(spark, folder))
    return summary_df.select("n_pos", "n_neg", "auroc", "auprc", "threshold", "best_f1")


def thinned_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the ROC and PR curves to 1,000 evenly spaced points for plotting."""
    return estimates.downsample_curve_points(
        load_labeled_scores(spark, folder), n_points=1000
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score percentiles per source and class to show how much the classes overlap."""
    percentiles = [1, 5, 25, 50, 75, 95, 99]
    return estimates.class_quantiles(
        load_labeled_scores(spark, folder), percentiles, ["source_id"]
    )
