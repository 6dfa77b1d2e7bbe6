"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmargin.queries import fragments as sql
from pairmargin.queries.inputs import (
    GD_DECAY_SETTINGS,
    ENTITY_WIDTH,
    WIDTH,
    export_stored_model,
    load_stored_model,
)
from pairmargin.sources import tables
from pairmargin.sources.folders import new_temp_path
from pairmargin.streaming import label_join, monitoring, scoring
from pairmargin.streaming.online import OnlineFit


def stream_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify each incoming vector once, using the saved live model."""
    model_path = export_stored_model(spark, folder, "quad_live")
    output_path = new_temp_path(spark, "stream")
    input_path = tables.LABELED_VECTORS.path_in(folder)
    scoring.predict_stream(
        spark, model_path, input_path, output_path
    ).awaitTermination()
    accepted_df = scoring.read_predictions(spark, output_path).where(
        "outcome = 'accepted'"
    )
    return accepted_df.select("vector_id", "score", "prediction")


STREAM_PREDICT_SQL = f"""
SELECT DISTINCT vector_id, {sql.score()} AS score, if(score >= 0, 1, -1)::DOUBLE AS prediction
FROM {sql.VECTORS}, {sql.model("quad_live")}"""


def stream_score_linked_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score each incoming pair of entity IDs once, or record why it cannot be scored."""
    entities_df = tables.ENTITY_VECTORS.load(spark, folder)
    output_path = new_temp_path(spark, "stream")
    model = load_stored_model(spark, folder, "wide_live", ENTITY_WIDTH)
    input_path = tables.PAIR_JUDGMENTS.path_in(folder)
    scoring.score_pair_stream(
        entities_df, model, input_path, output_path
    ).awaitTermination()
    return scoring.get_pair_scores_table(spark, output_path).read_all()


STREAM_SCORE_LINKED_PAIRS_SQL = f"""
SELECT DISTINCT judgment_id,
       CASE WHEN a.entity_id IS NULL OR b.entity_id IS NULL THEN 'unknown_entity'
            WHEN ua IS NULL OR x IS NULL THEN 'bad_vector' ELSE 'scored' END AS status,
       intercept + list_dot_product(ua, x) AS score
FROM pair_judgments
LEFT JOIN entity_vectors a ON a.entity_id = left_id
LEFT JOIN entity_vectors b ON b.entity_id = right_id
LEFT JOIN {sql.QUERY_ENTITIES} l ON l.entity_id = left_id
LEFT JOIN {sql.ENTITIES} r ON r.entity_id = right_id"""


def _run_monitor(
    spark: SparkSession, folder: str, monitor: monitoring.Monitor
) -> DataFrame:
    output_path = new_temp_path(spark, "stream")
    monitor.start(spark, monitor.table.path_in(folder), output_path).awaitTermination()
    return monitor.read(spark, output_path)


def stream_daily_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each scorer's daily confusion matrix, accuracy and hinge loss."""
    return _run_monitor(spark, folder, monitoring.daily_confusion())


STREAM_DAILY_CONFUSION_SQL = f"""
SELECT scorer, make_timestamp(epoch_us(scored_at))::DATE AS scored_date, {sql.CONFUSION_COUNTS},
       (tp + tn) / count(*) AS accuracy, avg(greatest(1 - y * score, 0)) AS mean_hinge
FROM (SELECT DISTINCT * FROM {sql.LABELED_SCORES}) GROUP BY scorer, scored_date"""


def stream_running_auroc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each scorer's AUROC over the whole stream without retaining individual rows."""
    return _run_monitor(spark, folder, monitoring.running_roc_area())


def stream_scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute per-source feature statistics so a scaler never needs a rescan."""
    return _run_monitor(spark, folder, monitoring.running_feature_statistics(WIDTH))


STREAM_SCALER_STATS_SQL = f"""
SELECT source_id, i::INT AS feature, count(*) AS n_rows, avg(x) AS mean,
       if(min(x) = max(x), 0, stddev_samp(x)) AS std
FROM (SELECT source_id, unnest(range(5)) AS i, unnest(features) AS x FROM {sql.VECTORS})
GROUP BY source_id, i"""


def stream_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the score stream to labels recorded within seven days after scoring."""
    scores_path = tables.SCORE_LOG.path_in(folder)
    labels_path = tables.LATE_LABELS.path_in(folder)
    output_path = new_temp_path(spark, "stream")
    label_join.join_labels(
        spark, scores_path, labels_path, output_path
    ).awaitTermination()
    return label_join.read_matches(spark, output_path)


STREAM_LABEL_JOIN_SQL = """
SELECT DISTINCT feedback_id, request_id, score, if(r.label > 0.5, 1, -1)::DOUBLE AS label,
       if(score >= 0, 1, -1)::DOUBLE AS prediction
FROM late_labels r JOIN score_log USING (request_id)
WHERE isfinite(r.label) AND isfinite(score)
  AND epoch_us(labeled_at) - epoch_us(scored_at) BETWEEN 0 AND 168 * 3600 * 1000000::BIGINT"""


def stream_online_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the live model on each week's new vectors, then take one gradient step on them."""
    live_model = load_stored_model(spark, folder, "quad_live")
    trainer = OnlineFit(
        spark, new_temp_path(spark, "stream"), live_model, GD_DECAY_SETTINGS
    )
    trainer.start(tables.LABELED_VECTORS.path_in(folder)).awaitTermination()
    return trainer.read()


_WEEKLY_STEPS = sql.gradient_descent_sql(
    "weekly",
    sql.warm_start_run_sql("quad_live"),
    trains_on="step = path.t + 2",
    last="step",
)

STREAM_ONLINE_FIT_SQL = f"""
WITH weekly AS (
    SELECT y, u, v, date_trunc('week', make_timestamp(epoch_us(arrived_at)))::DATE AS week_start,
           (dense_rank() OVER (ORDER BY week_start))::INT AS step
    FROM {sql.VALID_LABELED_VECTORS})
SELECT week_start, step, n_rows, hinge AS hinge_before, next_w[:25] AS weights,
       next_w[26] AS intercept
FROM {_WEEKLY_STEPS} JOIN (SELECT DISTINCT week_start, step FROM weekly) ON step = t + 1"""
