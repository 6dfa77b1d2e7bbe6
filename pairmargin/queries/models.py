"""Queries that export, inspect, evaluate and compare the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from pairmargin.functions.dates import utc_week, week_start
from pairmargin.operators import comparison, curves, loss, scoring
from pairmargin.operators.drift import compute_drift
from pairmargin.operators.linking import build_packed_pairs
from pairmargin.operators.preparation import labelled
from pairmargin.plans.compression import compress
from pairmargin.plans.evaluation import evaluate
from pairmargin.queries import fragments as sql
from pairmargin.queries.inputs import (
    ENTITY_WIDTH,
    WIDTH,
    export_stored_model,
    load_valid_vectors,
    load_valid_entities,
    load_stored_model,
    load_valid_labeled_pairs,
    load_valid_labeled_vectors,
)
from pairmargin.sources.folders import new_temp_path
from pairmargin.sources.models import export_models
from pairmargin.sources.tables import LABELED_VECTORS, PAIR_JUDGMENTS, STORED_MODELS
from pairmargin.training.gradient import compute_mean_gradient
from pairmargin.training.settings import TrainingSettings

_LIVE_SCORES = f"""(
    SELECT *, {sql.score()} AS score FROM {sql.VALID_LABELED_VECTORS}, {sql.model("quad_live")})"""
_ALL_SCORES = f"(SELECT *, {sql.score()} AS score FROM {sql.VALID_LABELED_VECTORS}, {sql.NARROW_MODELS})"


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save each valid model to its own directory and reload it; mark invalid models as refused."""
    exported_df = export_models(
        STORED_MODELS.load(spark, folder), new_temp_path(spark, "models")
    )
    return exported_df.drop("folder")


MODEL_SAVE_LOAD_SQL = f"""
SELECT model_name, 'saved' AS status, d, weights, intercept
FROM stored_models WHERE {sql.VALID_MODEL_CONDITION}
UNION ALL
SELECT model_name, 'refused', NULL, NULL, NULL FROM stored_models WHERE NOT {sql.VALID_MODEL_CONDITION}"""


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid model's matrix into one row per coefficient for inspection and joins."""
    return scoring.explode_coefficients(STORED_MODELS.load(spark, folder))


MODEL_COEFFICIENTS_SQL = f"""
SELECT model_name, (cell % d)::INT AS i, (cell // d)::INT AS j, weight, intercept
FROM (SELECT model_name, d, intercept, unnest(range(d * d)) AS cell, unnest(weights) AS weight
      FROM stored_models WHERE {sql.VALID_MODEL_CONDITION})"""


def hinge_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each labeled pair's margin and hinge loss under the live pair model."""
    loss_df = loss.with_loss(
        load_valid_labeled_pairs(spark, folder),
        load_stored_model(spark, folder, "pair_live"),
    )
    return loss_df.select("pair_id", "margin", "violator", "loss")


HINGE_LOSS_SQL = f"""
SELECT pair_id, y * {sql.score()} AS margin, margin < 1 AS violator, greatest(1 - margin, 0) AS loss
FROM {sql.VALID_LABELED_PAIRS}, {sql.model("pair_live")}"""


def gradient_quadratic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live model's mean gradient on single vectors, with and without decay."""
    model = load_stored_model(spark, folder, "quad_live")
    return compute_mean_gradient(load_valid_labeled_vectors(spark, folder), model)


def gradient_bilinear(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live pair model's mean gradient on packed pairs, with and without decay."""
    model = load_stored_model(spark, folder, "pair_live")
    return compute_mean_gradient(load_valid_labeled_pairs(spark, folder), model)


def _gradient_sql(rows: str, model_name: str) -> str:
    return f"""
SELECT param::INT AS param, avg(if(violates, -y * term, 0)) AS gradient,
       avg(if(violates, weight - y * term, 0)) AS decay_gradient,
       avg(violates::INT) AS violator_share
FROM (SELECT y, y * {sql.score()} < 1 AS violates, unnest(range(26)) AS param,
             unnest(list_append({sql.outer_product()}, 1)) AS term,
             unnest(list_append(weights, 0)) AS weight
      FROM {rows}, {sql.model(model_name)})
GROUP BY param"""


GRADIENT_QUADRATIC_SQL = _gradient_sql(sql.VALID_LABELED_VECTORS, "quad_live")
GRADIENT_BILINEAR_SQL = _gradient_sql(sql.VALID_LABELED_PAIRS, "pair_live")


def regularized_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the training objective of every stored model compatible with the labeled vectors."""
    vectors_df = load_valid_labeled_vectors(spark, folder)
    models_df = STORED_MODELS.load(spark, folder)
    return comparison.compute_objectives(
        vectors_df, models_df, WIDTH, TrainingSettings.reg_param
    )


REGULARIZED_OBJECTIVE_SQL = f"""
SELECT model_name, count(*) AS n_rows, count(*) FILTER (y * score < 1) AS n_violators,
       avg(greatest(1 - y * score, 0)) AS mean_hinge,
       max(0.05 * list_dot_product(weights, weights)) AS penalty, mean_hinge + penalty AS objective
FROM {_ALL_SCORES} GROUP BY model_name"""


def evaluate_stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved live model, write its curves, and report its metrics on all vectors."""
    model_path = export_stored_model(spark, folder, "quad_live")
    output_path = new_temp_path(spark, "evaluate")
    return evaluate(spark, model_path, LABELED_VECTORS.path_in(folder), output_path)


EVALUATE_STORED_MODEL_SQL = f"""
SELECT n_pos + n_neg AS n_rows, (SELECT count(*) FROM labeled_vectors) - n_rows AS n_skipped,
       threshold, best_f1, auroc, auprc, {sql.CLASS_WEIGHTED_METRICS}
FROM (SELECT *, n_neg - fp AS tn, n_pos - tp AS fn FROM {sql.summary(_LIVE_SCORES)})"""


def metrics_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the live model per source to find where it underperforms."""
    model = load_stored_model(spark, folder, "quad_live")
    scored_df = scoring.with_score(load_valid_labeled_vectors(spark, folder), model)
    summary_df = curves.curve_summary(scored_df, ["source_id"])
    return summary_df.select(
        "source_id", "n_pos", "n_neg", "auroc", "auprc", "threshold", "best_f1"
    )


METRICS_BY_SOURCE_SQL = f"""
SELECT grp AS source_id, n_pos, n_neg, auroc, auprc, threshold, best_f1
FROM {sql.summary(_LIVE_SCORES, "source_id")}"""


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all stored models compatible with the labeled vectors by AUROC."""
    models_df = STORED_MODELS.load(spark, folder)
    return comparison.build_leaderboard(
        load_valid_labeled_vectors(spark, folder), models_df, WIDTH
    )


MODEL_LEADERBOARD_SQL = f"""
SELECT grp AS model_name, auroc, auprc, (rank() OVER (ORDER BY auroc DESC))::INT AS place
FROM {sql.summary(_ALL_SCORES, "model_name")}"""


def compare_two_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the live and old pair models per source with McNemar's test."""
    live_model, old_model = (
        load_stored_model(spark, folder, name) for name in ("pair_live", "pair_old")
    )
    mcnemar_df = comparison.mcnemar_test(
        load_valid_labeled_pairs(spark, folder), live_model, old_model, ["source_id"]
    )
    return mcnemar_df.withColumnsRenamed(
        {"only_first": "only_live", "only_second": "only_old"}
    )


COMPARE_TWO_MODELS_SQL = f"""
SELECT source_id, count(*) FILTER (live AND old) AS both_right,
       count(*) FILTER (live AND NOT old) AS only_live,
       count(*) FILTER (old AND NOT live) AS only_old,
       count(*) FILTER (NOT live AND NOT old) AS both_wrong,
       (only_live - only_old) ** 2 / nullif(only_live + only_old, 0) AS mcnemar
FROM (SELECT source_id, ({sql.score(model="a")} >= 0) = (y = 1) AS live,
             ({sql.score(model="b")} >= 0) = (y = 1) AS old
      FROM {sql.VALID_LABELED_PAIRS}, {sql.model("pair_live", "a")}, {sql.model("pair_old", "b")})
GROUP BY source_id"""


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature importance for the live model by zeroing out one feature at a time."""
    model = load_stored_model(spark, folder, "quad_live")
    return comparison.run_feature_ablation(
        load_valid_labeled_vectors(spark, folder), model
    )


FEATURE_ABLATION_SQL = f"""
WITH blanked AS (
    SELECT feature, y, {sql.score("x", "x")} AS score
    FROM (SELECT feature, y, list_transform(u, lambda e, i: if(i = feature + 1, 0, e)) AS x
          FROM {sql.VALID_LABELED_VECTORS}, range(5) f(feature)), {sql.model("quad_live")})
SELECT grp::INT AS feature,
       (SELECT avg(greatest(1 - y * score, 0)) FROM blanked b WHERE b.feature = grp) AS mean_hinge,
       auroc, (SELECT auroc FROM {sql.summary(_LIVE_SCORES)}) AS base_auroc
FROM {sql.summary("blanked", "feature")}"""


def worst_violators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live model's 20 highest-loss vectors per source for error analysis."""
    vectors_df = load_valid_labeled_vectors(spark, folder)
    model = load_stored_model(spark, folder, "quad_live")
    return loss.get_top_losses(vectors_df, model, "vector_id", ["source_id"], top=20)


WORST_VIOLATORS_SQL = f"""
SELECT source_id, (row_number() OVER (PARTITION BY source_id ORDER BY loss DESC, vector_id))::INT
           AS place, vector_id, y AS label, score, loss
FROM (SELECT DISTINCT source_id, vector_id, y, score, 1 - y * score AS loss
      FROM {_LIVE_SCORES} WHERE y * score < 1)
QUALIFY place <= 20"""


def compress_pair_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate low-rank approximations of the wide model and pick the lowest acceptable rank.

    The quality loss at each rank is measured on the labeled pair judgments.
    """
    model = load_stored_model(spark, folder, "wide_live", ENTITY_WIDTH)
    entities_df = load_valid_entities(spark, folder)
    judgments_df = PAIR_JUDGMENTS.load(spark, folder)
    pairs_df = build_packed_pairs(labelled(judgments_df), entities_df, ENTITY_WIDTH)
    return compress(
        pairs_df,
        entities_df,
        model,
        [2, 4, 8, 16, 32],
        new_temp_path(spark, "compressed"),
    )


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly drift of each feature and the live model's score against the first week."""
    vectors_df = load_valid_vectors(spark, folder).select(
        "vector_id", "arrived_at", "features"
    )
    scored_df = scoring.with_score(
        vectors_df.distinct(), load_stored_model(spark, folder, "quad_live")
    )
    signals = {f"x{i}": get("features", i) for i in range(WIDTH)} | {
        "score": col("score")
    }
    return compute_drift(scored_df, utc_week(col("arrived_at")), signals).select(
        week_start(col("period")).alias("week_start"), "signal", "n_rows", "mean", "ks"
    )


DRIFT_REPORT_SQL = f"""
WITH signals AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(arrived_at)))::DATE AS week_start,
           unnest(['x0', 'x1', 'x2', 'x3', 'x4', 'score']) AS signal,
           unnest(list_append(u, {sql.score()})) + 0.0 AS x
    FROM (SELECT DISTINCT vector_id, arrived_at, u, v FROM {sql.VECTORS}), {sql.model("quad_live")}
), compared AS (
    SELECT *, 1 AS own FROM signals UNION ALL
    SELECT w.week_start, signal, x, 0 FROM signals s, (SELECT DISTINCT week_start FROM signals) w
    WHERE s.week_start = (SELECT min(week_start) FROM signals)
), gaps AS (
    SELECT *, sum(own) OVER up / sum(own) OVER whole
              - sum(1 - own) OVER up / sum(1 - own) OVER whole AS gap
    FROM compared WINDOW whole AS (PARTITION BY week_start, signal),
                         up AS (PARTITION BY week_start, signal ORDER BY x))
SELECT week_start, signal, count(*) FILTER (own = 1) AS n_rows, avg(x) FILTER (own = 1) AS mean,
       max(abs(gap)) AS ks
FROM gaps GROUP BY ALL"""
