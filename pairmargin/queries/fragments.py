"""Shared DuckDB SQL fragments for the reference queries that define the expected job outputs."""

from __future__ import annotations


def all_finite(array_expr: str) -> str:
    return f"len(list_filter({array_expr}, lambda e: isfinite(e))) = len({array_expr})"


def is_valid_vector_sql(allowed_lengths: str, features_col: str = "features") -> str:
    return f"coalesce(len({features_col}) IN ({allowed_lengths}) AND {all_finite(features_col)}, false)"


def is_train_sql(key_col: str) -> str:
    return f"(md5('42:' || {key_col} || ':split') < 'b3333333')"


def outer_product(u: str = "u", v: str = "v") -> str:
    return (
        f"flatten(list_transform({v}, lambda q: list_transform({u}, lambda p: p * q)))"
    )


def score(u: str = "u", v: str = "v", model: str = "m") -> str:
    weight_term_pairs = f"list_zip({model}.weights, {outer_product(u, v)})"
    return f"({model}.intercept + list_sum(list_transform({weight_term_pairs}, lambda f: f[1] * f[2])))"


def model(model_name: str, alias: str = "m") -> str:
    return f"(SELECT weights, intercept FROM stored_models WHERE model_name = '{model_name}') {alias}"


SIGNED_LABEL = "(CASE WHEN label = 1 THEN 1 WHEN label IN (0, -1) THEN -1 END)::DOUBLE"
VALID_MODEL_CONDITION = f"""(
    d >= 1 AND len(weights) = d * d AND {all_finite("weights")} AND isfinite(intercept))"""
NARROW_MODELS = (
    f"(SELECT * FROM stored_models WHERE d = 5 AND {VALID_MODEL_CONDITION}) m"
)

VECTORS = f"""(
    SELECT *, {SIGNED_LABEL} AS y, features AS u, features AS v
    FROM labeled_vectors WHERE {is_valid_vector_sql("5")})"""
VALID_LABELED_VECTORS = f"(SELECT * FROM {VECTORS} WHERE y IS NOT NULL)"
PAIRS = f"""(
    SELECT *, {SIGNED_LABEL} AS y, features[:5] AS u, features[-5:] AS v
    FROM labeled_pairs WHERE {is_valid_vector_sql("5, 10")})"""
VALID_LABELED_PAIRS = f"(SELECT * FROM {PAIRS} WHERE y IS NOT NULL)"
ENTITIES = f"""(
    SELECT entity_id, block_id, category, features::DOUBLE[] AS x
    FROM entity_vectors WHERE {is_valid_vector_sql("64")})"""
SPARSE = f"""(
    SELECT sparse_id, {SIGNED_LABEL} AS y, features.indices AS ix, features.vals AS vals
    FROM sparse_vectors
    WHERE features.dim = 256 AND {is_valid_vector_sql("len(ix)", "vals")} AND list_count(ix) = len(ix)
      AND ix = [i::INT FOR i IN range(256) IF i::INT IN ix])"""
READINGS = f"""(
    SELECT reading_id, {SIGNED_LABEL} AS y, {is_train_sql("reading_id")} AS trains,
           [x0, x1::DOUBLE, x2::DOUBLE, x3::DOUBLE, x4::DOUBLE, x5] AS features
    FROM readings WHERE {is_valid_vector_sql("6")})"""
LABELED_SCORES = """(
    SELECT * REPLACE (score + 0.0 AS score), CASE WHEN label > 0.5 THEN 1 ELSE -1 END AS y
    FROM score_log WHERE isfinite(score) AND isfinite(label))"""

# Precompute u'A for each entity with the wide model, so scoring a pair takes one dot product.
QUERY_ENTITIES = f"""(
    SELECT entity_id, block_id, intercept,
           list_transform(range(64), lambda j: list_dot_product(x, weights[64 * j + 1:64 * j + 64]))
               AS ua
    FROM {ENTITIES}, {model("wide_live")})"""


def points(scored_relation: str, group_expr: str = "0") -> str:
    """Build SQL for one curve point per ``grp`` and distinct score from ``(y, score)`` rows."""
    return f"""(
    SELECT *, tp / (tp + fp) AS precision, if(n_pos = 0, 0, tp / n_pos) AS recall,
           if(n_neg = 0, 0, fp / n_neg) AS fpr, 2 * tp / (tp + fp + n_pos) AS f1,
           coalesce(lag(tp / (tp + fp)) OVER (PARTITION BY grp ORDER BY point_no), tp / (tp + fp))
               AS earlier_precision
    FROM (
        SELECT *, row_number() OVER down AS point_no,
               (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
               (sum(pos) OVER whole)::BIGINT AS n_pos, (sum(neg) OVER whole)::BIGINT AS n_neg
        FROM (
            SELECT {group_expr} AS grp, score AS threshold,
                   count(*) FILTER (y = 1) AS pos, count(*) FILTER (y = -1) AS neg
            FROM {scored_relation} GROUP BY ALL)
        WINDOW whole AS (PARTITION BY grp), down AS (PARTITION BY grp ORDER BY threshold DESC)))"""


def summary(scored_relation: str, group_expr: str = "0") -> str:
    """Build SQL for the best-F1 curve point, AUROC and AUPRC per ``grp``."""
    return f"""(
    SELECT *, f1 AS best_f1,
           CASE WHEN n_pos = 0 THEN 0 WHEN n_neg = 0 THEN 1
                ELSE sum(neg * (tp - pos / 2)) OVER whole / n_pos / n_neg END AS auroc,
           if(n_pos = 0, 0, sum(pos * (precision + earlier_precision) / 2) OVER whole / n_pos)
               AS auprc
    FROM {points(scored_relation, group_expr)}
    WINDOW whole AS (PARTITION BY grp)
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY f1 DESC, threshold DESC) = 1)"""


# Requires the columns tp, fp, tn and fn.
CLASS_WEIGHTED_METRICS = """
    (tp + tn) / (tp + fp + tn + fn) AS accuracy,
    ((tp + fn) * if(tp = 0, 0, tp / (tp + fp)) + (tn + fp) * if(tn = 0, 0, tn / (tn + fn)))
        / (tp + fp + tn + fn) AS weighted_precision,
    accuracy AS weighted_recall,
    ((tp + fn) * if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn))
        + (tn + fp) * if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn))) / (tp + fp + tn + fn)
        AS weighted_f1,
    accuracy AS weighted_tpr,
    if(tp + fn = 0 OR tn + fp = 0, 'NaN'::DOUBLE,
       ((tp + fn) * fp / (tn + fp) + (tn + fp) * fn / (tp + fn)) / (tp + fp + tn + fn))
        AS weighted_fpr"""

CONFUSION_COUNTS = """
    count(*) FILTER (score >= 0 AND y = 1) AS tp, count(*) FILTER (score >= 0 AND y = -1) AS fp,
    count(*) FILTER (score < 0 AND y = -1) AS tn, count(*) FILTER (score < 0 AND y = 1) AS fn"""

ZERO_MODEL = "list_transform(range(26), lambda k: 0::DOUBLE)"


def gradient_descent_sql(
    train_relation: str, runs_relation: str, trains_on: str = "true", last: str = "100"
) -> str:
    """Build a recursive CTE that runs gradient descent on 5 features, one step per recursion.

    ``runs_relation`` must provide ``run``, ``decay``, ``step_size`` and the initial parameters
    ``w``. The result has one row per run and step ``t`` from 0 to ``last``, holding the model
    after that step.
    """
    return f"""(
    WITH RECURSIVE examples AS MATERIALIZED (
        SELECT *, list_transform(list_append({outer_product()}, 1), lambda p: y * p) AS z
        FROM {train_relation}),
    path AS (
        SELECT run, decay, step_size::DOUBLE AS step_size, -1 AS t, w, w AS next_w,
               0::BIGINT AS n_rows, 0::DOUBLE AS hinge, 0::DOUBLE AS violator_share
        FROM {runs_relation}
        UNION ALL
        SELECT run, decay, step_size, t, list(wk ORDER BY k),
               list(if(k = 26, wk + rate * pull,
                       (1 - 0.1 * rate) * (wk - rate * (if(decay, share * wk, 0) - pull)))
                    ORDER BY k),
               max(n), max(hinge), max(share)
        FROM (
            SELECT run, decay, step_size, t, k, wk, step_size / sqrt(t + 1) AS rate, count(*) AS n,
                   avg(if(margin < 1, zk, 0)) AS pull, avg(if(margin < 1, 1, 0)) AS share,
                   avg(greatest(1 - margin, 0)) AS hinge
            FROM (
                SELECT run, decay, step_size, t, margin,
                       unnest(range(1, 27)) AS k, unnest(next_w) AS wk, unnest(z) AS zk
                FROM (
                    SELECT run, decay, step_size, t + 1 AS t, next_w, z,
                           list_dot_product(next_w, z) AS margin
                    FROM path JOIN examples ON {trains_on} WHERE path.t < {last}))
            GROUP BY ALL)
        GROUP BY ALL)
    SELECT *, w[:25] AS weights, w[26] AS intercept,
           hinge + 0.05 * list_dot_product(w[:25], w[:25]) AS objective
    FROM path WHERE t >= 0)"""


DECAY_RUN = f"(SELECT 0 AS run, true AS decay, 0.01 AS step_size, {ZERO_MODEL} AS w)"


def warm_start_run_sql(model_name: str) -> str:
    return f"""(
    SELECT 0 AS run, true AS decay, 0.01 AS step_size, list_append(weights, intercept) AS w
    FROM {model(model_name)})"""


def descent_per_source_sql(train_relation: str) -> str:
    """Build SQL that fits one model per ``source_id`` by gradient descent with violator decay.

    The result holds each final model, with its ``source_id`` in the ``run`` column.
    """
    runs_relation = f"""(
    SELECT DISTINCT source_id AS run, true AS decay, 0.01 AS step_size, {ZERO_MODEL} AS w
    FROM {train_relation})"""
    return f"(FROM {gradient_descent_sql(train_relation, runs_relation, 'run IS NOT DISTINCT FROM source_id')} WHERE t = 100)"
