"""Score DataFrames with trained models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lead,
    lit,
    nanvl,
    posexplode,
    sort_array,
    when,
)

from pairmargin.frames import with_column_evaluated_once
from pairmargin.functions import checks, scores, vectors
from pairmargin.functions.blocks import NARROW_WIDTH
from pairmargin.functions.sql_text import double, double_array
from pairmargin.model import Classifier, Model
from pairmargin.operators.lookup import lookup_join
from pairmargin.operators.preparation import features_error, is_sparse
from pairmargin.sources.models import is_valid_model


def with_score(
    df: DataFrame, model: Model, features_col: str = "features"
) -> DataFrame:
    """Add the raw ``score`` for valid features: single vectors, packed pairs or sparse vectors."""
    score_fn = scores.batched_score if is_sparse(df) else scores.dense_score
    return with_column_evaluated_once(df, "score", score_fn(model, features_col))


def classify(df: DataFrame, classifier: Classifier, pairs: bool = True) -> DataFrame:
    """Validate, scale, score and classify rows. Sparse input is supported only without scaling.

    Adds ``score`` and ``prediction``, which are null for an invalid vector, and ``fault``, which
    holds its validation error.
    """
    valid_features = when(
        col("fault").isNull(), vectors.apply_scaler(col("features"), classifier.scaler)
    )
    validated = df.withColumn("fault", features_error(df, classifier.model.d, pairs))
    scored = with_score(
        validated.withColumn("_sound", valid_features), classifier.model, "_sound"
    )
    prediction = scores.predicted_class(col("score"), classifier.threshold)
    return scored.drop("_sound").withColumn("prediction", prediction)


def with_sparse_score(df: DataFrame, model: Model) -> DataFrame:
    """Validate sparse rows and add ``score``, which is null for an invalid vector."""
    valid_features = when(
        checks.is_valid_sparse(col("features"), model.d), col("features")
    )
    validated = df.withColumn("_sound", valid_features)
    return validated.withColumn("score", scores.batched_score(model, "_sound")).drop(
        "_sound"
    )


def score_both_directions(df: DataFrame, model: Model) -> DataFrame:
    """Keep valid packed pairs and add ``score`` for (u, v) and ``reverse_score`` for (v, u)."""
    pairs = df.where(checks.is_valid_vector(col("features"), [2 * model.d]))
    reverse_score = scores.dense_score(model.transposed())
    return with_column_evaluated_once(
        with_score(pairs, model), "reverse_score", reverse_score
    )


def score_with_all_models(df: DataFrame, models: Sequence[Model], d: int) -> DataFrame:
    """Return each valid dense row once per model, with ``model_no`` and ``score``, in one scan."""
    if d > NARROW_WIDTH:
        per_model = array(*map(scores.dense_score, models)).cast("array<double>")
        return df.select("*", posexplode(per_model).alias("model_no", "score"))
    # Pass the models as data, not one expression each, so any number stays within codegen limits.
    params = expr(f"array({', '.join(double_array(model.params) for model in models)})")
    per_model = posexplode(params.cast("array<array<double>>")).alias(
        "model_no", "_params"
    )
    exploded = df.select("*", per_model).withColumn("_intercept", get("_params", d * d))
    score = scores.score_with_row_model(d, weights="_params", intercept="_intercept")
    return with_column_evaluated_once(exploded, "score", score).drop(
        "_params", "_intercept"
    )


def score_by_key(df: DataFrame, models: DataFrame, key: str, d: int) -> DataFrame:
    """Score each valid dense row with the model joined on ``key``, dropping unmatched rows."""
    model_params = models.select(key, "weights", "intercept")
    joined = lookup_join(df, model_params, key, row_bytes=_estimate_model_bytes(d))
    return with_column_evaluated_once(
        joined, "score", scores.score_with_row_model(d)
    ).drop("weights", "intercept")


def with_best_model(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``model_no``: the highest-scoring model for each valid dense row, the first on ties."""
    scored = df.withColumn("_scores", array(*map(scores.batched_score, models)))
    best_index = array_position("_scores", array_max("_scores")) - 1
    return scored.withColumn("model_no", best_index.cast("int")).drop("_scores")


def score_with_deployed_models(
    df: DataFrame, deployments: DataFrame, models: DataFrame, d: int
) -> DataFrame:
    """Score valid rows with the model and threshold deployed for their source at ``observed_at``.

    Adds ``deployment_id``, ``score`` and ``prediction``. Each deployment is active until the
    source's next one, so the point-in-time join matches at most one per row. If that deployment
    does not reference a valid model of dimension ``d``, the score is null: the predictions made at
    the time would have failed too.
    """
    window = Window.partitionBy("source_id").orderBy("valid_from", "deployment_id")
    threshold = coalesce(nanvl("threshold", lit(0.0)), lit(0.0))
    periods = deployments.withColumns(
        {"valid_until": lead("valid_from").over(window), "threshold": threshold}
    )
    valid_models = models.where(is_valid_model(d)).select(
        "model_name", "weights", "intercept"
    )
    deployed_models = lookup_join(
        periods, valid_models, "model_name", "left", _estimate_model_bytes(d)
    )
    observed_at = col("observed_at")
    valid_until = col("valid_until")
    is_active = (observed_at >= col("valid_from")) & (
        valid_until.isNull() | (observed_at < valid_until)
    )
    joined = lookup_join(
        df, deployed_models, "source_id", "left", _estimate_model_bytes(d), is_active
    )
    prediction = scores.predicted_class(col("score"), col("threshold"))
    return with_column_evaluated_once(
        joined, "score", scores.score_with_row_model(d)
    ).select(*df.columns, "deployment_id", "score", prediction.alias("prediction"))


def _estimate_model_bytes(d: int) -> int:
    return 8 * d * d + 128


def get_top_score_terms(
    df: DataFrame, model: Model, key: str, top: int = 3
) -> DataFrame:
    """Return the ``top`` score terms by absolute value for each distinct valid single vector.

    There is one term per feature pair ``i <= j``; ties are broken by the smaller ``i``, then ``j``.
    The terms are inlined in the query plan, so this is best suited to low-dimensional models.
    """
    matrix, d = model.matrix, model.d
    terms = []
    for i in range(d):
        for j in range(i, d):
            weight = matrix[i, j] + matrix[j, i] if i < j else matrix[i, i]
            value = f"{double(weight)} * x{i} * x{j}"
            terms.append(
                f"struct(-abs({value}) rank, {i} i, {j} j, {value} contribution)"
            )
    top_terms = F.slice(sort_array(expr(f"array({', '.join(terms)})")), 1, top)
    distinct_df = df.selectExpr(
        key, *(f"get(features, {i}) x{i}" for i in range(d))
    ).distinct()
    return distinct_df.select(
        key, posexplode(top_terms).alias("position", "term")
    ).select(
        key,
        (col("position") + 1).alias("place"),
        "term.i",
        "term.j",
        "term.contribution",
    )


def explode_coefficients(models: DataFrame) -> DataFrame:
    """Explode each valid model in a model table into one row per weight matrix entry."""
    coefficient = posexplode("weights").alias("cell", "weight")
    return (
        models.where(is_valid_model())
        .select("model_name", "d", "intercept", coefficient)
        .selectExpr(
            "model_name", "cell % d AS i", "int(cell div d) AS j", "weight", "intercept"
        )
    )
