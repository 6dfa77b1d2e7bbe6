"""Low-rank compression of pair models, reducing pair scoring to a low-dimensional dot product."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    element_at,
    posexplode,
    sqrt,
)

from pairmargin.frames import create_local_df
from pairmargin.functions.blocks import as_matrix, project
from pairmargin.functions.scores import batched_score
from pairmargin.model import Model
from pairmargin.operators.curves import roc_aucs
from pairmargin.sources.folders import materialize, short_lived_tables, write_table
from pairmargin.sources.models import save_model

_REPORT = (
    "model_rank int, n_rows bigint, rms_error double, auroc double, chosen boolean"
)


@short_lived_tables()
def compress(
    pairs: DataFrame,
    entities: DataFrame,
    model: Model,
    ranks: Sequence[int],
    output: str,
    max_area_loss: float = 0.01,
) -> DataFrame:
    """Evaluate the full model and its truncated SVD at each rank on valid packed pairs.

    The lowest rank that reduces ROC AUC by at most ``max_area_loss`` is marked ``chosen`` and saved
    to ``<output>/model``. ``<output>/vectors`` holds ``left`` and ``right`` embeddings of that size
    for each valid entity: the dot product of a left and a right embedding, plus the intercept,
    equals the saved model's score. With no pairs, the report is empty and nothing is written.
    """
    spark, ranks = pairs.sparkSession, sorted(
        {min(rank, model.d) for rank in (*ranks, model.d)}
    )
    left, singular_values, right = np.linalg.svd(model.matrix)
    left, right = left * np.sqrt(singular_values), right.T * np.sqrt(singular_values)
    models = [
        Model.from_matrix(left[:, :r] @ right[:, :r].T, model.intercept)
        for r in ranks[:-1]
    ]
    models.append(model)

    scores = array(*map(batched_score, models))
    scored_df = materialize(pairs.select("label", scores.alias("scores")))
    exploded_df = scored_df.select("*", posexplode("scores").alias("model_no", "score"))
    rmse = sqrt(avg((col("score") - element_at("scores", -1)) ** 2))
    rmse_by_model = dict(exploded_df.groupBy("model_no").agg(rmse).collect())
    auc_rows = sorted(roc_aucs(exploded_df, ["model_no"]).collect())
    if not auc_rows:
        return create_local_df(spark, [], _REPORT)

    chosen_idx = next(
        row.model_no
        for row in auc_rows
        if row.auroc >= auc_rows[-1].auroc - max_area_loss
    )
    save_model(spark, models[chosen_idx], f"{output}/model")
    embedding_cols = [
        _project_features(factor[:, : ranks[chosen_idx]]) for factor in (left, right)
    ]
    embeddings_df = entities.select("entity_id", *embedding_cols).toDF(
        "entity_id", "left", "right"
    )
    write_table(embeddings_df, f"{output}/vectors")
    records = (
        {
            "model_rank": rank,
            "n_rows": row.n_pos + row.n_neg,
            "rms_error": rmse_by_model[row.model_no],
            "auroc": row.auroc,
            "chosen": row.model_no == chosen_idx,
        }
        for rank, row in zip(ranks, auc_rows)
    )
    return create_local_df(spark, records, _REPORT)


def _project_features(projection: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def project_batch(features: pa.Array) -> pa.Array:
        projected = project(as_matrix(features).astype(np.float64), projection).ravel()
        return pa.FixedSizeListArray.from_arrays(projected, projection.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return project_batch("features")
