"""Score a table with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pairmargin.functions.vectors import is_pair, is_scaling_enabled
from pairmargin.operators.preparation import is_sparse, coerce_features
from pairmargin.operators.scoring import classify
from pairmargin.sources.models import load_classifier
from pairmargin.sources.quarantine import write_with_quarantine
from pairmargin.sources.tables import LABELED_PAIRS, PlainTable, Table


def predict(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output: str,
    table: Table | PlainTable = LABELED_PAIRS,
) -> DataFrame:
    """Write the raw score and class of each single vector or packed pair to ``<output>/scores``.

    Invalid rows are quarantined with their ``features`` and a ``reason``. If the table has no key,
    every row keeps its features. Returns all written rows, including the quarantined ones.
    """
    classifier = load_classifier(spark, model_path)
    d = classifier.model.d
    input_df = table.read(spark, input_path)
    rows = input_df.withColumn("_given", col("features"))
    rows = coerce_features(
        rows, d, table.holds_pairs, is_scaling_enabled(classifier.scaler)
    )
    is_rejected = col("fault").isNotNull()
    is_packed_pair = lit(False) if is_sparse(rows) else is_pair(col("features"), d)
    predictions_df = classify(rows, classifier).select(
        *([table.key] if table.key else []),
        when(is_rejected, "rejected")
        .when(is_packed_pair, "pair")
        .otherwise("single")
        .alias("mode"),
        "score",
        "prediction",
        col("fault").alias("reason"),
        when(is_rejected | lit(table.key is None), col("_given")).alias("features"),
    )
    return write_with_quarantine(
        predictions_df, col("reason").isNull(), f"{output}/scores"
    )
