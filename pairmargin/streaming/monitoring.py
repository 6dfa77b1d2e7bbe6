"""Stateful streaming aggregations whose updates are upserted into a results table.

The state store holds one small entry per group. No watermark finalises a group, so late rows are
always included.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from pairmargin.frames import create_local_df
from pairmargin.functions.dates import utc_date
from pairmargin.operators.curves import with_outcome
from pairmargin.operators.preparation import filter_valid_vectors
from pairmargin.operators.scaling import compute_feature_statistics
from pairmargin.operators.thresholds import compute_confusion_metrics
from pairmargin.sources.tables import LABELED_VECTORS, SCORE_LOG, Table
from pairmargin.sources.versions import KeyedTable
from pairmargin.streaming.roc_sketch import running_roc_areas
from pairmargin.streaming.runner import (
    StreamOptions,
    read_file_stream,
    deduplicate_by_key,
    start,
)


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation over ``table`` with one result row per combination of ``keys``."""

    table: Table
    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame, StreamOptions], DataFrame]

    def start(
        self,
        spark: SparkSession,
        input_path: str,
        output: str,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch's updated rows into ``<output>/current``."""
        results_df = self.aggregate(
            read_file_stream(spark, self.table, input_path, options), options
        )
        results_table = self._stored(results_df, output)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            results_table.merge(
                batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )

        writer = results_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return start(spark, writer, output, options)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the latest committed results."""
        empty_df = self.aggregate(
            create_local_df(spark, [], self.table.schema), StreamOptions()
        )
        return self._stored(empty_df, output).read().drop("batch_id")

    def _stored(self, results_df: DataFrame, output: str) -> KeyedTable:
        path = f"{output}/current"
        schema = f"{results_df.schema.toDDL()}, batch_id bigint"
        return KeyedTable(
            results_df.sparkSession, path, schema, self.keys, order=["batch_id"]
        )


def daily_confusion(threshold: float = 0.0) -> Monitor:
    """Build a monitor of confusion counts, accuracy and hinge loss per scorer and UTC day.

    Rows are deduplicated by ``request_id``.
    """
    keys = ("scorer", "scored_date")

    def aggregate(score_log_df: DataFrame, options: StreamOptions) -> DataFrame:
        scored_date = utc_date(col("scored_at")).alias("scored_date")
        requests_df = with_outcome(score_log_df).select(
            "request_id", "scorer", scored_date, "score", "label"
        )
        metrics_df = compute_confusion_metrics(
            deduplicate_by_key(requests_df, "request_id", options), keys, threshold
        )
        return metrics_df.select(
            *keys, "tp", "fp", "tn", "fn", "accuracy", "mean_hinge"
        )

    return Monitor(SCORE_LOG, keys, aggregate)


def running_roc_area() -> Monitor:
    """Build a monitor that estimates each scorer's cumulative AUROC from per-class sketches."""

    def aggregate(score_log_df: DataFrame, _: StreamOptions) -> DataFrame:
        return running_roc_areas(with_outcome(score_log_df), "scorer")

    return Monitor(SCORE_LOG, ("scorer",), aggregate)


def running_feature_statistics(d: int) -> Monitor:
    """Build a monitor of each source's feature means and standard deviations over valid vectors."""

    def aggregate(vectors_df: DataFrame, _: StreamOptions) -> DataFrame:
        return compute_feature_statistics(
            filter_valid_vectors(vectors_df, d), d, ["source_id"]
        )

    return Monitor(LABELED_VECTORS, ("source_id", "feature"), aggregate)
