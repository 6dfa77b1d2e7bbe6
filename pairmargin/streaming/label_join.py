"""Stream-stream join of scores with their delayed labels."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, expr, inline, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pairmargin.functions.checks import is_finite, outcome_sign
from pairmargin.functions.scores import predicted_class
from pairmargin.sources.folders import read_table
from pairmargin.sources.tables import LATE_LABELS, SCORE_LOG
from pairmargin.streaming import runner
from pairmargin.streaming.runner import StreamOptions

_REPORT = ("feedback_id", "label", "labeled_at")
_MATCH_SCHEMA = "feedback_id bigint, request_id bigint, score double, label double, prediction double"


def join_labels(
    spark: SparkSession,
    scores_path: str,
    labels_path: str,
    output: str,
    max_delay: timedelta = timedelta(days=7),
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Join scores to labels made up to ``max_delay`` later and append to ``<output>/matches``.

    Either side may arrive first. Rows are buffered in the state store with only the columns that
    the join needs.
    """
    scores_df = runner.read_file_stream(spark, SCORE_LOG, scores_path, options)
    scores_df = scores_df.where(is_finite(col("score"))).select(
        "request_id", "scored_at", "score"
    )
    scores_df = runner.deduplicate_by_key(scores_df, "request_id", options)
    feedback_df = runner.read_file_stream(spark, LATE_LABELS, labels_path, options)
    feedback_df = _group_feedback_by_request(
        feedback_df.where(is_finite(col("label")) & col("labeled_at").isNotNull())
    )

    join_condition = col("about") == col("request_id")
    if options.forget_after:
        feedback_df = runner.with_ingestion_watermark(
            feedback_df, "reported_at", options.forget_after
        )
        delivered_at = col("delivered_at")
        state_ttl = expr(f"INTERVAL '{options.forget_after}'")
        join_condition &= col("reported_at").between(
            delivered_at - state_ttl, delivered_at + state_ttl
        )

    delay_micros = unix_micros("labeled_at") - unix_micros("scored_at")
    matches_df = (
        scores_df.join(feedback_df, join_condition)
        .repartition("feedback_id")
        .select("request_id", "scored_at", "score", inline(arrays_zip(*_REPORT)))
        .where(delay_micros.between(0, max_delay // timedelta(microseconds=1)))
        .select(
            "feedback_id",
            "request_id",
            "score",
            outcome_sign(col("label")).alias("label"),
            predicted_class(col("score")).alias("prediction"),
        )
    )
    writer = matches_df.writeStream.format("parquet").option(
        "path", f"{output}/matches"
    )
    return runner.start(spark, writer, output, options)


def _group_feedback_by_request(feedback_df: DataFrame) -> DataFrame:
    """Collect each Arrow batch's feedback into one row of arrays per request, keyed by ``about``.

    The join sends all feedback for a request to one task. Pre-grouping limits skew: a hot key
    passes through that task and its state store as a few rows, which are repartitioned before
    they are exploded.
    """

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_request = pa.table(batch).group_by("request_id", use_threads=False)
            aggregated = by_request.aggregate([(name, "list") for name in _REPORT])
            yield from aggregated.rename_columns(["about", *_REPORT]).to_batches()

    array_cols = (array(name).alias(name) for name in _REPORT)
    schema = feedback_df.select(col("request_id").alias("about"), *array_cols).schema
    return feedback_df.mapInArrow(group_batches, schema)


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the matches committed by ``join_labels``."""
    return read_table(spark, f"{output}/matches", _MATCH_SCHEMA)
