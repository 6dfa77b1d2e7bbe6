"""Score streams of vectors and pairs with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pairmargin.errors import ModelError
from pairmargin.frames import cached
from pairmargin.model import Classifier, Model
from pairmargin.operators.linking import BucketedEntities, join_pair_features
from pairmargin.operators.scoring import classify, with_score
from pairmargin.sources.folders import read_table, temporary_table
from pairmargin.sources.models import Revision, load_classifier
from pairmargin.sources.quarantine import append_with_quarantine
from pairmargin.sources.tables import LABELED_VECTORS, PAIR_JUDGMENTS
from pairmargin.sources.versions import VersionedTable
from pairmargin.streaming.runner import (
    StreamOptions,
    read_file_stream,
    deduplicate_by_key,
    start,
)

_PREDICTION_SCHEMA = "vector_id bigint, score double, prediction double, reason string, features array<double>"


def _predict_vectors(vectors_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Classify individual vectors. Invalid rows keep their ``features`` and get a ``reason``."""
    error_reason = col("fault")
    return classify(vectors_df, classifier, pairs=False).select(
        "vector_id",
        "score",
        "prediction",
        error_reason.alias("reason"),
        when(error_reason.isNotNull(), col("features")).alias("features"),
    )


def predict_stream(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append each incoming vector's score and predicted class to ``<output>/predictions``.

    Invalid vectors go to the ``outcome=quarantined`` partition, in the same commit as valid ones.
    """
    classifier = load_classifier(spark, model_path)
    # Score before deduplicating, so that the shuffle moves scores rather than feature vectors.
    predictions_df = _predict_vectors(
        read_file_stream(spark, LABELED_VECTORS, input_path, options), classifier
    )
    predictions_df = deduplicate_by_key(predictions_df, "vector_id", options).select(
        *predictions_df.columns
    )
    writer = append_with_quarantine(
        predictions_df, col("reason").isNull(), f"{output}/predictions"
    )
    return start(spark, writer, output, options)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions committed by ``predict_stream``."""
    return read_table(
        spark, f"{output}/predictions", f"{_PREDICTION_SCHEMA}, outcome string"
    )


def predict_stream_with_refresh(
    spark: SparkSession,
    load_latest_model: Callable[[], Revision],
    input_path: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Score vectors like ``predict_stream``, reloading the latest model for every micro-batch.

    Each prediction records the ``model_version`` that produced it and is immutable once written.

    Args:
        load_latest_model: returns the most recently saved or published model. For example, call
            ``load_revision`` on a model directory, which also loads its scaler and threshold, or
            ``ModelRegistry.revision`` on a model name.
    """
    predictions_table = get_refreshed_predictions_table(spark, output)
    d = load_latest_model().classifier.model.d

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        version, classifier = load_latest_model()
        if classifier.model.d != d:
            raise ModelError(
                f"version {version} has width {classifier.model.d}, not {d}"
            )
        scored_df = _predict_vectors(batch_df, classifier)
        predictions_table.write(
            scored_df.withColumn("model_version", lit(version)), batch_id
        )

    vectors_df = read_file_stream(spark, LABELED_VECTORS, input_path, options).select(
        "vector_id", "features"
    )
    writer = _idempotent_batch_writer(
        deduplicate_by_key(vectors_df, "vector_id", options),
        predictions_table,
        score_batch,
    )
    return start(spark, writer, output, options)


def _idempotent_batch_writer(
    stream_df: DataFrame,
    results_table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that does not overwrite committed results on replay."""

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if results_table.has(batch_id):
            # Spark commits the batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(write_if_uncommitted)


def get_refreshed_predictions_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of ``predict_stream_with_refresh``, versioned by micro-batch."""
    return VersionedTable(
        spark, f"{output}/predictions", f"{_PREDICTION_SCHEMA}, model_version int"
    )


def score_pair_stream(
    entities_df: DataFrame,
    model: Model,
    input_path: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append the ``status`` and ``score`` of each incoming ID pair to ``<output>/scores``.

    Features are joined per micro-batch, which allows size checks and skew handling for hot
    entities that a stream-static join would not. Entities are fixed when the job starts.
    """
    spark = entities_df.sparkSession
    scores_table = get_pair_scores_table(entities_df.sparkSession, output)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch: lookups read it repeatedly, but its stateful plan must run once.
        with temporary_table(batch_df) as staged_df, cached(
            bucketed_entities.named_in(staged_df)
        ) as lookup_df:
            scored_df = with_score(
                join_pair_features(staged_df, lookup_df, model.d), model
            )
            status = coalesce("fault", lit("scored")).alias("status")
            scores_table.write(
                scored_df.select("judgment_id", status, "score"), batch_id
            )

    bucketed_entities = BucketedEntities(entities_df.select("entity_id", "features"))
    pairs_df = read_file_stream(spark, PAIR_JUDGMENTS, input_path, options)
    pairs_df = deduplicate_by_key(
        pairs_df.select("judgment_id", "left_id", "right_id"), "judgment_id", options
    )
    return start(
        spark,
        _idempotent_batch_writer(pairs_df, scores_table, score_batch),
        output,
        options,
    )


def get_pair_scores_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of ``score_pair_stream``, versioned by micro-batch."""
    return VersionedTable(
        spark, f"{output}/scores", "judgment_id bigint, status string, score double"
    )
