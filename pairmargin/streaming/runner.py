"""Shared helpers for reading file streams, deduplicating rows and starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pairmargin.session import is_local
from pairmargin.sources import folders
from pairmargin.sources.tables import Table

# Use RocksDB to keep per-row state on disk. Explicit session settings take precedence.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores new files that are over a week older than the newest file it has seen.
_MAX_FILE_AGE = "365000d"

# Arbitrary per-type sentinels that the reader substitutes when a column is missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-7046029254386353131L",
    "double": "-7.046029254386353E-301D",
    "string": "'absent 7046029254386353131'",
    "timestamp": "TIMESTAMP '7046-02-09 02:54:38.635313Z'",
    "array<double>": "array(-7.046029254386353E-301D)",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, rate limit and state retention options for a streaming job.

    Attributes:
        interval: processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes the available files and then stops.
        files_per_batch: maximum number of files per micro-batch. Overrides ``bytes_per_batch``.
        bytes_per_batch: approximate maximum input size per micro-batch.
        forget_after: state TTL measured from ingestion time, such as ``"30 days"``. This bounds
            the state size, but duplicates and join matches that arrive after it are missed. If
            unset, results are exact no matter how late data arrives.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30
    forget_after: str | None = None


def read_file_stream(
    spark: SparkSession, table: Table, path: str, options: StreamOptions
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the table's declared schema.

    Files are read regardless of their modification time. If a file is missing a column that the
    job uses, the job fails instead of reading the column as null.
    """
    pattern = folders.escape_glob(path)
    if folders.is_file(spark, path):
        # The file source accepts a single file only as a glob pattern.
        parent, separator, name = pattern.rpartition("/")
        pattern = f"{parent}{separator}{{{name}}}"
    schema = StructType.fromDDL(table.schema)
    validated_cols = {}
    for field in schema:
        sentinel = _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        field.metadata = {"EXISTS_DEFAULT": sentinel}
        error_message = concat(
            lit(f"column {field.name} is missing in "), "_metadata.file_path"
        )
        raise_if_missing = when(
            col(field.name) == expr(sentinel), raise_error(error_message)
        )
        validated_cols[field.name] = raise_if_missing.otherwise(col(field.name))
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", options.bytes_per_batch)
    return reader.parquet(pattern).withColumns(validated_cols)


def with_ingestion_watermark(
    stream_df: DataFrame, timestamp_col: str, delay_threshold: str
) -> DataFrame:
    """Add an ingestion timestamp and watermark on it, so that no row is ever dropped as late."""
    return stream_df.withColumn(timestamp_col, current_timestamp()).withWatermark(
        timestamp_col, delay_threshold
    )


def deduplicate_by_key(
    stream_df: DataFrame, key: str, options: StreamOptions
) -> DataFrame:
    """Deduplicate the stream, keeping the first row received for each ``key``.

    Spark's stateful operator shuffles every duplicate to its key's task. Deduplicating within each
    Arrow batch first can reduce the rows shuffled for a hot key by a factor of thousands.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    batch_deduped_df = stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    )
    if not options.forget_after:
        return batch_deduped_df.dropDuplicates([key])
    watermarked_df = with_ingestion_watermark(
        batch_deduped_df, "delivered_at", options.forget_after
    )
    return watermarked_df.dropDuplicatesWithinWatermark([key])


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, options: StreamOptions
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in its output directory."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    )
    default_conf = dict(_ROCKSDB_STATE_STORE_CONF)
    if is_local(spark):
        # Each partition opens its own state stores, so the default of 200 overloads one machine.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, default_conf[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
