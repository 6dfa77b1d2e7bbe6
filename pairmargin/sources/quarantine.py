"""A sink in two parts, ``outcome=accepted`` and ``outcome=quarantined``, filled by one scan.

Every row is in exactly one part. Each part can be read as a table, and so can both together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter

from pairmargin.sources.folders import write_table


def _with_quarantine_outcome(df: DataFrame, is_accepted: Column) -> DataFrame:
    return df.withColumn(
        "outcome", when(is_accepted, "accepted").otherwise("quarantined")
    )


def write_with_quarantine(df: DataFrame, is_accepted: Column, path: str) -> DataFrame:
    """Overwrite both partitions and read all rows back."""
    return write_table(
        _with_quarantine_outcome(df, is_accepted), path, partition_by=["outcome"]
    )


def append_with_quarantine(
    stream_df: DataFrame, is_accepted: Column, path: str
) -> DataStreamWriter:
    """Return a stream writer that appends to both partitions in one commit per micro-batch."""
    writer = _with_quarantine_outcome(stream_df, is_accepted).writeStream.format(
        "parquet"
    )
    return writer.partitionBy("outcome").option("path", path)
