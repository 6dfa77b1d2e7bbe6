"""The standard corpus tables, each stored as ``<name>.parquet`` in a single folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from pairmargin.errors import InputError

_COLUMNS_BY_TABLE = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with all its columns. Raises ``InputError`` if a required column is missing."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if missing := [
        column for column in _COLUMNS_BY_TABLE[name] if column not in df.columns
    ]:
        raise InputError(f"{name} lacks the column {missing[0]}")
    return df


def is_held_out() -> Column:
    """Return true for the deterministic 25% of ``doc_id`` values held out from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
