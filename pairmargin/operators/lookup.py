"""Lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from pairmargin.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    row_bytes: int = 128,
    condition: Column | None = None,
) -> DataFrame:
    """Add the columns of ``table`` to ``rows`` with a null-safe join on ``key``.

    The table is broadcast if its row count shows that it is small enough. Otherwise both sides are
    shuffled, and hot keys in ``rows`` are salted to spread them over several tasks.

    Args:
        how: ``inner`` or ``left``.
        row_bytes: estimated maximum size of one row of ``table``, in bytes.
        condition: additional join condition.
    """
    return LookupTable(table, key, rows.select(key), row_bytes).join(
        rows, key, how, condition
    )


class LookupTable:
    """A lookup table prepared once, so that several joins reuse its row count and shuffle.

    ``probe_keys`` has a single column containing the keys that all of those joins will look up.
    """

    def __init__(
        self, table: DataFrame, key: str, probe_keys: DataFrame, row_bytes: int
    ) -> None:
        table = table.withColumnRenamed(key, "_key")
        if table.count() * row_bytes <= MAX_BROADCAST_BYTES:
            self._table, self._hot = broadcast(table), None
        else:
            self._hot = broadcast(_find_hot_keys(probe_keys, *probe_keys.columns))
            salt_values = explode(sequence(lit(0), col("_ways") - 1))
            self._table = (
                self._with_ways(table, "_key")
                .withColumn("_copy", salt_values)
                .drop("_ways")
            )

    def join(
        self,
        rows: DataFrame,
        key: str,
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        join_condition = col(key).eqNullSafe(col("_key"))
        if condition is not None:
            join_condition &= condition
        if self._hot is None:
            return rows.join(self._table, join_condition, how).drop("_key")
        # Hashing the partition id spreads even exact duplicates, and is stable across task retries.
        scalar_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salt = pmod(xxhash64(spark_partition_id(), *scalar_cols), col("_ways"))
        salted = self._with_ways(rows, key).withColumn("_salt", salt).drop("_ways")
        join_condition &= col("_salt") == col("_copy")
        return salted.join(self._table, join_condition, how).drop(
            "_key", "_salt", "_copy"
        )

    def _with_ways(self, rows: DataFrame, key: str) -> DataFrame:
        joined = rows.join(self._hot, col(key).eqNullSafe(col("_hot")), "left")
        return joined.drop("_hot").withColumn("_ways", coalesce("_ways", lit(1)))


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys too frequent for one task, with the number of salt values for each.

    There are at most four hot keys per shuffle partition, regardless of the size of ``rows``.
    """
    n_splits = 4 * get_shuffle_partitions(rows.sparkSession)
    rows_per_split = rows.count() // n_splits + 1
    counts = rows.groupBy(col(key).alias("_hot")).count()
    return counts.where(col("count") > rows_per_split).select(
        "_hot", ceil(col("count") / rows_per_split).alias("_ways")
    )
