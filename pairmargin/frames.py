"""DataFrame helpers, mainly for moving bounded numbers of rows between Python and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairmargin.errors import InputError


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame. Fields not in ``schema`` are ignored; missing fields are null.

    Converting via Arrow embeds the rows in the query plan, so reading them needs no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``InputError`` instead of truncating at ``limit``."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise InputError(f"expected at most {limit} {description}")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark inlines a column's expression into every filter that references it. A few copies of a
    long expression make the generated method too large to JIT-compile, causing a severe slowdown.
    Exploding a one-element array blocks predicate pushdown for filters on this column only.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
