"""Parse labelled vectors in LIBSVM format: ``label index:value ...``, 1-based, zeros omitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    transform,
    when,
)

from pairmargin.functions.checks import (
    all_finite,
    is_increasing_in_range,
    is_class_label,
    is_finite,
    signed_label,
)

# Possessive quantifiers match a line of any length without backtracking or recursion.
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_LINE_PATTERN = rf"\A{_NUMBER_PATTERN}(?:[ \t]++[0-9]++:{_NUMBER_PATTERN})*+\z"
_SEPARATOR_PATTERN = r"[ \t:]+"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the text files under ``folder`` as ``(line_id, file_name, raw_line)``.

    Line IDs are unique but not consecutive.
    """
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("raw_line"),
    )


def parse_lines(lines_df: DataFrame, d: int) -> DataFrame:
    """Parse ``raw_line`` into ``status``, ``label`` and ``features``, dropping blanks and comments.

    The status is the first of ``bad_syntax``, ``bad_label`` and ``bad_index`` that applies,
    otherwise ``ok``. The label and features are null unless the status is ``ok``.
    """
    text, numbers = col("text"), col("numbers")
    label = get(numbers, 0)
    indices = col("indices")
    values = col("values")
    status = (
        when(~(all_finite(values) & is_finite(label)), "bad_syntax")
        .when(~is_class_label(label), "bad_label")
        .when(~is_increasing_in_range(indices, 1, d), "bad_index")
        .otherwise("ok")
    )

    def get_feature_value(index: Column) -> Column:
        position = array_position(indices, index).cast("int") - 1
        return coalesce(get(values, position), lit(0.0))

    dense_features = transform(
        sequence(lit(1), lit(d)).cast("array<double>"), get_feature_value
    )
    is_ok = col("status") == "ok"
    # Indices are also parsed as doubles, so a huge index is out of range rather than an overflow.
    tokens = when(
        text.rlike(_LINE_PATTERN), split(text, _SEPARATOR_PATTERN).cast("array<double>")
    )
    return (
        lines_df.withColumn("text", btrim("raw_line", lit(" \t\r")))
        .where((text != "") & ~text.startswith("#"))
        .withColumn("numbers", tokens)
        .withColumn("indices", F.filter(numbers, lambda _, i: i % 2 == 1))
        .withColumn("values", F.filter(numbers, lambda _, i: (i % 2 == 0) & (i > 0)))
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            when(is_ok, signed_label(label)).alias("label"),
            when(is_ok, dense_features).alias("features"),
        )
    )
