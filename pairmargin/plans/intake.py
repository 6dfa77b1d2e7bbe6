"""Ingest raw data, keeping rows that are valid for training and quarantining the rest with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pairmargin.functions.checks import signed_label
from pairmargin.operators.preparation import summarize_statuses, with_status
from pairmargin.sources.quarantine import write_with_quarantine
from pairmargin.sources.tables import VECTOR_LINES, require_columns
from pairmargin.sources.text import parse_lines


def validate_and_quarantine(
    rows: DataFrame, output: str, d: int, pairs: bool = False
) -> DataFrame:
    """Validate labeled vectors, write to ``<output>/vectors`` and return status counts per source.

    Labels of valid rows are normalized to 1 or -1. Quarantined rows are stored unchanged.
    """
    require_columns(rows, "source_id bigint, label double, features array<double>")
    is_valid = col("status") == "ok"
    label = col("label")
    checked_df = with_status(rows, d, pairs)
    checked_df = checked_df.withColumn(
        "label", when(is_valid, signed_label(label)).otherwise(label)
    )
    return summarize_statuses(
        write_with_quarantine(checked_df, is_valid, f"{output}/vectors"), ["source_id"]
    )


def ingest_text(lines_df: DataFrame, output: str, d: int) -> DataFrame:
    """Parse text lines into ``<output>/vectors``, keeping the raw text only for quarantined lines.

    Use ``sources.text.read_lines`` to load the lines from a directory of text files.
    """
    require_columns(lines_df, VECTOR_LINES.schema)
    is_valid = col("status") == "ok"
    parsed_df = parse_lines(lines_df, d).withColumn(
        "raw_line", when(~is_valid, col("raw_line"))
    )
    return write_with_quarantine(parsed_df, is_valid, f"{output}/vectors")
