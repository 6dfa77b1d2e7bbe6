"""Per-row hinge loss for a given model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from pairmargin.functions.scores import hinge, violates_margin
from pairmargin.model import Model
from pairmargin.operators.scoring import with_score


def with_loss(rows: DataFrame, model: Model) -> DataFrame:
    """Add each row's ``score``, ``margin``, margin ``violator`` flag and hinge ``loss``."""
    margin = col("label") * col("score")
    return with_score(rows, model).withColumns(
        {"margin": margin, "violator": violates_margin(margin), "loss": hinge(margin)}
    )


def get_top_losses(
    rows: DataFrame, model: Model, key: str, by: Sequence[str], top: int
) -> DataFrame:
    """Return each group's ``top`` distinct margin violators by loss; ties go to the smaller ``key``."""
    violators = with_loss(rows, model).where("violator")
    deduplicated = violators.select(*by, key, "label", "score", "loss").distinct()
    # Spark applies the top-N limit within each partition before shuffling for this window.
    rank = row_number().over(Window.partitionBy(*by).orderBy(desc("loss"), key))
    ranked = deduplicated.select(
        *by, rank.alias("place"), key, "label", "score", "loss"
    )
    return ranked.where(col("place") <= top)
