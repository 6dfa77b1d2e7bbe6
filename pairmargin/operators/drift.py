"""Measure the distribution drift of signals relative to the earliest period."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from pairmargin.operators.running import with_running_totals, with_score_buckets
from pairmargin.sources.folders import materialize, scratch_tables


def compute_drift(
    rows: DataFrame, period: Column, signals: Mapping[str, Column]
) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and ``ks`` per ``period`` and finite-valued ``signal``.

    ``ks`` is the exact Kolmogorov-Smirnov statistic against the earliest period. The CDF difference
    peaks at or next to one of the period's own values, so two running sums are enough: the
    baseline's over all values, and the period's over its own. This avoids replicating the baseline
    for each period.
    """
    signal_map = map_from_arrays(lit(list(signals)), array(*signals.values()))
    values = rows.select(
        period.alias("period"), explode(signal_map).alias("signal", "threshold")
    )
    with scratch_tables() as materialize_temp:
        counts = materialize_temp(
            values.groupBy("signal", "threshold", "period").agg(count("*").alias("n"))
        )
        is_baseline = col("period") == counts.agg(F.min("period")).first()[0]
        per_value = counts.groupBy("signal", "threshold").agg(
            F.sum(when(is_baseline, col("n")).otherwise(0)).alias("base"),
            collect_list(struct("period", "n")).alias("periods"),
        )
        bucketed = with_score_buckets(materialize_temp(per_value))
        with_baseline_totals = with_running_totals(bucketed, ["base"], ["signal"])
        per_period = materialize_temp(
            with_baseline_totals.select("*", inline("periods")).drop("periods")
        )
        diff_at_value = expr("running_n / total_n - running_base / total_base")
        diff_above_value = expr(
            "(running_n - n) / total_n - (running_base - base) / total_base"
        )
        return materialize(
            with_running_totals(per_period, ["n"], ["signal", "period"])
            .groupBy("period", "signal")
            .agg(
                F.sum("n").alias("n_rows"),
                expr("sum(threshold * n) / sum(n)").alias("mean"),
                F.max(greatest(F.abs(diff_at_value), F.abs(diff_above_value))).alias(
                    "ks"
                ),
            )
        )
