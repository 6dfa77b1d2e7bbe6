"""Train one model per group, for any number of groups of any size.

Groups small enough to fit in a task's memory are trained entirely within that task, after a single
shuffle. Larger groups stay distributed across the cluster and share training passes.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairmargin.errors import SettingsError
from pairmargin.frames import collect_at_most, create_local_df, union_all
from pairmargin.model import Model
from pairmargin.operators.lookup import lookup_join
from pairmargin.session import get_shuffle_partitions
from pairmargin.sources.folders import materialize
from pairmargin.training.dataset import TrainingSet, iter_labeled_blocks
from pairmargin.training.descent import descend
from pairmargin.training.fit import TrainingRun, fit_runs, run_solvers
from pairmargin.training.probes import TrainingTarget, parse_totals, sum_blocks
from pairmargin.training.settings import TrainingSettings

# A group is trained in a single task if n_rows * d * d is at most this (64 MiB of doubles).
MAX_PRODUCTS_PER_TASK = 2**23
GROUPS_PER_WAVE = 512

_FITTED = (
    "n_rows bigint, d int, weights array<double>, intercept double, objective double"
)


def fit_per_group(
    rows: DataFrame, by: str, d: int, settings: TrainingSettings
) -> DataFrame:
    """Fit a model to each group's valid rows by full-batch gradient descent.

    Rows with a null group key form their own group.
    """
    if settings.solver != "gd" or settings.draws_batches:
        raise SettingsError(
            "models per group are trained by full-batch gradient descent"
        )
    rows = rows.select(by, col("label").cast("double"), "features")
    schema = f"{by} {rows.schema[by].dataType.simpleString()}, {_FITTED}"
    group_sizes_df = rows.groupBy(by).count()
    large_groups_df = materialize(
        group_sizes_df.where(col("count") * d**2 > MAX_PRODUCTS_PER_TASK).select(by)
    )
    n_waves = math.ceil(large_groups_df.count() / GROUPS_PER_WAVE)
    if not n_waves:
        return _fit_groups_in_tasks(rows, by, d, settings, schema)

    wave_col = col("wave")
    large_groups_df = large_groups_df.withColumn("wave", pmod(xxhash64(by), n_waves))
    rows = lookup_join(rows, large_groups_df, by, how="left")
    if n_waves > 1:
        rows = materialize(rows, partition_by=["wave"])
    model_dfs = [
        _fit_groups_in_tasks(
            rows.where(wave_col.isNull()).drop("wave"), by, d, settings, schema
        )
    ]
    for wave_id in range(n_waves):
        group_rows = collect_at_most(
            large_groups_df.where(wave_col == wave_id), 8 * GROUPS_PER_WAVE, "groups"
        )
        keys = [row[by] for row in group_rows]
        model_dfs.append(
            _fit_groups_distributed(
                rows.where(wave_col == wave_id), by, keys, d, settings, schema
            )
        )
    return union_all(model_dfs)


def _fit_groups_in_tasks(
    rows: DataFrame, by: str, d: int, settings: TrainingSettings, schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fit_group(group: pa.Table) -> pa.Table:
        blocks = list(
            iter_labeled_blocks(group.select(["label", "features"]).to_batches(), d)
        )
        (result,) = run_solvers(
            lambda requests: parse_totals(sum_blocks(blocks, requests), requests),
            [(TrainingTarget(), descend(Model.zeros(d), settings))],
        )
        record = {**result.as_record(), by: group[by][0].as_py()}
        return pa.Table.from_pylist([record], arrow_schema)

    # Training is CPU-bound, so set the partition count to stop AQE from coalescing small partitions.
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    return (
        rows.repartition(n_partitions, by).groupBy(by).applyInArrow(fit_group, schema)
    )


def _fit_groups_distributed(
    rows: DataFrame,
    by: str,
    keys: list,
    d: int,
    settings: TrainingSettings,
    schema: str,
) -> DataFrame:
    spark = rows.sparkSession
    run_numbers_df = create_local_df(
        spark,
        ({by: key, "run_number": run_number} for run_number, key in enumerate(keys)),
        f"{by} {rows.schema[by].dataType.simpleString()}, run_number int",
    )
    with TrainingSet(
        lookup_join(rows, run_numbers_df, by), d, group=col("run_number")
    ) as training_set:
        results = fit_runs(
            training_set,
            [
                TrainingRun(settings, TrainingTarget({run_number}))
                for run_number in range(len(keys))
            ],
        )
    records = ({**result.as_record(), by: key} for key, result in zip(keys, results))
    return materialize(create_local_df(spark, records, schema))
