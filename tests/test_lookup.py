"""Test that joins return the same rows when lookup tables are too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from pairmargin import queries
from pairmargin.operators import lookup
from tests.compare import assert_matches_sql, statement_of


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "pair_pack",
        "score_linked_pairs",
        "score_by_deployment",
        "stream_score_linked_pairs",
    ],
)
def test_jobs_match_sql_without_broadcast_joins(no_broadcasts, awkward_tables, name):
    result_df = queries.get_jobs_by_name()[name](no_broadcasts, awkward_tables)
    assert_matches_sql(
        result_df.columns, result_df.collect(), awkward_tables, statement_of(name)
    )


@pytest.mark.parametrize("hot", ["7", "null"])
def test_skewed_join_key_is_spread_across_partitions(no_broadcasts, hot):
    skewed_df = no_broadcasts.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, id % 1000) AS key"
    )
    lookup_df = no_broadcasts.range(1001).selectExpr(
        "nullif(id, 1000) AS key", "id AS value"
    )
    joined = (
        lookup.lookup_join(skewed_df, lookup_df, "key")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(joined.id) == list(range(30_000))
    assert (joined.value == joined.key.fillna(1000)).all()
    assert joined.task.value_counts().max() < 30_000 / 4


def test_pair_pack_reuses_entity_shuffle_for_both_joins(no_broadcasts, sample_tables):
    packed_df = queries.get_jobs_by_name()["pair_pack"](no_broadcasts, sample_tables)
    packed_df.collect()
    plan = (
        packed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan parquet \[entity_id", plan)) == 1


def test_fit_linked_pairs_materializes_join_before_training(
    no_broadcasts, sample_tables, monkeypatch
):
    monkeypatch.setattr(
        queries.training, "fit_and_test", lambda df, *_: df.inputFiles()
    )
    input_files = queries.training.fit_linked_pairs(no_broadcasts, sample_tables)
    assert input_files and all("/scratch-" in path for path in input_files)
