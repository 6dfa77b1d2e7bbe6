"""Test that the leaderboard sizes its partitions by score count without changing its results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pairmargin.operators import comparison, curves, running
from pairmargin.queries.models import MODEL_LEADERBOARD_SQL, model_leaderboard
from pairmargin.session import min_partitions, get_shuffle_partitions
from pairmargin.sources.tables import STORED_MODELS
from tests.compare import assert_matches_sql

SCORES_PER_TASK = 300


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(comparison, "SCORES_PER_TASK", SCORES_PER_TASK)
    monkeypatch.setattr(running, "ROWS_PER_BUCKET", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session


def collect_leaderboard(
    session, n_rows: int, weight_by_model: dict[str, float]
) -> list:
    labeled_df = session.range(n_rows, numPartitions=1).selectExpr(
        "if(id < 100, -1D, 1D) AS label", "array(double(id)) AS features"
    )
    model_rows = [(name, 1, [weight], 0.0) for name, weight in weight_by_model.items()]
    models_df = session.createDataFrame(model_rows, STORED_MODELS.schema).coalesce(1)
    return sorted(
        comparison.build_leaderboard(labeled_df, models_df, 1).drop("auprc").collect()
    )


def test_partition_size_is_bounded_with_many_tied_scores(session, monkeypatch):
    max_partition_rows = {}

    def spy_on(name: str) -> None:
        original = getattr(curves, name)

        def wrapper(df, *args):
            partition_counts_df = df.groupBy(spark_partition_id()).count()
            max_partition_rows[name] = partition_counts_df.agg(F.max("count")).first()[
                0
            ]
            return original(df, *args)

        monkeypatch.setattr(curves, name, wrapper)

    spy_on("class_counts")
    spy_on("with_running_totals")
    spy_on("summarize")
    leaderboard = collect_leaderboard(
        session, 1000, {"flat": 0.0, "right": 1.0, "twin": 1.0, "wrong": -1.0}
    )
    assert leaderboard == [
        ("flat", 0.5, 3),
        ("right", 1, 1),
        ("twin", 1, 1),
        ("wrong", 0, 4),
    ]
    assert max_partition_rows["class_counts"] <= SCORES_PER_TASK
    assert max_partition_rows["with_running_totals"] <= SCORES_PER_TASK
    assert max_partition_rows["summarize"] <= 1.5 * SCORES_PER_TASK


def test_small_partitions_match_sql_on_invalid_and_duplicate_rows(
    session, awkward_tables
):
    result_df = model_leaderboard(session, awkward_tables)
    assert_matches_sql(
        result_df.columns, result_df.collect(), awkward_tables, MODEL_LEADERBOARD_SQL
    )


def test_leaderboard_is_empty_without_rows_or_models(session):
    assert (
        collect_leaderboard(session, 0, {"right": 1.0})
        == collect_leaderboard(session, 1000, {})
        == []
    )


def test_min_partitions_restores_session_conf_after_failure(session):
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), min_partitions(session, 50):
        assert get_shuffle_partitions(session) == 50
        raise InterruptedError
    assert session.conf.getAll == original_conf
