"""Test that results are unchanged when an executor's shuffle output and cached blocks are lost."""

from pairmargin import TrainingSettings, queries
from pairmargin.operators import lookup
from pairmargin.training.dataset import TrainingSet
from pairmargin.training.fit import TrainingRun, fit_runs
from tests.brute import Examples
from tests.compare import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Unregister the local executor's shuffle output and drop its cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keys():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_minibatch_training_is_unchanged_by_executor_loss_before_every_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = Examples.random(200, 2).frame(spark)
    run = TrainingRun(
        TrainingSettings("gd", max_iter=4, step_size=1.0, batch_fraction=0.5)
    )
    with TrainingSet(df.mapInArrow(count_rows, df.schema), seed=1) as training_set:
        baseline = fit_runs(training_set, [run])
        original_measure = training_set.measure
        assert rows_read.value == 200
        training_set.measure = lambda requests: simulate_executor_loss(
            spark
        ) or original_measure(requests)
        assert fit_runs(training_set, [run]) == baseline
    assert rows_read.value >= 600


def test_salted_join_is_deterministic_on_recomputation(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    packed_df = queries.get_jobs_by_name()["pair_pack"](session, awkward_tables)
    expected = packed_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(packed_df.collect(), expected)
