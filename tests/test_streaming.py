"""Check that streaming results are independent of arrival order, batching and restarts."""

import os
import time
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pairmargin import Model, cli
from pairmargin.operators.scoring import classify
from pairmargin.queries import fragments as sql
from pairmargin.queries import inputs
from pairmargin.sources.models import ModelRegistry, load_classifier, load_revision
from pairmargin.sources.tables import ENTITY_VECTORS, LABELED_VECTORS
from pairmargin.streaming import label_join, monitoring, roc_sketch, scoring
from pairmargin.streaming.online import OnlineFit
from pairmargin.streaming.runner import StreamOptions
from tests import awkward, brute
from tests.compare import assert_matches_sql, assert_same_rows, run_sql, statement_of

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)
STATE_TTL_OPTIONS = StreamOptions(files_per_batch=1, forget_after="30 days")


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def run_with_crash_and_restart(start_query, work_dir: Path, *table_names: str) -> None:
    """Stream each shuffled table as three files, simulating a crash after the second micro-batch.

    The crash occurs after that batch's output is written but before it is committed, so the
    restarted query replays it. The last file's modification time is backdated by 30 days.
    """

    def write_files_and_run(*file_indices: int) -> None:
        for table_name in table_names:
            for file_index in file_indices:
                rows = awkward.shuffle_and_split(table_name, 3)[file_index]
                awkward.write_file(
                    table_name,
                    rows,
                    path := work_dir / table_name / f"{file_index}.parquet",
                )
                if file_index == 2:
                    os.utime(path, (time.time(), time.time() - 30 * 86_400))
        start_query(
            *(str(work_dir / table_name) for table_name in table_names), str(work_dir)
        ).awaitTermination()

    write_files_and_run(0, 1)
    for commit_file in ("1", ".1.crc"):
        (work_dir / "checkpoint" / "commits" / commit_file).unlink()
    write_files_and_run(2)


@pytest.fixture
def assert_like_job(awkward_tables):
    def check(result_df, job_name: str) -> None:
        assert_matches_sql(
            result_df.columns,
            result_df.collect(),
            awkward_tables,
            statement_of(job_name),
        )

    return check


@pytest.mark.parametrize(
    "options", [ONE_FILE_PER_BATCH, STATE_TTL_OPTIONS], ids=["exact", "bounded state"]
)
def test_predict_stream(spark, awkward_tables, tmp_path, assert_like_job, options):
    model_path = inputs.export_stored_model(spark, awkward_tables, "quad_live")

    def start_query(*paths: str):
        return scoring.predict_stream(spark, model_path, *paths, options)

    run_with_crash_and_restart(start_query, tmp_path, "labeled_vectors")
    results_df = scoring.read_predictions(spark, str(tmp_path))
    accepted_df = results_df.where("outcome = 'accepted'").select(
        "vector_id", "score", "prediction"
    )
    assert_like_job(accepted_df, "stream_predict")
    reasons = sorted(
        row.reason for row in results_df.where("outcome = 'quarantined'").collect()
    )
    assert reasons == ["bad_length"] * 4 + ["bad_value"] * 4 + ["no_features"]


def test_score_pair_stream(spark, awkward_tables, tmp_path, assert_like_job):
    entities_df = ENTITY_VECTORS.load(spark, awkward_tables)
    model = inputs.load_stored_model(spark, awkward_tables, "wide_live", 64)

    def start_query(*paths: str):
        return scoring.score_pair_stream(entities_df, model, *paths, ONE_FILE_PER_BATCH)

    run_with_crash_and_restart(start_query, tmp_path, "pair_judgments")
    results_df = scoring.get_pair_scores_table(spark, str(tmp_path)).read_all()
    assert_like_job(results_df, "stream_score_linked_pairs")


@pytest.mark.parametrize(
    "name, monitor, options",
    [
        ("stream_daily_confusion", monitoring.daily_confusion(), ONE_FILE_PER_BATCH),
        ("stream_daily_confusion", monitoring.daily_confusion(), STATE_TTL_OPTIONS),
        (
            "stream_scaler_stats",
            monitoring.running_feature_statistics(5),
            ONE_FILE_PER_BATCH,
        ),
    ],
)
def test_monitors(spark, tmp_path, assert_like_job, name, monitor, options):
    def start_query(*paths: str):
        return monitor.start(spark, *paths, options)

    run_with_crash_and_restart(start_query, tmp_path, monitor.table.name)
    assert_like_job(monitor.read(spark, str(tmp_path)), name)


def test_running_roc_auc_is_accurate_with_bounded_state(spark, tmp_path):
    rng = np.random.default_rng(0)
    y = np.where(rng.random(240_000) < 0.3, 1.0, -1.0)
    scores = rng.normal(0.5 * y) + np.linspace(0, 2, len(y))
    for batch_indices in np.split(np.arange(len(y)), 6):
        rows = [(i, None, 1, awkward.MONDAY, scores[i], y[i]) for i in batch_indices]
        awkward.write_file(
            "score_log", rows, tmp_path / "in" / f"{batch_indices[0]}.parquet"
        )
    monitor = monitoring.running_roc_area()
    query = monitor.start(
        spark, str(tmp_path / "in"), str(tmp_path), ONE_FILE_PER_BATCH
    )
    query.awaitTermination()
    expected_auc = pytest.approx(brute.roc_area(scores, y), abs=0.003)
    assert monitor.read(spark, str(tmp_path)).collect() == [
        (None, sum(y > 0), sum(y < 0), expected_auc)
    ]
    (state,) = (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).collect()
    )
    assert 8 * sum(map(len, state.value.groupState)) < 400_000


def test_running_roc_auc_handles_input_larger_than_task_buffer(spark, tmp_path):
    n = roc_sketch._MAX_BUFFERED_ROWS_PER_TASK + 50_000
    rng = np.random.default_rng(0)
    y = np.where(rng.random(n) < 0.3, 1.0, -1.0)
    scores = rng.normal(0.5 * y)
    scorers = rng.choice(["a", None], n, p=[0.9, 0.1])
    score_log = pa.table({"scorer": scorers, "score": scores, "label": y})
    pq.write_table(score_log, tmp_path / "log.parquet", row_group_size=n)
    monitor = monitoring.running_roc_area()
    monitor.start(
        spark, f"{tmp_path}/log.parquet", f"{tmp_path}/out"
    ).awaitTermination()
    expected = {}
    for scorer in ("a", None):
        mask = scorers == scorer
        expected_auc = pytest.approx(brute.roc_area(scores[mask], y[mask]), abs=0.003)
        expected[scorer] = ((y[mask] > 0).sum(), (y[mask] < 0).sum(), expected_auc)
    assert {
        row[0]: row[1:] for row in monitor.read(spark, f"{tmp_path}/out").collect()
    } == expected


@pytest.mark.parametrize(
    "options", [ONE_FILE_PER_BATCH, STATE_TTL_OPTIONS], ids=["exact", "bounded state"]
)
def test_label_join(spark, tmp_path, assert_like_job, options):
    def start_query(*paths: str):
        return label_join.join_labels(spark, *paths, options=options)

    run_with_crash_and_restart(start_query, tmp_path, "score_log", "late_labels")
    assert_like_job(label_join.read_matches(spark, str(tmp_path)), "stream_label_join")


@pytest.fixture
def learner(spark, awkward_tables, tmp_path) -> OnlineFit:
    live_model = inputs.load_stored_model(spark, awkward_tables, "quad_live")
    return OnlineFit(spark, str(tmp_path), live_model, inputs.GD_DECAY_SETTINGS)


def test_online_fit_with_files_out_of_order(learner, tmp_path, assert_like_job):
    run_with_crash_and_restart(
        lambda path, _: learner.start(path, ONE_FILE_PER_BATCH),
        tmp_path,
        "labeled_vectors",
    )
    assert_like_job(learner.read(), "stream_online_fit")


def test_online_fit_with_weeks_split_across_batches(
    spark, learner, tmp_path, assert_like_job
):
    sorted_rows = sorted(awkward.rows_of("labeled_vectors"), key=lambda row: row[3])
    for offset in range(0, len(sorted_rows), 150):
        path = tmp_path / "in" / f"{offset}.parquet"
        awkward.write_file("labeled_vectors", sorted_rows[offset : offset + 150], path)
        learner.start(str(path.parent)).awaitTermination()
    assert_like_job(learner.read(), "stream_online_fit")
    for row in learner.read().collect():
        saved = load_classifier(spark, f"{tmp_path}/models/step={row.step}")
        assert saved.model == Model(row.weights, row.intercept)


def test_running_stream_reloads_each_published_model(spark, tmp_path):
    def write_input_file(*ids: int) -> None:
        rows = [(vector_id, 1, None, awkward.MONDAY, None, [1.0]) for vector_id in ids]
        awkward.write_file("labeled_vectors", rows, tmp_path / "staged.parquet")
        (tmp_path / "staged.parquet").rename(tmp_path / "in" / f"{ids[0]}.parquet")

    (tmp_path / "in").mkdir()
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    output_path = str(tmp_path / "out")
    registry.publish("live", Model([1.0], 0))
    write_input_file(1, 2)
    options = StreamOptions(interval="50 milliseconds")
    load_live_revision = partial(registry.revision, "live")
    query = scoring.predict_stream_with_refresh(
        spark, load_live_revision, f"{tmp_path}/in", output_path, options
    )
    try:
        query.processAllAvailable()
        registry.publish("live", Model([-3.0], 0))
        write_input_file(2, 3)
        # Wait twice: a file listing taken just before the write can end the first wait early.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    results_df = scoring.get_refreshed_predictions_table(spark, output_path).read_all()
    actual = sorted(results_df.select("vector_id", "model_version", "score").collect())
    assert actual == [(1, 1, 1.0), (2, 1, 1.0), (3, 2, -3.0)]


def test_replay_preserves_results_and_new_rows_use_retrained_model(
    spark, awkward_tables, tmp_path
):
    vectors_path = LABELED_VECTORS.path_in(awkward_tables)
    snapshots = []
    results_table = scoring.get_refreshed_predictions_table(spark, str(tmp_path))

    def train_and_start_query(input_path: str, output_path: str):
        train_command = f"train --input {vectors_path} --output {tmp_path}/run --features 5 --solver gd"
        cli.main(
            [
                *train_command.split(),
                "--max-iter",
                "2",
                *["--with-std"] * len(snapshots),
            ],
            spark,
        )
        load_latest = partial(load_revision, spark, f"{tmp_path}/run/model")
        snapshots.append(
            (
                load_latest().classifier,
                results_table.read_all().drop("features").collect(),
            )
        )
        return scoring.predict_stream_with_refresh(
            spark, load_latest, input_path, output_path, ONE_FILE_PER_BATCH
        )

    run_with_crash_and_restart(train_and_start_query, tmp_path, "labeled_vectors")
    retrained, pre_crash_rows = snapshots[1]
    assert retrained.scaler.with_std and retrained.threshold != 0
    stored_df = results_table.read_all()
    input_df = LABELED_VECTORS.read(spark, vectors_path)
    assert_same_rows(
        stored_df.where("model_version = 1").drop("features").collect(), pre_crash_rows
    )
    assert stored_df.count() == input_df.select("vector_id").distinct().count()
    new_rows_df = stored_df.where("model_version = 2").select(
        "vector_id", "score", "prediction"
    )
    assert not new_rows_df.isEmpty()
    assert new_rows_df.exceptAll(
        classify(input_df, retrained, pairs=False).select(*new_rows_df.columns)
    ).isEmpty()


def test_running_roc_auc_recovers_after_crash(spark, awkward_tables, tmp_path):
    monitor = monitoring.running_roc_area()
    run_with_crash_and_restart(
        lambda *paths: monitor.start(spark, *paths, ONE_FILE_PER_BATCH),
        tmp_path,
        "score_log",
    )
    reference_sql = f"SELECT grp, n_pos, n_neg, auroc::DOUBLE FROM {sql.summary(sql.LABELED_SCORES, 'scorer')}"
    _, expected = run_sql(awkward_tables, reference_sql)
    assert_same_rows(monitor.read(spark, str(tmp_path)).collect(), expected)


@pytest.mark.parametrize(
    "monitor, column",
    [
        (monitoring.daily_confusion(), "score"),
        (monitoring.daily_confusion(), "scored_at"),
        (monitoring.running_feature_statistics(5), "features"),
    ],
)
def test_stream_fails_on_file_missing_required_column(
    spark, awkward_tables, tmp_path, monitor, column
):
    table = pq.read_table(monitor.table.path_in(awkward_tables)).drop_columns(column)
    pq.write_table(table, tmp_path / "short.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"{column} is missing in .*short.parquet"
    ):
        monitor.start(
            spark, f"{tmp_path}/short.parquet", f"{tmp_path}/out"
        ).awaitTermination()
