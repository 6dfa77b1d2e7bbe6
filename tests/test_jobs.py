"""End-to-end tests for the batch jobs, their CLI commands and their output files."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from pairmargin import Classifier, Model, StateError, cli
from pairmargin.operators.preparation import split
from pairmargin.plans import compression, retraining, selection, upkeep
from pairmargin.plans.experiment import (
    Experiment,
    train_and_evaluate,
    with_train_test_split,
)
from pairmargin.queries import inputs
from pairmargin.sources import folders, tables
from pairmargin.sources.models import ModelRegistry, load_classifier, get_model_by_name
from pairmargin.sources.synthetic import vector_pairs
from tests import awkward, brute
from tests.brute import Examples
from tests.compare import assert_matches_sql, assert_same_rows, statement_of

VECTOR_ARGS = "--input {labeled_vectors} --key vector_id"


@pytest.fixture
def run(spark, awkward_tables, tmp_path):
    """Return a CLI runner that expands ``{out}`` to a temp directory and ``{<table>}`` to an input path."""
    paths = {name: f"{awkward_tables}/{name}.parquet" for name in awkward.COLUMNS}
    return lambda command: cli.main(
        [arg.format(out=tmp_path, **paths) for arg in command.split()], spark
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def test_predict_applies_trained_scaler_and_threshold_to_raw_rows(
    spark, run, read, tmp_path
):
    readings_args = "--input {readings} --layout readings"
    short_run_args = "--max-iter 5 --max-gap inf"
    run(
        f"train {readings_args} --output {{out}} --features 6 --with-mean --with-std {short_run_args}"
    )
    (report,) = read("report").collect()
    assert report.n_iterations == 5 and report.seconds > 0
    assert read("quarantine").where("status != 'ok'").count() == report.n_skipped == 10
    n_points = read("thresholds").count()
    assert (read("pr_curve").count(), read("roc_curve").count()) == (
        n_points + 1,
        n_points + 2,
    )

    run(f"predict {readings_args} --model {{out}}/model --output {{out}}")
    scores = read("scores/outcome=accepted").collect()
    assert {row.threshold for row in read("thresholds").collect()} < {
        row.score for row in scores
    }
    assert all(
        (row.prediction == 1) == (row.score >= report.threshold) for row in scores
    )

    run("generate --output {out} --rows 20")
    run(
        "train --input {out}/vectors --output {out} --features 5 --solver gd --train-share 1"
    )
    assert load_classifier(spark, f"{tmp_path}/model").scaler is None
    assert read("report").select("n_test", "threshold").collect() == [(0, None)]


def test_synthetic_pairs_of_identical_vectors_fit_like_single_vectors(spark, run, read):
    run("accept --output {out} --rows 1001 --features 3 --pairs --seed 5")
    (report,) = read("report").collect()
    assert report.n_rows == 1000 and report.auroc > 0.8
    train_df, _ = split(vector_pairs(spark, 1000, 3, seed=5), "id", seed=5)
    y, pair_features = map(
        np.array, zip(*train_df.select("label", "features").collect())
    )
    single_examples = Examples(y, pair_features[:, :3], pair_features[:, :3])
    assert report.objective == pytest.approx(single_examples.minimum(), abs=0.005)


def test_predict_rerun_overwrites_scores_and_quarantine(
    spark, run, read, awkward_tables
):
    model_path = inputs.export_stored_model(spark, awkward_tables, "pair_live")
    for input_args in (VECTOR_ARGS, "--input {labeled_pairs} --layout labeled_pairs"):
        run(f"predict --model {model_path} --output {{out}} {input_args}")
    assert read("scores").count() == len(awkward.rows_of("labeled_pairs"))
    reasons = {row.reason for row in read("scores/outcome=quarantined").collect()}
    assert reasons == {"no_features", "bad_length", "bad_value"}


@pytest.mark.parametrize("scaling", ["", "--with-std"])
def test_keyless_spark_ml_vectors_score_like_dense_arrays(
    spark, run, read, tmp_path, scaling
):
    y, x, _ = Examples.random(120, 12)
    x[:, 3:] *= np.abs(x[:, 3:]) > 1.7
    vector_factories = [
        Vectors.dense,
        lambda v: Vectors.sparse(12, np.flatnonzero(v), v[v != 0]),
    ]
    rows = [(int(y[i] > 0), vector_factories[i % 2](x[i])) for i in range(120)]
    rows += [(1, None), (0, Vectors.sparse(5, [], []))]
    spark.createDataFrame(rows, ["label", "features"]).write.parquet(f"{tmp_path}/in")

    run(f"train --input {{out}}/in --output {{out}} --features 12 {scaling}")
    (report,) = read("report").collect()
    assert (report.n_train + report.n_test, report.n_skipped) == (120, 2)
    run("predict --input {out}/in --model {out}/model --output {out}")
    scored_rows = read("scores/outcome=accepted").collect()
    dense = np.array([row.features.toArray() for row in scored_rows]) / (
        report.stds or 1
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        Examples(y, dense, dense).scores(report)
    )
    assert len(scored_rows) == 120 and read("scores/outcome=quarantined").count() == 2
    run("evaluate --input {out}/in --model {out}/model --output {out}")
    assert read("report").select("n_rows", "n_skipped").collect() == [(120, 2)]


def test_keyless_split_assigns_duplicates_independently_and_deterministically(spark):
    duplicates = Examples.random(2, 2).where(np.arange(2000) % 2)
    keyless_experiment = Experiment(None, 2, pairs=True)
    first_df, second_df = (
        with_train_test_split(df, keyless_experiment)
        .where("side = 'train'")
        .groupBy("features")
        .count()
        for df in (duplicates.frame(spark, 1), duplicates.frame(spark, 4))
    )
    assert_same_rows(first_df.collect(), second_df.collect())
    assert [n for _, n in first_df.collect()] == pytest.approx([700, 700], abs=60)


def test_train_and_evaluate_scans_source_twice_and_cleans_up_scratch_tables(
    spark, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = Examples.random(200, 2).frame(spark)
    scratch_root = f"{folders.get_checkpoint_dir(spark)}/pairmargin"
    entries_before = set(folders.list_child_names(spark, scratch_root))
    experiment = Experiment("id", 2, with_std=True)
    train_and_evaluate(df.mapInArrow(count_rows, df.schema), str(tmp_path), experiment)
    assert (
        rows_read.value == 2 * 200
        and set(folders.list_child_names(spark, scratch_root)) <= entries_before
    )


def test_compress_selects_lowest_rank_that_preserves_quality(spark, read, tmp_path):
    _, u, v = Examples.random(300, 6, pairs=True)
    matrix = np.roll(np.diag([3, 2, 0.02, 0.01, 0, 0]), 1, axis=1)
    model = Model.from_matrix(matrix, 0.5)
    examples = Examples(np.sign(Examples(None, u, v).scores(model)), u, v)
    pairs_df = examples.frame(spark)
    entities_df = pairs_df.selectExpr(
        "id AS entity_id", "slice(features, 1, 6) AS features"
    )
    report = compression.compress(
        pairs_df, entities_df, model, [1, 2], str(tmp_path)
    ).collect()
    expected = []
    for rank, min_singular_value in ((1, 3), (2, 2), (6, 0)):
        scores = examples.scores(
            Model.from_matrix(matrix * (matrix >= min_singular_value), 0.5)
        )
        rmse = float(np.sqrt(np.mean((scores - examples.scores(model)) ** 2)))
        expected.append(
            (rank, 300, rmse, brute.roc_area(scores, examples.y), rank == 2)
        )
    assert_same_rows(report, expected)
    _, left, right = map(np.array, zip(*sorted(read("vectors").collect())))
    saved_model = load_classifier(spark, f"{tmp_path}/model").model
    assert left.shape == (300, 2) and np.allclose(
        left @ right.T, u @ saved_model.matrix @ u.T
    )


def test_missing_model_exits_with_error(run):
    with pytest.raises(SystemExit, match="is missing"):
        run("evaluate --model {out}/none --input {labeled_vectors} --output {out}")


def test_evaluate_uses_given_threshold(spark, run, read, awkward_tables):
    model_path = inputs.export_stored_model(spark, awkward_tables, "quad_live")
    run(f"evaluate --model {model_path} {VECTOR_ARGS} --output {{out}} --threshold 1")
    valid_df = inputs.load_valid_labeled_vectors(spark, awkward_tables).select(
        "label", "features", "features"
    )
    examples = Examples(*map(np.array, zip(*valid_df.collect())))
    is_correct = (examples.scores(load_classifier(spark, model_path).model) >= 1) == (
        examples.y > 0
    )
    (report,) = read("report").collect()
    assert (report.threshold, report.accuracy) == pytest.approx((1, is_correct.mean()))


def test_validate_routes_each_row_to_exactly_one_output(
    spark, run, read, awkward_tables
):
    run("validate --input {labeled_vectors} --output {out} --features 5")
    input_df = tables.LABELED_VECTORS.load(spark, awkward_tables)
    valid_df = inputs.load_valid_labeled_vectors(spark, awkward_tables)
    invalid_df = input_df.join(valid_df, "vector_id", "left_anti")
    for outcome, expected_df in (("accepted", valid_df), ("quarantined", invalid_df)):
        actual_df = read(f"vectors/outcome={outcome}").drop("status")
        assert_same_rows(actual_df.collect(), expected_df.collect())
    with pytest.raises(SystemExit, match="features is missing"):
        run("validate --input {score_log} --output {out} --features 5")


def test_ingest_reads_directory_of_text_files(run, read, tmp_path):
    (tmp_path / "text" / "feed").mkdir(parents=True)
    # Synthetic input; one line is malformed because it uses a decimal comma.
    (tmp_path / "text" / "a.txt").write_bytes(b"# header\r\n1 1:2\r\n\n0 2:0,5\n")
    (tmp_path / "text" / "feed" / "b.txt").write_bytes(b"0 2:3")
    for _ in range(2):
        run("ingest --input {out}/text --output {out} --features 2")
    accepted_df = read("vectors/outcome=accepted").select("label", "features")
    assert sorted(accepted_df.collect()) == [(-1, [0, 3]), (1, [2, 0])]
    (quarantined_row,) = read("vectors/outcome=quarantined").collect()
    assert (quarantined_row.raw_line, quarantined_row.status) == (
        "0 2:0,5",
        "bad_syntax",
    )
    assert quarantined_row.file_name.endswith("/a.txt")


def test_score_upsert_is_idempotent_and_order_independent(
    spark, awkward_tables, tmp_path
):
    classifier = Classifier(
        inputs.load_stored_model(spark, awkward_tables, "quad_live")
    )
    score_table = upkeep.ScoreTable(spark, str(tmp_path), classifier)
    batches = upkeep.split_into_batches(
        tables.VECTOR_CHANGES.load(spark, awkward_tables), "change_id", 3
    )
    for batch_index in (2, 0, 1, 0):
        score_table.start(tables.LABELED_VECTORS.load(spark, awkward_tables))
        score_table.merge(batches[batch_index])
    scores_df = score_table.read()
    reference_sql = statement_of("rescore_changes_upsert")
    assert_matches_sql(
        scores_df.columns, scores_df.collect(), awkward_tables, reference_sql
    )
    with pytest.raises(StateError, match="another model"):
        upkeep.ScoreTable(spark, str(tmp_path), Classifier(Model.zeros(5)))


def test_late_label_merge_is_idempotent_and_order_independent(
    spark, awkward_tables, tmp_path
):
    outcome_table = upkeep.OutcomeTable(spark, str(tmp_path))
    batches = upkeep.split_into_batches(
        tables.LATE_LABELS.load(spark, awkward_tables), "feedback_id", 2
    )
    for batch_index in (1, 0, 1):
        outcome_table.add_requests(tables.SCORE_LOG.load(spark, awkward_tables))
        outcome_table.merge(batches[batch_index])
    metrics_df = outcome_table.metrics()
    reference_sql = statement_of("metrics_with_late_labels")
    assert_matches_sql(
        metrics_df.columns, metrics_df.collect(), awkward_tables, reference_sql
    )


def test_promotes_only_better_challenger_and_preserves_other_models(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    df = Examples.random(300, 2).frame(spark)
    registry.publish("Live", Model([7.0], 1))
    registry.publish("live", Model.zeros(2))
    (better_result,) = retraining.train_and_promote_challenger(
        df, "id", registry, "live"
    ).collect()
    (tied_result,) = retraining.train_and_promote_challenger(
        df, "id", registry, "live"
    ).collect()
    assert (
        better_result.promoted and not tied_result.promoted and registry.version() == 3
    )
    assert get_model_by_name(registry.models(), "live") == Model(
        better_result.weights, better_result.intercept
    )
    assert get_model_by_name(registry.models(), "Live") == Model([7.0], 1)


def test_largest_reg_param_is_selected_and_saved_on_tie(spark, tmp_path):
    x = np.linspace(0.1, 2, 60)[:, None]
    df = Examples(np.sign(x[:, 0] - 1), x, x).frame(spark)
    results_df = selection.choose_regularization(
        df, "id", 1, [0.1, 1.0, 0.5], str(tmp_path)
    )
    (chosen,) = results_df.where("chosen").collect()
    assert chosen.reg_param == 1
    assert load_classifier(spark, str(tmp_path)).model == Model(
        chosen.weights, chosen.intercept
    )


@pytest.mark.parametrize(
    "line, result",
    [
        ("generate --rows 10 --pairs", "vectors"),
        (f"resume {VECTOR_ARGS} --features 5 --max-iter 2", "model"),
        (
            "fit-per-group --input {labeled_vectors} --features 5 --by source_id",
            "models",
        ),
        (f"refresh {VECTOR_ARGS} --models {{stored_models}} --name quad_next", "model"),
        ("merge-labels --scores {score_log} --labels {late_labels}", "merges/*"),
        ("stream-confusion --input {score_log} --threshold 0.5", "current/merges/*"),
        ("query --name pair_split --tables {labeled_pairs}/..", "result"),
    ],
)
def test_other_commands_write_output(run, read, line, result):
    run(f"{line} --output {{out}}")
    assert not read(result).isEmpty()
