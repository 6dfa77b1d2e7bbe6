from dataclasses import replace
from math import inf

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from pairmargin import (
    InputError,
    Model,
    ModelError,
    StateError,
    TrainingError,
    TrainingSettings,
)
from pairmargin.functions.blocks import DenseBlock
from pairmargin.operators import tree_sum
from pairmargin.training import dataset, per_group
from pairmargin.training import fit as fitting
from pairmargin.training.dataset import TrainingSet
from pairmargin.training.fit import TrainingRun, fit, fit_runs
from pairmargin.training.gradient import compute_mean_gradient
from pairmargin.training.probes import LabeledBlock, Probes, TrainingTarget, sum_blocks
from pairmargin.training.resumable import fit_resumably
from tests.brute import Examples

ROW_SCHEMA = "label double, features array<double>"
MODEL = Model([1, 2, 3, 4], -1)
# Under MODEL, one row of each list has a margin of exactly 1.
SINGLE_VECTORS = [
    (1.0, [1.0, 0.0]),
    (1.0, [0.0, 1.0]),
    (-1.0, [1.0, -1.0]),
    (-1.0, [0.5, 0.5]),
]
PAIRS = [
    (-1.0, [1.0, 0.0, 0.0, 1.0]),
    (1.0, [0.0, 1.0, 1.0, 0.0]),
    (1.0, [1.0, 1.0, 1.0, -1.0]),
    (-1.0, [1.0, 2.0, 0.0, 0.5]),
]
GD_SETTINGS = TrainingSettings("gd", max_iter=30, step_size=0.2, violator_decay=True)


@pytest.mark.parametrize(
    "rows, plain, decayed",
    [
        (
            SINGLE_VECTORS,
            [-0.1875, 0.0625, 0.0625, 0.0625, 0],
            [0.3125, 1.0625, 1.5625, 2.0625, 0],
        ),
        (PAIRS, [-0.25, -0.25, 0.625, 0.5, 0.25], [0.5, 1.25, 2.875, 3.5, 0.25]),
    ],
)
def test_gradient_matches_hand_computed_values(spark, rows, plain, decayed):
    result = sorted(
        compute_mean_gradient(spark.createDataFrame(rows, ROW_SCHEMA), MODEL).collect()
    )
    assert [(row.gradient, row.decay_gradient) for row in result] == list(
        zip(plain, decayed)
    )


@pytest.mark.parametrize(
    "decay, weights, objectives",
    [
        (
            False,
            [0.19404674, 0.45817893, -0.59024503, -0.45817893],
            [0.3933022, 0.32182141],
        ),
        (
            True,
            [0.12121884, 0.31252313, -0.40817527, -0.31252313],
            [0.46068073, 0.44146264],
        ),
    ],
)
def test_three_gd_steps_match_hand_computed_values(spark, decay, weights, objectives):
    settings = TrainingSettings("gd", max_iter=3, step_size=0.5, violator_decay=decay)
    result = fit(spark.createDataFrame(PAIRS, ROW_SCHEMA), settings, d=2)
    assert result.model.params == pytest.approx([*weights, -0.07216878])
    assert [entry.objective for entry in result.history] == pytest.approx(
        [1, 0.55801807, *objectives]
    )


@pytest.mark.parametrize("step_size, most_passes", [(0.05, 20), (3.0, 61)])
def test_lookahead_reduces_passes_without_changing_model(spark, step_size, most_passes):
    examples = Examples.random(2000, 3, pairs=True)
    passes = []
    with TrainingSet(examples.frame(spark), 3) as training_set:
        original_measure = training_set.measure
        training_set.measure = lambda requests: passes.append(
            requests
        ) or original_measure(requests)
        (result,) = fit_runs(
            training_set,
            [TrainingRun(replace(GD_SETTINGS, max_iter=60, step_size=step_size))],
        )
    assert result.model.params == pytest.approx(
        examples.descend(60, step_size, True), abs=1e-12
    )
    assert len(passes) <= most_passes


def test_gd_converges_when_params_stop_changing(spark):
    df = spark.createDataFrame([(1.0, [1.0]), (-1.0, [1.0])], ROW_SCHEMA)
    result = fit(df, TrainingSettings("gd"))
    assert result.converged and result.n_iterations == 1 and result.objective == 1


@pytest.mark.parametrize(
    "settings",
    [TrainingSettings(max_iter=4, max_gap=inf), replace(GD_SETTINGS, max_iter=4)],
)
def test_model_is_independent_of_partitioning(spark, monkeypatch, settings):
    examples = Examples.random(300, 9, pairs=True)
    single_partition_model = fit(examples.frame(spark, partitions=1), settings, 9).model
    monkeypatch.setattr(dataset, "_MIN_VALUES_PER_TASK", 10)
    repartitioned_model = fit(examples.frame(spark, partitions=1), settings, 9).model
    monkeypatch.setattr(tree_sum, "MAX_FAN_IN", 3)
    tree_aggregated_model = fit(examples.frame(spark, partitions=11), settings, 9).model
    assert repartitioned_model.params == pytest.approx(
        single_partition_model.params, abs=1e-9
    )
    assert tree_aggregated_model.params == pytest.approx(
        single_partition_model.params, abs=1e-9
    )


def test_runs_exceeding_max_params_per_pass_are_deferred(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_PARAMS_PER_PASS", 1)
    examples = Examples.random(90, 2)
    with TrainingSet(examples.frame(spark), group=col("id") % 3) as training_set:
        results = fit_runs(
            training_set,
            [
                TrainingRun(GD_SETTINGS, TrainingTarget({group}))
                for group in training_set.groups
            ],
        )
    for group, result in enumerate(results):
        expected = examples.where(np.arange(90) % 3 == group).descend(30, 0.2, True)
        assert result.model.params == pytest.approx(expected, abs=1e-12)


def _inject_outliers(x: np.ndarray) -> np.ndarray:
    return x * np.where(np.arange(len(x)) < 2, 1e4, 1)[:, None]


@pytest.mark.parametrize(
    "distort",
    [lambda x: x * [1, 100, 0.1], lambda x: x + 10, _inject_outliers, lambda x: x * 0],
    ids=["mixed units", "far from zero", "outliers", "all zero"],
)
def test_default_trainer_converges_on_ill_conditioned_features(spark, distort):
    y, x, _ = Examples.random(400, 3)
    examples = Examples(y, distort(x), distort(x))
    result = fit(examples.frame(spark, partitions=1), d=3)
    assert result.converged and result.gap <= 1e-3
    assert result.objective == pytest.approx(examples.objective(result.model))
    objectives = [entry.objective for entry in result.history]
    assert objectives[0] == 1 and objectives == sorted(objectives, reverse=True)


def test_reported_gap_bounds_suboptimality_when_stopped_early(spark, caplog):
    examples = Examples.random(300, 4, pairs=True)
    result = fit(examples.frame(spark), TrainingSettings(max_iter=2, max_gap=inf), d=4)
    assert not result.converged and result.n_iterations == 2
    assert result.objective - examples.minimum() <= result.gap
    assert "above the minimum" in caplog.text


def test_fit_raises_when_max_gap_is_exceeded(spark):
    with pytest.raises(TrainingError, match="above the minimum"):
        fit(
            Examples.random(300, 4, pairs=True).frame(spark),
            TrainingSettings(max_iter=1),
            d=4,
        )


def test_single_class_fit_has_near_zero_objective(spark):
    examples = Examples.random(50, 3)._replace(y=-np.ones(50))
    assert fit(examples.frame(spark)).objective <= 1e-3


def test_mixed_feature_lengths_require_compatible_dimension(spark):
    df = spark.createDataFrame(SINGLE_VECTORS + PAIRS, ROW_SCHEMA)
    with pytest.raises(InputError, match="give the width"):
        fit(df)
    with pytest.raises(InputError, match=r"length \[4\]"):
        fit(df, d=1)
    with pytest.raises(ModelError, match="starting model"):
        fit(df, d=2, start=Model.zeros(3))
    assert fit(df, replace(GD_SETTINGS, max_iter=1), d=2).n_rows == 8
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_minibatches_are_deterministic_and_sample_duplicates_independently(
    spark, monkeypatch
):
    monkeypatch.setattr(dataset, "_COPIES_PER_TASK", 300)
    examples = Examples.random(3, 2).where(np.arange(3000) % 3)
    settings = replace(GD_SETTINGS, batch_fraction=0.1, step_size=0.01)
    first_fit = fit(examples.frame(spark, partitions=2), settings, 2)
    assert first_fit.n_rows == 3000 and first_fit.n_drawn == pytest.approx(
        9000, rel=0.04
    )
    second_fit = fit(examples.frame(spark, partitions=5), settings, 2)
    assert second_fit.model.params == pytest.approx(first_fit.model.params, abs=1e-12)
    assert (
        fit(examples.frame(spark), replace(settings, seed=1), 2).n_drawn
        != first_fit.n_drawn
    )


def test_minibatch_step_scores_only_sampled_rows(monkeypatch):
    scored_row_counts = []
    original_scores = DenseBlock.scores
    monkeypatch.setattr(
        DenseBlock,
        "scores",
        lambda self, w: scored_row_counts.append(self.n_rows)
        or original_scores(self, w),
    )
    keys = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    block = LabeledBlock(0, 1.0, DenseBlock(2, np.ones((5000, 2))), keys)
    probes = Probes(np.zeros((2, 5)), draws=np.array([3, 77], np.uint64), fraction=0.1)
    assert (
        sum_blocks([block], [(TrainingTarget(), probes)])[:, 0].tolist()
        == scored_row_counts
    )
    assert scored_row_counts == pytest.approx([500, 500], rel=0.15)


def test_empty_minibatch_leaves_model_unchanged(spark):
    settings = replace(GD_SETTINGS, batch_fraction=1e-12)
    result = fit(
        spark.createDataFrame(SINGLE_VECTORS, ROW_SCHEMA), settings, start=MODEL
    )
    assert (result.model, result.n_drawn, result.n_iterations) == (MODEL, 0, 30)
    assert result.objective == pytest.approx(2.375)


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    examples = Examples.random(200, 2)
    df = examples.frame(spark)
    checkpoint_dir = str(tmp_path)
    assert fit_resumably(df, GD_SETTINGS, checkpoint_dir, stop_after=7)[1] == 0
    # Simulate an interrupted checkpoint write: the directory exists but has no commit marker.
    (tmp_path / "v0000000002").mkdir()
    (tmp_path / "v0000000002" / "part-0.parquet").write_bytes(b"PAR1")
    for expected_resume_step in (7, 30):
        result, resume_step = fit_resumably(df, GD_SETTINGS, checkpoint_dir)
        assert resume_step == expected_resume_step
        assert result.model.params == pytest.approx(
            examples.descend(30, 0.2, True), abs=1e-12
        )
    with pytest.raises(StateError, match="reg_param"):
        fit_resumably(df, replace(GD_SETTINGS, reg_param=0.2), checkpoint_dir)
    with pytest.raises(StateError, match="n_rows"):
        fit_resumably(df.where("id > 0"), GD_SETTINGS, checkpoint_dir)


@pytest.mark.parametrize("groups_per_wave", [2, 512])
def test_fit_per_group_handles_small_and_large_groups(
    spark, monkeypatch, groups_per_wave
):
    monkeypatch.setattr(per_group, "MAX_PRODUCTS_PER_TASK", 4 * 20)
    monkeypatch.setattr(per_group, "GROUPS_PER_WAVE", groups_per_wave)
    examples = Examples.random(200, 2)
    feeds = np.repeat(["one", "few", "many", "more", None], [1, 20, 21, 58, 100])
    feed_col = get(lit(feeds.tolist()), col("id").cast("int"))
    df = examples.frame(spark).withColumn("feed", feed_col)
    models = per_group.fit_per_group(df, "feed", 2, GD_SETTINGS).collect()
    assert len(models) == 5
    for model in models:
        group_examples = examples.where(feeds == model.feed)
        assert model.n_rows == len(group_examples.y)
        assert [*model.weights, model.intercept] == pytest.approx(
            group_examples.descend(30, 0.2, True)
        )
