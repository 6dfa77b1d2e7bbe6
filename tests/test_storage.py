from types import SimpleNamespace

import pytest

from pairmargin import Classifier, InputError, Model, ModelError, Scaler, queries
from pairmargin.sources import folders, models
from pairmargin.sources.tables import LABELED_PAIRS, STORED_MODELS
from pairmargin.sources.versions import KeyedTable
from tests.compare import assert_matches_sql, statement_of


def test_save_overwrites_previous_model_and_preserves_other_files(spark, tmp_path):
    path = tmp_path / "model [1]"
    scaler = Scaler((0.1, 0.2), (0.0, 3.0), with_std=True)
    original = Classifier(Model([0.1, -0.0, 5e-324, 1e308], 1 / 3), scaler, -0.25)
    models.save_classifier(spark, original, str(path))
    loaded = models.load_classifier(spark, str(path))
    assert (
        loaded == original
        and loaded.model.weights.tobytes() == original.model.weights.tobytes()
    )

    (path / "notes.txt").write_text("kept")
    models.save_model(spark, Model.zeros(3), str(path))
    assert models.load_classifier(spark, str(path)) == Classifier(Model.zeros(3))
    assert (
        len(list(path.rglob("*.parquet"))) == 1
        and (path / "notes.txt").read_text() == "kept"
    )


def test_interrupted_save_leaves_loadable_model(spark, tmp_path, monkeypatch):
    path = tmp_path / "model"
    models.save_model(spark, Model.zeros(1), str(path))
    with monkeypatch.context() as patch:
        patch.setattr(folders, "remove_own", lambda *_: None)
        models.save_model(spark, Model.zeros(2), str(path))
    # Simulate a crash after Spark deletes the old record but before it commits the new one.
    (path / "format=1").rename(tmp_path / "not yet moved in")
    assert models.load_revision(spark, str(path)) == (2, Classifier(Model.zeros(2)))
    models.save_model(spark, Model.zeros(3), str(path))
    assert models.load_revision(spark, str(path)).version == 3


def test_load_raises_on_missing_or_corrupt_model(spark, tmp_path):
    with pytest.raises(ModelError, match="missing"):
        models.load_classifier(spark, str(tmp_path))
    wrong_width_df = spark.createDataFrame(
        [("m", 3, [1.0] * 4, 0.0)], STORED_MODELS.schema
    )
    models.save_models(wrong_width_df, str(tmp_path))
    with pytest.raises(ModelError, match="damaged"):
        models.load_classifier(spark, str(tmp_path))


@pytest.mark.parametrize(
    "name, problem",
    [
        ("QUAD_LIVE", "missing"),
        ("short", "damaged"),
        ("holed", "damaged"),
        ("diverged", "damaged"),
        ("wide_live", "width 64"),
    ],
)
def test_get_model_by_name_rejects_missing_corrupt_or_wrong_width_model(
    spark, awkward_tables, name, problem
):
    with pytest.raises(ModelError, match=problem):
        models.get_model_by_name(STORED_MODELS.load(spark, awkward_tables), name, 5)


def test_each_exported_model_loads_from_its_own_directory(
    spark, awkward_tables, tmp_path
):
    models_df = STORED_MODELS.load(spark, awkward_tables).where("d <= 5")
    stale_df = models_df.selectExpr(
        "model_name", "1 d", "array(9D) weights", "9D intercept"
    )
    models.export_models(stale_df, str(tmp_path))
    exported = models.export_models(models_df, str(tmp_path)).collect()
    assert len(exported) == models_df.count()
    for row in exported:
        if row.status == "saved":
            expected = models.get_model_by_name(models_df, row.model_name)
            assert models.load_classifier(spark, row.folder).model == expected
        else:
            assert (row.d, row.weights, row.intercept, row.folder) == (None,) * 4


def test_large_model_table_is_evaluated_in_pages(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(models, "_WEIGHTS_PER_PAGE", 2 * 25)
    job_name = "regularized_objective"
    result_df = queries.get_jobs_by_name()[job_name](spark, awkward_tables)
    assert_matches_sql(
        result_df.columns, result_df.collect(), awkward_tables, statement_of(job_name)
    )


def test_keyed_table_keeps_latest_rows_across_replays_and_compaction(spark, tmp_path):
    schema = "key string, at int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["at"], compact_after=2)
    assert table.read().isEmpty()
    table.create(
        spark.createDataFrame([("a", None, "first"), ("b", None, "first")], schema)
    )
    newer_df = spark.createDataFrame(
        [("a", 2, "new"), (None, 2, "new"), (None, 1, "old")], schema
    )
    older_df = spark.createDataFrame([("a", 1, "old"), (None, 0, "old")], schema)
    for batch_df in (newer_df, older_df, older_df, newer_df, older_df):
        table.merge(batch_df)
        rows = table.read().collect()
        assert len(rows) == 3
        assert set(rows) == {("a", 2, "new"), ("b", None, "first"), (None, 2, "new")}
    assert [
        len(list((tmp_path / subdir).iterdir())) for subdir in ("base", "merges")
    ] == [2, 3]


def test_keyed_table_read_scans_base_once(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), "id bigint, at int", ["id"], ["at"])
    table.create(spark.range(4).selectExpr("id", "0 AS at"))
    table.merge(spark.range(2, 6).selectExpr("id", "1 AS at"))
    table.read().explain("formatted")
    assert capsys.readouterr().out.count("/base/") == 1


def test_failed_merge_preserves_last_committed_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, at int", ["id"], ["at"])
    table.create(spark.range(4).selectExpr("id", "0 AS at"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(4).selectExpr(
                "id", "if(id = 3, raise_error('stopped'), 1) AS at"
            )
        )
    assert [row.at for row in table.read().collect()] == [0] * 4
    table.merge(spark.range(4).selectExpr("id", "2 AS at"))
    assert [row.at for row in table.read().collect()] == [2] * 4


@pytest.mark.parametrize(
    "label, problem", [("1D AS lable", "missing"), ("1 AS label", "is int")]
)
def test_read_validates_schema(spark, tmp_path, label, problem):
    df = spark.range(1).selectExpr(
        "id pair_id", "id source_id", label, "array(1D) features"
    )
    df.write.parquet(str(tmp_path / "pairs"))
    with pytest.raises(InputError, match=problem):
        LABELED_PAIRS.read(spark, str(tmp_path / "pairs"))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///work/"
    assert folders.new_temp_path(cluster_session, "scores").startswith(
        "hdfs:///work/pairmargin/scores-"
    )
