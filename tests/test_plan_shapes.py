"""Check physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from pairmargin import queries

# HotSpot does not JIT-compile methods above this size, so they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, sample_tables, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def get_plan(job_name: str, mode: str = "formatted", where: str = "true") -> str:
        queries.get_jobs_by_name()[job_name](session, sample_tables).where(
            where
        ).explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    ["score_quadratic", "score_bilinear", "hinge_loss", "pair_split", "random_split"],
)
def test_row_wise_jobs_avoid_python_udfs_and_shuffles(explain, name):
    assert not re.search("Exchange|Python|Arrow", explain(name))


def test_scans_prune_columns_and_push_down_filters(explain):
    assert "struct<vector_id:bigint,features:array<double>>" in explain(
        "score_quadratic"
    )
    plan = explain("weighted_class_metrics")
    assert "struct<scorer:string,score:double,label:double>" in plan
    assert re.search(r"PushedFilters: .*LessThan\(score,Infinity\)", plan)


@pytest.mark.parametrize(
    "name", ["score_quadratic", "score_bilinear", "score_by_deployment"]
)
def test_score_filter_keeps_codegen_below_jit_limit(explain, name):
    code = explain(
        name, "codegen", where="score > -9 AND score < 9 AND score != 1 AND score != 2"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_top_k_limit_is_applied_before_shuffle(explain):
    assert re.search(
        r"WindowGroupLimit .*Partial", explain("worst_violators", "simple")
    )


@pytest.mark.parametrize("name", ["roc_curve", "best_f1_threshold", "rolling_auroc"])
def test_score_windows_are_partitioned_by_bucket(explain, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", explain(name)
    )
    score_windows = [window for window in windows if "threshold" in window]
    assert score_windows and all(
        window.startswith("bucket") for window in score_windows
    )
