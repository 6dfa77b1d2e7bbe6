"""Check that on empty tables, jobs requiring training data raise and all other jobs succeed."""

import pytest

from pairmargin import InputError, queries
from tests import awkward
from tests.compare import assert_matches_sql, statement_of

JOBS = list(queries.get_jobs_by_name())
JOBS_REQUIRING_TRAINING_DATA = [
    name
    for name in JOBS
    if name.startswith(("fit", "train", "tune", "retrain", "compare_source_models"))
    and name not in ("fit_one_vs_rest", "fit_per_source")
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for table_name in awkward.COLUMNS:
        rows = awkward.rows_of(table_name) if table_name == "stored_models" else []
        awkward.write_file(table_name, rows, tables_dir / f"{table_name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("name", JOBS_REQUIRING_TRAINING_DATA)
def test_training_jobs_raise_on_empty_input(run_job, empty_tables, name):
    with pytest.raises(InputError, match="no usable training rows"):
        run_job(name, empty_tables)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_TRAINING_DATA]
)
def test_other_jobs_succeed_on_empty_input(run_job, empty_tables, name):
    columns, rows = run_job(name, empty_tables)
    if reference_sql := statement_of(name):
        assert_matches_sql(columns, rows, empty_tables, reference_sql)
    else:
        assert rows == []
