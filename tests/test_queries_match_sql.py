"""Check that each built-in job with a reference SQL query returns the same result as that query."""

import pytest

from pairmargin import queries
from tests.compare import assert_matches_sql, statement_of

JOBS = list(filter(statement_of, queries.get_jobs_by_name()))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(run_job, tables, name):
    assert_matches_sql(*run_job(name, tables), tables, statement_of(name))
