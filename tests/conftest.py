import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pairmargin import queries
from pairmargin.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("pairmargin tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return a directory of small tables with realistic data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return a directory of tables with malformed values, ties, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run_job(spark, request):
    """Yield a function that runs a built-in job on a directory and returns its columns and rows.

    Jobs are mostly idle on tables this small, so the module's other ``JOBS`` run concurrently.
    """
    pool, futures = ThreadPoolExecutor(5), {}

    def collect(name: str, data_dir: str) -> tuple[list, list]:
        result_df = queries.get_jobs_by_name()[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    def run(name: str, data_dir: str) -> tuple[list, list]:
        for job in (name, *request.module.JOBS):
            if (job, data_dir) not in futures:
                futures[job, data_dir] = pool.submit(collect, job, data_dir)
        return futures[name, data_dir].result()

    yield run
    pool.shutdown(cancel_futures=True)
