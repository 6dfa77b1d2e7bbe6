import pytest

from pairmargin.llm.batches import use_small_batches
from pairmargin.llm.workspace import workspace
from pairmargin.sources import folders

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_sets_small_arrow_batch_limit_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_BYTES_CONF_KEY, "20m")
    for session in (default_session, tuned_session):
        use_small_batches(session)
    assert (
        default_session.conf.get(BATCH_BYTES_CONF_KEY),
        tuned_session.conf.get(BATCH_BYTES_CONF_KEY),
    ) == ("3m", "20m")


def test_workspace_deletes_tables_and_restores_conf_on_failure(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with pytest.raises(ZeroDivisionError), workspace(session) as materialize:
        files = materialize(session.range(3)).inputFiles()
        raise ZeroDivisionError
    assert files and not any(folders.exists(session, file) for file in files)
    assert session.conf.getAll == original_conf
