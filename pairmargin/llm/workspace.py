"""Scratch storage for multi-pass operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from pairmargin.sources.folders import Keep, scratch_tables

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Keep]:
    """Provide scratch tables in the shared folder and clean up shuffle files after each pass.

    Spark would otherwise retain shuffle files until garbage collection, requiring disk space for
    all passes at once. Later passes read only the materialized tables, which survive executor loss.
    A cleanup setting already configured on the session takes precedence.
    """
    with scratch_tables() as materialize, ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_SETTING)
        yield materialize
