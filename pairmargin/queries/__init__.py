"""Predefined jobs that read the tables of ``sources.tables`` by name from an input directory.

Each job is a function of ``(spark, folder)`` that returns a DataFrame. Jobs that write files use a
new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, a ``*_SQL``
constant next to the function holds the equivalent DuckDB query, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pairmargin.queries import (
    evaluation,
    experiments,
    models,
    preparation,
    scoring,
    streams,
    training,
)


def get_jobs_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's job modules, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            training,
            experiments,
            scoring,
            models,
            evaluation,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
