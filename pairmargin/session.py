"""Helpers to create and inspect a SparkSession. The library also works with any other session."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Training runs many short stages in Python workers; Unix domain sockets reduce their latency.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "pairmargin", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and partition counts to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def min_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily request at least ``partitions`` partitions for shuffles and file scans.

    Aggregations take their partition count only from the session config: calling ``repartition``
    first would send all rows of a hot key to a single task before partial aggregation. Scans need
    the minimum too, or they would pack a materialized result's files back into a few large tasks.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    min_scan_partitions = int(spark.conf.get("spark.sql.files.minPartitionNum", "1"))
    n_cores = spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.shuffle.partitions": str(max(partitions, shuffle_partitions)),
        "spark.sql.files.minPartitionNum": str(
            max(partitions, min_scan_partitions, n_cores)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with ExitStack() as stack:
        # AQE coalesces small partitions, but keeps one per core.
        if partitions > min(shuffle_partitions, n_cores):
            for key, value in overrides.items():
                if (previous_value := spark.conf.get(key, None)) is None:
                    stack.callback(spark.conf.unset, key)
                else:
                    stack.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, value)
        yield
