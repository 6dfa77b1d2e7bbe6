"""Hadoop file system helpers and temporary storage accessible to all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairmargin.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A function that materializes a DataFrame in the checkpoint directory and reads it back.
Keep = Callable[..., DataFrame]

_SHORT_LIVED: ContextVar[Keep | None] = ContextVar("short_lived", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def remove_own(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on one the caller wrote during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local mode, created once and deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="pairmargin-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/pairmargin/{purpose}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's Parquet output. The explicit schema allows the table to be empty."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any existing table, and read it back."""
    writer = frame.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
    stored_df = read_table(frame.sparkSession, path, frame.schema)
    return stored_df.select(*frame.columns) if partition_by else stored_df


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``frame`` once into a table that survives executor loss until the application exits.

    Inside ``short_lived_tables``, the table is deleted when that context exits instead.
    """
    if scoped_materialize := _SHORT_LIVED.get():
        return scoped_materialize(frame, partition_by)
    spark = frame.sparkSession
    path = new_temp_path(spark, "scratch")
    stored_df = write_table(frame, path, partition_by)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return stored_df


@contextmanager
def temporary_table(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``frame`` for one ``with`` block, so long-running jobs do not leak storage."""
    path = new_temp_path(frame.sparkSession, "scratch")
    try:
        yield write_table(frame, path, partition_by)
    finally:
        remove_own(frame.sparkSession, path)


@contextmanager
def scratch_tables() -> Iterator[Keep]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda *args: stack.enter_context(temporary_table(*args))


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables ``materialize`` writes in this block or decorated function on exit.

    Intended for jobs that collect or write all their results before returning.
    """
    with scratch_tables() as scoped_materialize:
        token = _SHORT_LIVED.set(scoped_materialize)
        try:
            yield
        finally:
            _SHORT_LIVED.reset(token)
