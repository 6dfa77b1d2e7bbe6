"""Versioned and upsertable tables stored as plain Parquet directories.

Data is never modified in place, so an interrupted job leaves the last committed version
readable. Each path supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from pairmargin.frames import create_local_df
from pairmargin.sources import folders


class VersionedTable:
    """Numbered table versions under one path, each committed by Spark's ``_SUCCESS`` marker."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written_here: set[int] = set()

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def _begun(self) -> list[int]:
        names = folders.list_child_names(self.spark, self.path)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def has(self, version: int) -> bool:
        return folders.exists(self.spark, f"{self._folder(version)}/_SUCCESS")

    def latest(self) -> int | None:
        return next(filter(self.has, reversed(self._begun())), None)

    def after(self, version: int | None) -> list[int]:
        """Return the committed versions after ``version`` (all if ``None``) in ascending order."""
        return [
            v for v in self._begun() if (version is None or v > version) and self.has(v)
        ]

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version``, defaulting to the next unused version (starting at 1)."""
        if version is None:
            version = max(self._begun(), default=0) + 1
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(version), mode="overwrite")
        self._written_here.add(version)
        return version

    def discard_own_before(self, version: int) -> None:
        """Delete older versions written by this instance. Versions from other runs are kept."""
        for expired_version in [v for v in self._written_here if v < version]:
            folders.remove_own(self.spark, self._folder(expired_version))
            self._written_here.remove(expired_version)

    def read(self, *versions: int | None) -> DataFrame:
        """Read the union of the given versions. A ``None`` version contributes no rows."""
        paths = [
            folders.escape_glob(self._folder(v)) for v in versions if v is not None
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_all(self) -> DataFrame:
        return self.read(*self.after(None))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls rank lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)


class KeyedTable:
    """A merge-on-read table that keeps the row with the greatest ``order`` values for each key.

    An upsert writes only a delta, so its cost depends on the batch size, not the table size.
    The result is independent of merge order, so batches can be replayed or reordered.
    After ``compact_after`` merges, the deltas are compacted into a new base to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        compact_after: int = 32,
    ) -> None:
        self.keys = keys
        self.order = order
        self.compact_after = compact_after
        # A base snapshot takes the version number of the last delta it includes.
        self._bases = VersionedTable(spark, f"{path}/base", schema)
        self._merges = VersionedTable(spark, f"{path}/merges", schema)

    def has_base(self) -> bool:
        return self._bases.latest() is not None

    def create(self, df: DataFrame) -> None:
        """Write the initial base snapshot if none exists. ``df`` must have one row per key."""
        if not self.has_base():
            self._bases.write(df, 0)

    def merge(self, df: DataFrame) -> None:
        version = self._merges.write(get_latest_per_key(df, self.keys, self.order))
        base_version = self._bases.latest() or 0
        if version - base_version >= self.compact_after:
            self._bases.write(self.read(), version)
            # Retain the previous base and its deltas for one more cycle, for in-flight readers.
            self._bases.discard_own_before(base_version)
            self._merges.discard_own_before(base_version + 1)

    def read(self) -> DataFrame:
        base_version = self._bases.latest()
        base_df = self._bases.read(base_version)
        delta_versions = self._merges.after(base_version)
        if not delta_versions:
            return base_df
        updates_df = get_latest_per_key(
            self._merges.read(*delta_versions), self.keys, self.order
        )
        if base_version is None:
            return updates_df
        old_df = base_df.select(*self.keys, struct("*").alias("old")).alias("base")
        new_df = updates_df.select(*self.keys, struct("*").alias("new")).alias("merges")
        join_condition = [
            col(f"base.{key}").eqNullSafe(col(f"merges.{key}")) for key in self.keys
        ]
        sort_cols = [
            *self.order,
            *(name for name in base_df.columns if name not in self.order),
        ]
        candidates = (
            when(
                side.isNotNull(),
                struct(*(side[name].alias(name) for name in sort_cols)),
            )
            for side in (col("old"), col("new"))
        )
        latest_df = old_df.join(new_df, join_condition, "full").select(
            greatest(*candidates).alias("latest")
        )
        return latest_df.select(*(f"latest.{name}" for name in base_df.columns))
