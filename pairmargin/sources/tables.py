"""Input table definitions and schema validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, NumericType, StructType

from pairmargin.errors import InputError
from pairmargin.frames import with_column_evaluated_once
from pairmargin.functions.vectors import assemble

_SPARSE_VECTOR_TYPE = "struct<dim:int,indices:array<int>,vals:array<double>>"


def require_columns(df: DataFrame, schema: str) -> None:
    """Raise ``InputError`` unless ``df`` has every column in ``schema`` with the declared type."""
    actual_types = dict(df.dtypes)
    for field in StructType.fromDDL(schema):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise InputError(f"column {field.name} is missing")
        if actual_types[field.name] != expected_type:
            raise InputError(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )


@dataclass(frozen=True)
class Table:
    """A Parquet input table with a declared schema. The first column is the row key.

    Attributes:
        holds_pairs: whether vectors of twice the model dimension are packed pairs, not invalid.
        feature_columns: numeric columns to assemble into a vector if there is no features array.
    """

    name: str
    schema: str
    holds_pairs: bool = False
    feature_columns: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.schema.split()[0]

    def path_in(self, folder: str) -> str:
        return f"{folder.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns, assembling any ``feature_columns`` into ``features``.

        The stored schema is validated first, since Spark would read a missing column as all nulls.
        """
        require_columns(spark.read.parquet(path), self.schema)
        df = spark.read.schema(self.schema).parquet(path)
        if self.feature_columns:
            return with_column_evaluated_once(
                df, "features", assemble(self.feature_columns)
            )
        return df

    def load(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from ``<folder>/<name>.parquet``."""
        return self.read(spark, self.path_in(folder))


@dataclass(frozen=True)
class PlainTable:
    """Any Parquet table with ``features`` as numeric arrays, sparse structs or Spark ML vectors.

    Attributes:
        key: the row key column, of any type, or ``None`` if there is no key.
        labelled: whether a numeric ``label`` is also required. All other columns are ignored.
    """

    key: str | None = None
    holds_pairs: bool = False
    labelled: bool = True

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        df = spark.read.parquet(path)
        required_columns = [
            name for name in (self.key, self.labelled and "label", "features") if name
        ]
        if missing_columns := [
            name for name in required_columns if name not in df.columns
        ]:
            raise InputError(f"column {missing_columns[0]} is missing")
        features_type = df.schema["features"].dataType
        is_numeric_array = isinstance(features_type, ArrayType) and isinstance(
            features_type.elementType, NumericType
        )
        if not is_numeric_array and features_type.simpleString() not in (
            "vector",
            _SPARSE_VECTOR_TYPE,
        ):
            raise InputError(
                f"column features is {features_type.simpleString()}, not a vector"
            )
        if self.labelled and not isinstance(df.schema["label"].dataType, NumericType):
            raise InputError("column label is not a number")
        return df.select(*required_columns)


LABELED_VECTORS = Table(
    "labeled_vectors",
    "vector_id bigint, source_id bigint, observed_at timestamp, arrived_at timestamp, "
    "label double, features array<double>",
)
LABELED_PAIRS = Table(
    "labeled_pairs",
    "pair_id bigint, source_id bigint, label double, features array<double>",
    holds_pairs=True,
)
READINGS = Table(
    "readings",
    "reading_id bigint, label int, x0 double, x1 float, x2 int, x3 bigint, x4 decimal(9,2), "
    "x5 double",
    feature_columns=("x0", "x1", "x2", "x3", "x4", "x5"),
)
SPARSE_VECTORS = Table(
    "sparse_vectors", f"sparse_id bigint, label double, features {_SPARSE_VECTOR_TYPE}"
)
VECTOR_LINES = Table(
    "vector_lines", "line_id bigint, file_name string, raw_line string"
)
VECTOR_CHANGES = Table(
    "vector_changes",
    "change_id bigint, vector_id bigint, changed_at timestamp, is_delete boolean, "
    "features array<double>",
)
ENTITY_VECTORS = Table(
    "entity_vectors",
    "entity_id bigint, block_id bigint, category int, features array<float>",
)
PAIR_JUDGMENTS = Table(
    "pair_judgments",
    "judgment_id bigint, left_id bigint, right_id bigint, label double, judged_at timestamp",
)
SCORE_LOG = Table(
    "score_log",
    "request_id bigint, scorer string, source_id bigint, scored_at timestamp, score double, "
    "label double",
)
LATE_LABELS = Table(
    "late_labels",
    "feedback_id bigint, request_id bigint, label double, labeled_at timestamp",
)
STORED_MODELS = Table(
    "stored_models", "model_name string, d int, weights array<double>, intercept double"
)
DEPLOYMENTS = Table(
    "deployments",
    "deployment_id bigint, source_id bigint, model_name string, threshold double, "
    "valid_from timestamp",
)
