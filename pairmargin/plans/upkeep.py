"""Incrementally update stored scores and outcomes from vector changes and late-arriving labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from pairmargin.errors import StateError
from pairmargin.functions.checks import is_finite
from pairmargin.model import Classifier
from pairmargin.operators.curves import class_counts, roc_aucs_from_counts
from pairmargin.operators.scoring import classify
from pairmargin.sources.models import has_model, load_classifier, save_classifier
from pairmargin.sources.versions import KeyedTable


def split_into_batches(
    rows: DataFrame, id_column: str, n_batches: int
) -> list[DataFrame]:
    """Split a backlog into batches by ID range, so an interruption loses at most one batch of work."""
    id_col = col(id_column)
    min_id, max_id = rows.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return []
    stride = (max_id - min_id) // n_batches + 1
    start_ids = range(min_id, max_id + 1, stride)
    return [
        rows.where(id_col.between(start, min(start + stride - 1, max_id)))
        for start in start_ids
    ]


class ScoreTable:
    """The current score of each vector, stored with the classifier that produced it.

    Deleted vectors are kept as tombstones, so an out-of-order change cannot restore them.
    """

    _SCHEMA = "vector_id bigint, changed_at timestamp, change_id bigint, is_delete boolean, score double"

    def __init__(self, spark: SparkSession, path: str, classifier: Classifier) -> None:
        """Open the table at ``path``. Raises ``StateError`` if another classifier scored it."""
        self._classifier = classifier
        self._table = KeyedTable(
            spark,
            path,
            self._SCHEMA,
            keys=["vector_id"],
            order=["changed_at", "change_id"],
        )
        if not has_model(spark, f"{path}/model"):
            save_classifier(spark, classifier, f"{path}/model")
        elif load_classifier(spark, f"{path}/model") != classifier:
            raise StateError(f"the scores in {path} come from another model")

    def start(self, vectors_df: DataFrame) -> None:
        """Score all vectors, unless already initialized. Rows sharing an ID must be identical."""
        cdc_defaults = {
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("bigint"),
            "is_delete": lit(False),
        }
        self._table.create(
            self._scored(vectors_df.withColumns(cdc_defaults)).distinct()
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Score and upsert only the changed vectors, keeping the latest change for each."""
        self._table.merge(self._scored(changes_df))

    def read(self) -> DataFrame:
        """Return each non-deleted vector's latest ``change_id`` and ``score`` (null if invalid)."""
        return (
            self._table.read()
            .where("NOT is_delete")
            .select("vector_id", "change_id", "score")
        )

    def _scored(self, rows: DataFrame) -> DataFrame:
        scored_df = classify(rows, self._classifier, pairs=False)
        return scored_df.select(
            "vector_id", "changed_at", "change_id", "is_delete", "score"
        )


class OutcomeTable:
    """Logged requests with a finite score, and the latest outcome reported for each.

    Feedback is stored separately from requests and joined at read time. Merging it never modifies
    the request log, and feedback that arrives before its request is still applied.
    """

    _REQUEST = "request_id bigint, scorer string, score double, label double"
    _REPORT = (
        "request_id bigint, label double, labeled_at timestamp, feedback_id bigint"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        keys = ["request_id"]
        self._requests = KeyedTable(
            spark, f"{path}/requests", self._REQUEST, keys, order=[]
        )
        self._reports = KeyedTable(
            spark, path, self._REPORT, keys, ["labeled_at", "feedback_id"]
        )

    def add_requests(self, log_df: DataFrame) -> None:
        """Add logged requests with their original labels. Rows sharing an ID must be identical."""
        scored_df = log_df.where(is_finite(col("score")))
        requests_df = scored_df.select("request_id", "scorer", "score", "label")
        if self._requests.has_base():
            self._requests.merge(requests_df)
        else:
            self._requests.create(requests_df.distinct())

    def merge(self, feedback_df: DataFrame) -> None:
        """Upsert feedback. The latest finite label for each request overrides its outcome."""
        valid_df = feedback_df.where(is_finite(col("label")))
        self._reports.merge(
            valid_df.select("request_id", "label", "labeled_at", "feedback_id")
        )

    def read(self) -> DataFrame:
        """Return one row per request. ``labeled_at`` and ``feedback_id`` are null without feedback."""
        feedback_df = self._reports.read().withColumnRenamed("label", "reported")
        joined_df = self._requests.read().join(feedback_df, "request_id", "left")
        return joined_df.withColumn("label", coalesce("reported", "label")).drop(
            "reported"
        )

    def metrics(self) -> DataFrame:
        """Return the request count, late-label count and ROC AUC for each scorer."""
        label = col("label")
        requests_df = self.read().withColumn("label", when(is_finite(label), label))
        extra_counts = {
            "n_requests": lit(True),
            "n_late": col("feedback_id").isNotNull(),
        }
        counts_df = class_counts(requests_df, ["scorer"], **extra_counts)
        aucs_df = roc_aucs_from_counts(
            counts_df, ["scorer"], also_sum=list(extra_counts)
        )
        return aucs_df.select("scorer", *extra_counts, "n_pos", "n_neg", "auroc")
