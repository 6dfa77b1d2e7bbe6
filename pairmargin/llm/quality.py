"""Score document quality with a small MLP over pooled random-indexing word vectors.

The features are the mean vectors of a document's words and word shapes, the cosine similarity of
adjacent vectors, and the norm of a weighted sum over cue words (words that indicate low quality).
Without the cue features, a few highly predictive words would be diluted in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from pairmargin.errors import SettingsError
from pairmargin.frames import union_all
from pairmargin.llm.batches import to_list_array, text_udf
from pairmargin.llm.columns import NON_WHITESPACE_PATTERN, text_or_empty
from pairmargin.llm.network import MLP, fit_mlp
from pairmargin.llm.word_vectors import Tokens, WordVectors, tokenize
from pairmargin.llm.workspace import workspace

MAX_CUES = 8192
# Log-likelihood ratio threshold for cue words. About one word in a million passes it by chance.
_MIN_CUE_EVIDENCE = 11.0


@dataclass(frozen=True)
class TextFeaturizer:
    """Converts tokenized texts to feature rows. ``cues`` maps cue word hashes to weights."""

    vectors: WordVectors
    cues: dict[int, float]

    def features(self, tokens: Tokens) -> np.ndarray:
        n_texts = len(tokens.counts)
        n_words = np.maximum(tokens.counts, 1)
        columns = []
        for vector_ids in (tokens.word_row, tokens.shape_row):
            sums, cosines = self.vectors.pooled(vector_ids, tokens.text, n_texts)
            # The pseudocount shrinks the noisy means of very short texts towards zero.
            columns += [sums / (n_words[:, None] + 4), cosines / (n_words + 4)]
        cue_indices = pc.index_in(
            pa.array(tokens.word_hash), pa.array(list(self.cues), pa.int64())
        )
        is_cue = cue_indices.is_valid().to_numpy(zero_copy_only=False)
        weights = np.array(list(self.cues.values()))[cue_indices.drop_null().to_numpy()]
        vector_ids = tokens.word_row[is_cue]
        text_ids = tokens.text[is_cue]
        cue_sums, _ = self.vectors.pooled(vector_ids, text_ids, n_texts, weights)
        cue_norms = np.linalg.norm(cue_sums, axis=1)
        return np.column_stack(
            [*columns, np.log1p(cue_norms), np.log1p(100 * cue_norms / n_words)]
        )


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability of label 1, falling back to ``prior`` if ``network`` is None."""

    pooling: TextFeaturizer
    network: MLP | None
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability for each full text, or 0 if it is null or has no words.

        The score depends on no other row or column, so identical texts get identical scores.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            tokens, scores = tokenize(texts), self.prior
            if self.network:
                scores = self.network.probabilities(self.pooling.features(tokens))
            return pa.array(np.where(tokens.counts > 0, scores, 0.0))

        return text_udf(predict_proba, "double")(text_or_empty(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_examples: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a quality model on a random sample of up to ``max_examples`` documents labeled 0 or 1.

    Other labels, null keys and texts without words are ignored. Duplicate keys resolve to the
    minimum label and the minimum text. If either class is missing, the model predicts the prior
    ``(positives + 1) / (examples + 1)``, so it rejects nothing if it saw no negative examples.
    """
    if max_examples < 1:
        raise SettingsError("max_examples must be positive")
    sampled_labels = (
        labels.where(col(key).isNotNull() & col(label).cast("double").isin(0, 1))
        .groupBy(col(key).alias("id"))
        .agg(F.min(label).cast("int").alias("label"))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    texts = docs.select(col(key).alias("id"), text_or_empty(text).alias("text"))
    with workspace(docs.sparkSession) as checkpoint:
        examples = checkpoint(
            texts.join(broadcast(sampled_labels), "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
            .where(col("text").rlike(NON_WHITESPACE_PATTERN))
            .withColumn("half", pmod(F.hash("text"), lit(2)))
        )
        n_positive, n_negative = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        prior = (n_positive + 1) / (n_positive + n_negative + 1)
        if not n_positive or not n_negative:
            return QualityModel(TextFeaturizer(vectors, {}), None, prior)
        cues, cues_by_fold = _select_cue_words(
            examples, n_negative / (n_positive + n_negative)
        )
        # Featurize each fold with the other's cue weights, so features behave as on unseen text.
        featurized = union_all(
            _features(
                examples.where(col("half") != fold),
                TextFeaturizer(vectors, cues_by_fold[fold]),
            )
            for fold in (0, 1)
        )
        table = featurized.toArrow().sort_by("id")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    network = fit_mlp(features, table["label"].to_numpy())
    return QualityModel(TextFeaturizer(vectors, cues), network, prior)


def _features(examples: DataFrame, featurizer: TextFeaturizer) -> DataFrame:
    def featurize(texts: pa.Array) -> pa.Array:
        features = featurizer.features(tokenize(texts))
        return to_list_array(features.ravel(), np.full(len(texts), features.shape[1]))

    return examples.select(
        "id", "label", text_udf(featurize, "array<double>")("text").alias("features")
    )


def _select_cue_words(
    examples: DataFrame, negative_rate: float
) -> tuple[dict, list[dict]]:
    """Return the weights of words that predict label 0, fitted on all examples and per fold."""

    def hash_words(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        return to_list_array(tokens.word_hash, tokens.counts)

    def cue_weight(condition: Column) -> Column:
        n_neg, n_pos = (
            count_if(condition & (col("label") == value)) for value in (0, 1)
        )
        smoothed_rate = (n_neg + negative_rate) / (n_neg + n_pos + 1)
        llr = n_neg * log(smoothed_rate / negative_rate) + n_pos * log(
            (1 - smoothed_rate) / (1 - negative_rate)
        )
        lift = (smoothed_rate - negative_rate) / (1 - negative_rate)
        return when((llr > _MIN_CUE_EVIDENCE) & (lift > 0.5), lift).otherwise(0.0)

    tokenized = examples.withColumn(
        "words", text_udf(hash_words, "array<long>")("text")
    )
    top_cues = (
        tokenized.select(
            "label", "half", explode(array_distinct("words")).alias("word")
        )
        .groupBy("word")
        .agg(
            cue_weight(lit(True)).alias("weight"),
            array(*(cue_weight(col("half") == fold) for fold in (0, 1))).alias(
                "by_half"
            ),
        )
        .where("weight > 0")
        .orderBy(desc("weight"), "word")
        .take(MAX_CUES)
    )
    cues_by_fold = [
        {row.word: row.by_half[fold] for row in top_cues} for fold in (0, 1)
    ]
    return {row.word: row.weight for row in top_cues}, cues_by_fold
