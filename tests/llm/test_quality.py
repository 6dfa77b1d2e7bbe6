import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pairmargin.llm.network import fit_temperature, fit_mlp, sigmoid
from pairmargin.llm.quality import fit_quality_model
from pairmargin.llm.word_vectors import fit_word_vectors, tokenize
from tests.llm.samples import generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"
VOCABULARY = generate_text("vocabulary", 400).split()


def example(number: int) -> tuple[int, str, int]:
    """Return a synthetic (doc_id, text, quality) row.

    Three in every eight are low quality, one of them because of just two inserted words.
    """
    words = random.Random(number).choices(VOCABULARY, k=60 + number % 200)
    corrupted = {
        0: [f"{word.upper()}!!" for word in words],
        1: [word for word in words[:9] for _ in range(12)],
        2: ["blarg", *words, "blarg"],
    }
    return (
        number,
        " ".join(corrupted.get(number % 8, words)),
        int(number % 8 not in corrupted),
    )


@pytest.fixture(scope="module")
def docs(spark):
    return table(
        spark, map(example, range(600)), "doc_id long, text string, quality int"
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    edge_case_docs = table(spark, [(700, None), (None, "no id"), example(3)[:2]])
    edge_case_labels = table(
        spark, [(700, 1), (None, 0), (3, None), (4, 9), (5, 1), (999, 0)], LABELS_SCHEMA
    )
    texts_df = docs.unionByName(edge_case_docs, allowMissingColumns=True).withColumn(
        "label", lit("x")
    )
    labels_df = docs.where("doc_id < 400").drop("text").union(edge_case_labels)
    return fit_quality_model(
        texts_df, labels_df, fit_word_vectors(texts_df), max_examples=380
    )


def test_classifies_held_out_documents(docs, model):
    scored_rows = (
        docs.where("doc_id >= 400").select("quality", model.score("text")).collect()
    )
    assert (
        np.mean([quality == (score >= 0.7) for quality, score in scored_rows]) >= 0.98
    )


def test_scores_empty_duplicate_and_very_long_texts(spark, model):
    clean_text = " ".join(random.Random(0).choices(VOCABULARY, k=100_000))
    texts = [None, "", " \n", clean_text, clean_text, clean_text + " SPAM!!" * 400_000]
    scores = dict(
        table(spark, enumerate(texts)).select("doc_id", model.score("text")).collect()
    )
    assert [scores[n] for n in range(3)] == [0, 0, 0]
    assert scores[3] == scores[4] > 0.7 > scores[5]


def test_word_vectors_reflect_context_and_are_independent_of_partitioning(spark):
    df = table(
        spark, enumerate(["the cat sleeps", "the dog sleeps", "prices rose again"] * 5)
    )
    vectors = fit_word_vectors(df).table
    cat, dog, rose = vectors[:, tokenize(pa.array(["Cat, dog rose"])).word_row].T
    assert cat @ dog > cat @ rose + 0.2
    assert np.array_equal(vectors, fit_word_vectors(df.coalesce(1)).table)


@pytest.mark.parametrize(
    "labels, score", [([], 1.0), ([(1, 1)], 1.0), ([(1, 0), (1, 1)], 0.5)]
)
def test_falls_back_to_prior_without_examples_of_both_classes(spark, labels, score):
    docs = table(spark, [(1, "some words")])
    model = fit_quality_model(
        docs, table(spark, labels, LABELS_SCHEMA), fit_word_vectors(table(spark, []))
    )
    assert docs.select(model.score("text")).first()[0] == score
    assert table(spark, []).select(model.score("text")).collect() == []


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_mlp(points[:1000], labels[:1000])
    assert np.mean((network.probabilities(points[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
