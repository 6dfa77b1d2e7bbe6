import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pairmargin.llm.language import (
    SuffixAutomaton,
    fit_language_model,
    normalize_texts,
    with_language,
)
from tests.llm.samples import generate_text, table

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"front": "aeiklmnp", "back": "aourstvn", "cyrillic": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (name, generate_text(n, 80, letters))
        for name, letters in ALPHABETS.items()
        for n in range(9)
    ]
    rows += [
        (None, "no label"),
        ("front", None),
        ("digits", "123"),
        ("tiny", "a n"),
    ] * 2
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA))


@settings(deadline=None)
@given(st.text("abc", max_size=30), st.text("abcd", min_size=1, max_size=30))
def test_automaton_phrase_count_matches_greedy_parse(sample, text):
    n_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    column = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]
    assert SuffixAutomaton.of(sample.encode()).count_phrases(column).tolist() == [
        n_phrases
    ]


def test_texts_in_batch_are_normalized_independently():
    data, lengths = normalize_texts(pa.array(["Ab,  1 É", ", c", "", "d!"]))
    assert (data.tobytes().decode(), lengths.tolist()) == ("ab écd ", [5, 1, 0, 2])


def test_identifies_unseen_documents_using_full_text(spark, model):
    assert set(model.automata) == {*ALPHABETS, "tiny"}
    rows = [
        (name, generate_text(n, 12, ALPHABETS[name]))
        for name in ALPHABETS
        for n in range(50, 70)
    ]
    rows.append(
        (
            "back",
            generate_text(99, 9_000, ALPHABETS["front"])
            + generate_text(99, 90_000, ALPHABETS["back"]),
        )
    )
    for row in with_language(table(spark, rows, LABELLED_SCHEMA), model).collect():
        assert row.lang_pred == row.lang and 0.5 < row.lang_score <= 1


def test_texts_without_letters_are_undetermined(spark, model):
    docs = table(spark, [(1, None), (None, ""), (2, "12 €"), (2, "12 €")])
    result = with_language(docs.withColumn("lang_pred", lit(7)), model)
    assert result.select("lang_pred", "lang_score").collect() == [("und", 0.0)] * 4


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = fit_language_model(
        table(spark, [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA)
    )
    assert tied_model.identify(pa.array(["words"])).to_pylist() == [
        {"language": "a", "score": 0.5}
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    train_df = table(
        spark, [("x", generate_text(n, 300)) for n in range(60)], LABELLED_SCHEMA
    )
    first, second = (
        fit_language_model(df, 1024).automata["x"].edges
        for df in (train_df, train_df.coalesce(1))
    )
    assert np.array_equal(first, second) and first.shape[1] < 3 * 1030


def test_handles_empty_input_and_training_data(spark, model):
    assert with_language(table(spark, []), model).collect() == []
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        with_language(table(spark, [(1, "word")]), untrained_model).first().lang_pred
        == "und"
    )
