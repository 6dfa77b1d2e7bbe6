import random

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from pairmargin.llm.tables import load
from pairmargin.sources.folders import materialize
from tests.llm.samples import generate_text, table

VOCABULARY = generate_text("vocabulary", 500).split()


def make_clean_text(seed, n_words: int = 150) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


# Synthetic corpus; "blarg" is a placeholder for a toxic word.
PASSAGE = make_clean_text("passage", 51)
QUESTION = make_clean_text("question", 14)
CLEAN_DOCS = {n: make_clean_text(n) for n in range(200)} | {
    None: make_clean_text("no id"),
    999: make_clean_text("long", 60_000),
}
LOW_QUALITY_DOCS = {
    n: make_clean_text(n).upper().replace(" ", "!! ") for n in range(200, 240)
} | {298: None, 299: ""}
TOXIC_DOCS = {n: f"blarg {make_clean_text(n)} blarg" for n in range(300, 350)}
DUPLICATE_DOCS = {400: CLEAN_DOCS[0], 401: CLEAN_DOCS[1] + " " + VOCABULARY[0]}
REPEATED_PASSAGE_DOCS = {
    n: f"{make_clean_text(n)}{n % 10}{PASSAGE}" for n in (500, 501)
}
CONTAMINATED_DOCS = {600: f"{make_clean_text(600)} {QUESTION}"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | DUPLICATE_DOCS
    docs = table(
        spark,
        [
            *(texts | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS).items(),
            (2, CLEAN_DOCS[2]),
        ],
    )
    extra_columns = {
        name: lit("mine") for name in ("score", "kept", "spans", "size", "id")
    }
    source = when(col("doc_id") % 3 > 0, "hot")
    tables = {
        "documents": docs.withColumns(
            {"source": source, "n_chars": length("text"), **extra_columns}
        ),
        "benchmark": table(spark, [(1, QUESTION)], "item_id long, text string"),
        "labels": table(
            spark,
            [
                (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
                for doc_id in texts
            ],
            "doc_id long, quality int, toxic int",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defect(spark, corpus):
    trimmed_docs = {
        doc_id: text.removesuffix(PASSAGE)
        for doc_id, text in REPEATED_PASSAGE_DOCS.items()
    }
    expected = [
        DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        trimmed_docs | CONTAMINATED_DOCS,
        trimmed_docs,
    ]
    docs = load(spark, corpus, "documents")
    for (name, stage), extra_docs in zip(corpus_pipeline.STAGES, expected):
        input_df = docs
        docs = materialize(stage(spark, docs, corpus))
        rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS | extra_docs
        assert len(rows) == len(CLEAN_DOCS | extra_docs) + (name == "quality")
        assert all(row.n_chars == len(row.text) and row.spans == "mine" for row in rows)

    mixed_rows = corpus_pipeline.mix_to_weights(spark, docs, corpus).collect()
    n_words = sum(len(row.text.split()) for row in rows)
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * n_words, abs=1
    )


def test_removes_repeats_over_fifty_words_regardless_of_word_length(spark):
    over_limit, at_limit = (
        " ".join(random.Random(n).choices("0123456789", k=n)) for n in (51, 50)
    )
    unspaced = generate_text("unspaced", 60).replace(" ", "")
    unchanged_texts = [f"e {at_limit} f", f"g {at_limit}"]
    texts = [
        over_limit,
        f"a{over_limit}b",
        f"c{unspaced}",
        f"d{unspaced}",
        *unchanged_texts,
    ]
    result = corpus_pipeline.cut_repeated_passages(
        spark, table(spark, enumerate(texts)), ""
    )
    assert dict(result.collect()) == dict(
        enumerate(["ab", "c", "d", *unchanged_texts], 1)
    )


def test_empty_input_returns_empty_mix(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        load(spark, corpus, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
