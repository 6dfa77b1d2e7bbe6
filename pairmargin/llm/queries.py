"""Predefined jobs over a folder of corpus tables. Each job takes ``(spark, folder)``.

Jobs that can be expressed in SQL have an equivalent DuckDB query in an adjacent ``*_SQL`` constant.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from pairmargin.llm.decontamination import OverlapConfig, detect_contamination
from pairmargin.llm.language import fit_language_model, with_language
from pairmargin.llm.layouts import generate_synthetic_pages, auto_label_pages
from pairmargin.llm.main_text import fit_content_model
from pairmargin.llm.mixing import MixConfig, mix_sources
from pairmargin.llm.near_duplicates import (
    NearDuplicateConfig,
    find_near_duplicate_groups,
)
from pairmargin.llm.quality import fit_quality_model
from pairmargin.llm.repeats import with_repeats_removed
from pairmargin.llm.tables import is_held_out, load
from pairmargin.llm.tokens import Vocabulary, with_token_counts
from pairmargin.llm.word_vectors import fit_word_vectors

LEAST_QUALITY = 0.7
STANDARD_MIX = MixConfig(lambda sources: cycle((5, 2, 1)), budget=1.5, max_passes=2)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.8."""
    config = NearDuplicateConfig(shingle_words=4, similarity=0.8)
    return find_near_duplicate_groups(load(spark, folder, "documents"), config)


GROUP_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with benchmark items using 10-word n-grams."""
    docs = load(spark, folder, "documents")
    benchmark = load(spark, folder, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return detect_contamination(docs, benchmark, OverlapConfig(window_words=10)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


FIND_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS n, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place, unnest(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' '))) AS phrase
    FROM split, (SELECT DISTINCT n FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS place
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing repeated substrings of at least 400 bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return with_repeats_removed(load(spark, folder, "documents"), min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)").alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = load(spark, folder, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    return with_language(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = load(spark, folder, "pages")
    model = fit_content_model(
        auto_label_pages(pages).union(generate_synthetic_pages(spark))
    )
    articles = pages.select("page_id", "url", model.main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's byte-level BPE tokens, in total and by the line they start on."""
    vocabulary = Vocabulary.read("byte_bpe_50k.tiktoken")
    token_counts = with_token_counts(
        load(spark, folder, "documents"), vocabulary, rule="first"
    )
    return token_counts.select("doc_id", "n_tokens", "sections")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, using training-split labels."""
    docs = load(spark, folder, "documents")
    labels = load(spark, folder, "labels")
    model = fit_quality_model(
        docs, labels.where(~is_held_out()), fit_word_vectors(docs)
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= LEAST_QUALITY).cast("int"))


def plan_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document word usage for a mix of 150% of the corpus, in at most two passes."""
    return mix_sources(load(spark, folder, "documents"), STANDARD_MIX).usage
