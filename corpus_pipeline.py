"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus
tables. Each consumes the full output of the previous stage, and all but the last preserve the
``documents`` schema. The first stage drops null and blank texts, and the second drops duplicate
rows. Other nulls and extra columns pass through, and an empty input produces an empty mix.

    spark-submit corpus_pipeline.py --tables /data/corpus --output /work/mix
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from pairmargin.llm.columns import NON_WHITESPACE_PATTERN
from pairmargin.llm.decontamination import drop_contaminated
from pairmargin.llm.mixing import mix_sources
from pairmargin.llm.near_duplicates import drop_near_duplicates
from pairmargin.llm.quality import fit_quality_model
from pairmargin.llm.queries import LEAST_QUALITY, STANDARD_MIX
from pairmargin.llm.repeats import remove_repeated_spans
from pairmargin.llm.tables import is_held_out, load
from pairmargin.llm.word_vectors import fit_word_vectors
from pairmargin.session import build_session
from pairmargin.sources.folders import materialize, scratch_tables

# Drop a document as toxic only if its predicted toxicity probability is at least 70%.
MIN_HARMLESS_SCORE = 0.3
# Remove repeated spans of over 50 words, or at least 200 bytes (about 50 three-letter words).
MIN_REPEAT_WORDS = 51
MIN_REPEAT_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, and toxic ones if toxicity labels are available."""
    labels = load(spark, sf_dir, "labels").where(~is_held_out())
    vectors = fit_word_vectors(docs)
    is_accepted = (
        fit_quality_model(docs, labels, vectors).score("text") >= LEAST_QUALITY
    )
    if "toxic" in labels.columns:
        harmless_labels = labels.select("doc_id", (1 - col("toxic")).alias("quality"))
        is_accepted &= (
            fit_quality_model(docs, harmless_labels, vectors).score("text")
            > MIN_HARMLESS_SCORE
        )
    return docs.where(is_accepted)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, 0.8 similarity), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans and drop any documents left blank."""
    deduplicated_df = remove_repeated_spans(
        docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS
    )
    return _refresh_char_count(
        deduplicated_df.where(col("text").rlike(NON_WHITESPACE_PATTERN))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix.

    Consumers should order the rows by ``slot`` and ``block_offset``.
    """
    return _refresh_char_count(mix_sources(docs, STANDARD_MIX).documents)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables() as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
