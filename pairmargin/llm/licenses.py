"""Detect each file's license from its own notice, falling back to the nearest license file.

Notices and templates are sparse TF-IDF vectors, stored as one row per term and compared by cosine
similarity using a join on the term. Inherited licenses are resolved by joining each directory's
ancestors to the directories that contain a license file. Only DataFrame functions are used, and
file contents are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from pairmargin.errors import SettingsError
from pairmargin.frames import create_local_df
from pairmargin.llm.columns import let, extract_matches, run_bounds, text_or_empty
from pairmargin.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from pairmargin.llm.workspace import workspace
from pairmargin.sources.folders import Keep, materialize

# License assigned to a directory whose license file matches no template.
UNRECOGNIZED = "NOASSERTION"
MAX_TEMPLATE_TERMS = 2**20

_TERM = r"[a-z0-9]+"
_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser|lib))?$"
)
_BLANK_LINE = r"\n[^\n\p{Alnum}]*+\n"
# Matches author and copyright holder credits: a copyright line, or a byline such as "Photo by Ada".
_CREDIT = (
    r"(?md)^(?i:[^\n\p{Alnum}]*+copyright\b|.*?(?:©|(?:copyright|\(c\))[: ]*+(?:\(c\)|\d{4}))).*"
    r"|\b(?:\p{L}++ )?(?i:by)(?: \p{Lu}[\p{L}'-]*+)++"
)
_COUNTS = "term string, own long"
_WEIGHTS = "term string, template int, license string, unit_weight double"
_FILE = ["id", "repository", "path", "text_hash"]

_TermVector = dict[str, float]


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.7,
    key: str = "doc_id",
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return each file's key, repository, path, ``license``, ``cosine`` and ``declared_in``.

    Every line and paragraph is compared with the templates, regardless of its position in the
    file, as is the full text of a license file. Because a notice may span paragraphs, those that
    share most of their distinct terms with the same template are also compared as one passage.
    Matches scoring at least ``min_cosine`` are ranked with grants ahead of "all rights reserved"
    notices, then by highest matching weight, then by license name descending. A file without a
    match inherits the license of the nearest ancestor directory with a license file, or
    ``NOASSERTION`` if that file matches no template. ``declared_in`` is the path of the file that
    determined the license. If there is no license file to inherit from, all three are null.

    The path separator is ``/``. A null path inherits nothing, a null repository is treated as a
    regular value, and null text has no notice. Duplicate rows get identical results, other columns
    are ignored, and empty input produces empty output.
    """
    template_terms = _count_template_terms(templates)
    rows = files.select(
        col(key).alias("id"),
        col(repository).alias("repository"),
        col(path).alias("path"),
        xxhash64(text).alias("text_hash"),
        text_or_empty(text).alias("text"),
    )
    with workspace(files.sparkSession) as checkpoint:
        doc_freq_df = checkpoint(_document_frequencies(rows))
        idf_df, weights, vectors = _compute_term_weights(doc_freq_df, template_terms)
        notices_df = _extract_notices(rows, vectors, _key_terms(vectors, min_cosine))
        matches_df = _find_best_matches(
            checkpoint(_extract_notice_terms(notices_df)),
            checkpoint(idf_df),
            weights,
            min_cosine,
        )
        file_matches_df = checkpoint(
            _null_safe_left_join(rows.drop("text"), matches_df, _FILE)
        )
        with_dir_df = file_matches_df.withColumn(
            "directory", _directory_parts(col("path"))
        )
        resolved_df = _null_safe_left_join(
            with_dir_df,
            _resolve_inherited_licenses(with_dir_df, checkpoint),
            ["repository", "directory"],
        )
        effective_match = coalesce("match", "inherited")
        return materialize(
            resolved_df.select(
                col("id").alias(key),
                col("repository").alias(repository),
                col("path").alias(path),
                *(
                    effective_match[name].alias(name)
                    for name in ("license", "cosine", "declared_in")
                ),
            )
        )


def _null_safe_left_join(
    rows: DataFrame, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join on ``keys``, treating null join keys as equal."""
    conditions = [col(key).eqNullSafe(col(f"other_{key}")) for key in keys]
    right_df = right_df.withColumnsRenamed({key: f"other_{key}" for key in keys})
    return rows.join(right_df, conditions, "left").drop(
        *(f"other_{key}" for key in keys)
    )


def _count_template_terms(
    templates: Mapping[str, Sequence[str]],
) -> list[tuple[str, Counter]]:
    """Return the license name and term counts for each template, including SPDX tags."""
    template_terms = [
        (name, Counter(re.findall(_TERM, template.lower())))
        for name, variants in sorted(templates.items())
        for template in (*variants, f"SPDX-License-Identifier: {name}")
    ]
    if sum(len(terms) for _, terms in template_terms) > MAX_TEMPLATE_TERMS:
        raise SettingsError(
            f"the templates may hold {MAX_TEMPLATE_TERMS} terms at most"
        )
    return template_terms


def _document_frequencies(rows: DataFrame) -> DataFrame:
    """Count the files containing each term. The empty term's ``count`` is the total file count."""
    terms = explode(array_append(array_distinct(_extract_terms(col("text"))), ""))
    return rows.select(terms.alias("term")).groupBy("term").count()


def _compute_term_weights(
    doc_freq_df: DataFrame, template_terms: list[tuple[str, Counter]]
) -> tuple[DataFrame, DataFrame, list[_TermVector]]:
    """Compute each term's IDF across all files and templates, and the templates' unit vectors."""
    spark = doc_freq_df.sparkSession
    counts = Counter(term for _, terms in template_terms for term in ("", *terms))
    template_freq_df = create_local_df(
        spark, ({"term": t, "own": n} for t, n in counts.items()), _COUNTS
    )
    doc_freq_df = doc_freq_df.join(broadcast(template_freq_df), "term", "left")
    counts.update(dict(doc_freq_df.where("own > 0").select("term", "count").collect()))
    n_docs = counts.pop("", 0)
    idf = {term: 1 + math.log(n_docs / doc_freq) for term, doc_freq in counts.items()}
    idf_col = 1 + log(n_docs / (col("count") + coalesce("own", lit(0))))

    weights, vectors = [], []
    for template_id, (name, terms) in enumerate(template_terms):
        vector = {
            term: (1 + math.log(count)) * idf[term] for term, count in terms.items()
        }
        norm = math.hypot(*vector.values())
        vectors.append({term: weight / norm for term, weight in vector.items()})
        weights += [
            {
                "term": term,
                "template": template_id,
                "license": name,
                "unit_weight": weight,
            }
            for term, weight in vectors[-1].items()
        ]
    idf_df = doc_freq_df.select(
        "term", idf_col.alias("idf"), isnotnull("own").alias("is_known")
    )
    return idf_df, create_local_df(spark, weights, _WEIGHTS), vectors


def _key_terms(vectors: list[_TermVector], min_cosine: float) -> list[str]:
    """Return the prefilter terms: a passage needs at least one to reach ``min_cosine`` with any template.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the terms
    it shares with the passage. Each template's lowest-weight terms can therefore be pruned while
    their combined norm stays below the threshold.
    """
    key_terms = set()
    for vector in vectors:
        prefix_norm = 0.0
        for term in sorted(vector, key=vector.get):
            prefix_norm = math.hypot(prefix_norm, vector[term])
            # The tolerance accounts for rounding of the cosine scores.
            if prefix_norm >= min_cosine - 1e-9:
                key_terms.add(term)
    return sorted(key_terms)


def _extract_terms(text: Column) -> Column:
    return extract_matches(lower(text), _TERM)


def _extract_notices(
    rows: DataFrame, vectors: list[_TermVector], key_terms: list[str]
) -> DataFrame:
    """Extract candidate license notices as one row per passage, numbered within each file."""

    def has_key_term(passage: Column) -> Column:
        return exists(_extract_terms(passage), lambda term: term.isin(key_terms))

    text = col("text")
    is_license_file = col("path").rlike(_LICENSE_FILE)
    passages = concat(
        split(text, "\n"),
        let(
            split(text, _BLANK_LINE),
            lambda paragraphs: concat(
                paragraphs, _concat_paragraphs_by_template(paragraphs, vectors)
            ),
        ),
        when(is_license_file, array(text)).otherwise(array()),
    )
    candidates = F.filter(array_distinct(passages), has_key_term)
    return rows.where(has_key_term(text)).select(
        *_FILE, posexplode(candidates).alias("notice", "passage")
    )


def _concat_paragraphs_by_template(
    paragraphs: Column, vectors: list[_TermVector]
) -> Column:
    """For each template, concatenate the paragraphs that share most of their distinct terms with it."""
    known_terms = sorted({term for vector in vectors for term in vector})
    vocabularies = array(
        *(split(lit(" ".join(terms)), " ") for terms in vectors or [{}])
    )

    def annotate(paragraph: Column) -> Column:
        return let(
            array_distinct(_extract_terms(paragraph)),
            lambda terms: struct(
                paragraph.alias("text"),
                F.filter(terms, lambda term: term.isin(known_terms)).alias("known"),
                (size(terms) / 2).alias("half"),
            ),
        )

    def concat_matching(candidates: Column, terms: Column) -> Column:
        matching = F.filter(
            candidates, lambda p: size(array_intersect(p["known"], terms)) > p["half"]
        )
        return array_join(matching["text"], "\n")

    candidates = F.filter(
        transform(paragraphs, annotate), lambda p: size(p["known"]) > p["half"]
    )
    return let(
        candidates,
        lambda items: transform(
            vocabularies, lambda terms: concat_matching(items, terms)
        ),
    )


def _term_counts(terms: Column) -> Column:
    """Run-length encode a sorted array of terms as structs of ``term`` and ``count``."""

    def encode_runs(bounds: Column) -> Column:
        counts = transform(
            bounds,
            lambda start, i: struct(
                get(terms, start).alias("term"),
                (get(bounds, i + 1) - start).alias("count"),
            ),
        )
        return F.filter(counts, lambda run: run["term"].isNotNull())

    return let(run_bounds(size(terms), lambda index: get(terms, index)), encode_runs)


def _extract_notice_terms(notices_df: DataFrame) -> DataFrame:
    """Explode each passage into its terms, each with a ``count`` and an ``only_in_credits`` flag."""
    passage = col("passage")
    terms = sort_array(_extract_terms(passage))
    credit_only_terms = array_except(
        terms, _extract_terms(regexp_replace(passage, _CREDIT, " "))
    )

    def build_entries(credit_terms: Column) -> Column:
        return transform(
            let(terms, _term_counts),
            lambda run: run.withField(
                "only_in_credits", array_contains(credit_terms, run["term"])
            ),
        )

    entry = posexplode(let(credit_only_terms, build_entries)).alias("rank", "entry")
    return notices_df.select(*_FILE, "notice", entry).select(
        *_FILE, "notice", "rank", "entry.*"
    )


def _find_best_matches(
    terms: DataFrame, idf_df: DataFrame, weights: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``match`` for each file that has one.

    Terms are weighted by IDF, except that a term found only in credits and in no template gets the
    minimum IDF of 1. It still lowers the similarity, but rare names cannot outweigh the adjacent
    grant. ``terms`` and ``idf_df`` are materialized so that Spark can split the skewed join
    partition of a very common term.
    """
    is_credited_name = col("only_in_credits") & ~col("is_known")
    weight = (1 + log("count")) * when(is_credited_name, 1.0).otherwise(col("idf"))
    vectors_df = (
        terms.join(idf_df, "term")
        .groupBy(*_FILE, "notice")
        .agg(
            # Duplicate rows share a group. Each has one rank-0 term, so divide by that count.
            sqrt(F.sum(weight**2) / count_if(col("rank") == 0)).alias("norm"),
            collect_set(
                when(col("is_known"), struct("term", weight.alias("weight")))
            ).alias("known"),
        )
    )
    scores_df = (
        vectors_df.select(*_FILE, "notice", "norm", inline(sort_array("known")))
        .join(broadcast(weights), "term")
        .groupBy(*_FILE, "notice", "norm", "template", "license")
        .agg(F.sum(col("weight") * col("unit_weight")).alias("product"))
        .withColumn(
            "cosine", least(F.round(col("product") / col("norm"), 12), lit(1.0))
        )
    )
    match = _match_struct(col("license"), F.round("product", 9), col("cosine"))
    matches_df = scores_df.where(col("cosine") >= min_cosine)
    return matches_df.groupBy(*_FILE).agg(F.max(match).alias("match"))


def _match_struct(name: Column, weight: Column, cosine: Column) -> Column:
    """Build a match struct with fields in precedence order, so that ``max`` selects the best."""
    return struct(
        (~name.isin(ALL_RIGHTS_RESERVED, UNRECOGNIZED)).alias("grants"),
        weight.alias("weight"),
        name.alias("license"),
        cosine.alias("cosine"),
        col("path").alias("declared_in"),
    )


def _directory_parts(path: Column) -> Column:
    """Return the directory components of a file path."""
    parts = split(regexp_extract(path, "(?s)^.*/", 0), "/")
    return F.filter(parts, lambda name: ~name.isin("", "."))


def _resolve_inherited_licenses(files: DataFrame, checkpoint: Keep) -> DataFrame:
    """For each repository and directory, return the match of the nearest license file at or above it.

    Both sides of the join are materialized so that Spark can split the skewed partition of a root
    with very many subdirectories.
    """
    unrecognized_match = _match_struct(
        lit(UNRECOGNIZED), lit(0.0), lit(None).cast("double")
    )
    licensed_dirs_df = checkpoint(
        files.where(col("path").rlike(_LICENSE_FILE))
        .groupBy("repository", col("directory").alias("ancestor"))
        .agg(F.max(coalesce("match", unrecognized_match)).alias("match"))
    )
    directories_df = (
        files.where("path IS NOT NULL").select("repository", "directory").distinct()
    )
    ancestors_df = directories_df.withColumn(
        "depth", explode(sequence(lit(0), size("directory")))
    ).withColumn("ancestor", F.slice("directory", 1, col("depth")))
    return checkpoint(
        _null_safe_left_join(ancestors_df, licensed_dirs_df, ["repository", "ancestor"])
        .where("match IS NOT NULL")
        .groupBy("repository", "directory")
        .agg(max_by("match", "depth").alias("inherited"))
    )
