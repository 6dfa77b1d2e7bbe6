"""Integration tests for the built-in corpus jobs on realistic sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql.functions import expr, when

from pairmargin import InputError
from pairmargin.llm import queries
from pairmargin.llm.tables import is_held_out, load
from pairmargin.llm.tokens import Vocabulary
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.llm import brute


def read_column_by_id(
    data_dir: str, column: str, table_name: str = "documents"
) -> dict:
    return dict(run_sql(data_dir, f"SELECT #1, {column} FROM {table_name}")[1])


def held_out(rows: list) -> list:
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [row for row in rows if row.held_out]


@pytest.mark.parametrize(
    "job", [queries.group_near_duplicates, queries.find_contamination]
)
def test_jobs_match_reference_sql(spark, sample_tables, job):
    result = job(spark, sample_tables)
    sql = getattr(queries, f"{job.__name__.upper()}_SQL")
    assert_matches_sql(result.columns, result.collect(), sample_tables, sql)


def test_remove_repeats(spark, sample_tables):
    texts = read_column_by_id(sample_tables, "text")
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), brute.repeats(texts.values(), 400)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert_same_rows(queries.remove_repeats(spark, sample_tables).collect(), expected)


def test_identify_languages(spark, sample_tables):
    rows = held_out(queries.identify_languages(spark, sample_tables).collect())
    languages = read_column_by_id(sample_tables, "lang")
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in rows]) > 0.95


def test_score_quality(spark, sample_tables):
    rows = held_out(queries.score_quality(spark, sample_tables).collect())
    labels = read_column_by_id(sample_tables, "quality", "labels")
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.9


@pytest.mark.parametrize("job", [queries.identify_languages, queries.score_quality])
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_tables, tmp_path, job
):
    corruptions = [("documents", "lang", "'xx'"), ("labels", "quality", "1 - quality")]
    for name, label_col, corrupt_expr in corruptions:
        df = load(spark, sample_tables, name)
        corrupted_label = when(is_held_out(), expr(corrupt_expr)).otherwise(
            df[label_col]
        )
        df.withColumn(label_col, corrupted_label).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_same_rows(
        job(spark, str(tmp_path)).collect(), job(spark, sample_tables).collect()
    )


def test_extract_main_text(spark, sample_tables):
    expected = []
    for page_id, url, page in run_sql(
        sample_tables, "SELECT page_id, url, html FROM pages"
    )[1]:
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        queries.extract_main_text(spark, sample_tables).collect(), expected
    )


def test_count_tokens(spark, sample_tables):
    ranks, pattern = vars(Vocabulary.read("byte_bpe_50k.tiktoken")).values()
    encoding = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    texts = read_column_by_id(sample_tables, "text")
    for doc_id, n_tokens, sections in queries.count_tokens(
        spark, sample_tables
    ).collect():
        text = texts.pop(doc_id)
        assert (
            n_tokens
            == len(encoding.encode_ordinary(text))
            == sum(s.tokens for s in sections)
        )
        assert [text[s.start : s.end] for s in sections] == text.splitlines(
            keepends=True
        )
    assert not texts


def test_plan_source_mix(spark, sample_tables):
    texts = read_column_by_id(sample_tables, "text")
    sources = read_column_by_id(sample_tables, "source")
    rows = queries.plan_source_mix(spark, sample_tables).collect()
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert (
            row.size
            == len(brute.split_on_whitespace(texts.pop(row.doc_id)))
            >= row.taken / 2
        )
        sizes[sources[row.doc_id]] += row.size
        sampled_words[sources[row.doc_id]] += row.taken
    names = sorted(sizes)
    weights = [(5, 2, 1)[n % 3] for n in range(len(names))]
    caps = [2 * sizes[n] for n in names]
    targets = dict(
        zip(names, brute.capped_shares(Fraction(3, 2) * sizes.total(), weights, caps))
    )
    assert not texts and sampled_words == {
        name: round(target) for name, target in targets.items()
    }
    for row in rows:
        name = sources[row.doc_id]
        assert (row.source_size, row.target) == (sizes[name], float(targets[name]))


def test_rejects_table_missing_required_column(spark, sample_tables, tmp_path):
    documents = pq.read_table(f"{sample_tables}/documents.parquet")
    pq.write_table(documents.drop_columns("text"), tmp_path / "documents.parquet")
    with pytest.raises(InputError, match="lacks the column text"):
        queries.remove_repeats(spark, str(tmp_path))
