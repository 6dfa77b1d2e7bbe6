import base64

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from pairmargin.errors import SettingsError
from pairmargin.frames import create_local_df
from pairmargin.llm.tokens import ATTRIBUTION_RULES, Vocabulary, with_token_counts
from tests.llm.samples import generate_text, table

# Synthetic vocabulary. The last token is one character plus the first byte of a multi-byte one.
MERGES = [b"ab", b"abc", b" abc", b"\n\n", b"  ", b"x\xc3"]
TINY_VOCABULARY = Vocabulary(
    {token: n for n, token in enumerate([bytes([b]) for b in range(256)] + MERGES)}
)
ENCODING = tiktoken.Encoding(
    "tiny",
    pat_str=TINY_VOCABULARY.pattern,
    mergeable_ranks=TINY_VOCABULARY.ranks,
    special_tokens={},
)


def char_indices_per_token(text):
    char_indices = iter(
        [n for n, character in enumerate(text) for _ in character.encode()]
    )
    token_bytes = ENCODING.decode_tokens_bytes(ENCODING.encode_ordinary(text))
    return [sorted({next(char_indices) for _ in token}) for token in token_bytes]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_all_section_spans_match_per_character_reference(spark, rule):
    text = "abc abcxé😀\n\n\nab"
    spans = [(a, b) for a in range(len(text) + 1) for b in range(a, len(text) + 1)]
    record = {"text": text, "fields": [{"start": a, "end": b} for a, b in spans]}
    docs = create_local_df(
        spark, [record], "text string, fields array<struct<start int, end int>>"
    )
    tokens = char_indices_per_token(text)
    attributed_chars = [
        {"first": t[:1], "last": t[-1:], "share": t}[rule] for t in tokens
    ]
    sections = (
        with_token_counts(docs, TINY_VOCABULARY, col("fields"), rule).first().sections
    )
    for (a, b), section in zip(spans, sections, strict=True):
        count = sum(
            sum(a <= c < b for c in token) / len(token) for token in attributed_chars
        )
        n_crossing = sum(
            0 < sum(a <= c < b for c in token) < len(token) for token in tokens
        )
        assert tuple(section) == pytest.approx((a, b, count, n_crossing))


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_line_token_counts_sum_to_document_total(spark, rule):
    texts = [
        None,
        "",
        "\n",
        "ab\n\n\nabc",
        "<|endoftext|>",
        "\n".join([generate_text(0, 999)] * 99),
    ] * 2
    docs = table(spark, [(None, text) for text in texts]).withColumn("sections", lit(0))
    rows = with_token_counts(docs, TINY_VOCABULARY, rule=rule).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_tokens == len(ENCODING.encode_ordinary(row.text or ""))
        assert sum(section.tokens for section in row.sections) == pytest.approx(
            row.n_tokens
        )


def test_invalid_sections_are_clipped_or_empty(spark):
    fields = [
        None,
        {"start": None, "end": 2},
        {"start": 3, "end": 1},
        {"start": -5, "end": 99},
    ]
    records = [{"text": "abc abc", "fields": fields}, {"text": "abc", "fields": None}]
    docs = create_local_df(
        spark, records, "text string, fields array<struct<start int, end int>>"
    )
    rows = with_token_counts(docs, TINY_VOCABULARY, col("fields")).collect()
    assert [[section.tokens for section in row.sections] for row in rows] == [
        [0, 0, 0, 2],
        [],
    ]


def test_handles_long_whitespace_run_and_empty_input(spark):
    assert with_token_counts(table(spark, []), TINY_VOCABULARY).collect() == []
    docs = table(spark, [(1, " " * 2_000_001 + "abc")])
    assert with_token_counts(docs, TINY_VOCABULARY).first().n_tokens == 1_000_001


def test_reads_vocabulary_from_explicit_directory_or_env_var(tmp_path, monkeypatch):
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for token, rank in TINY_VOCABULARY.ranks.items()
    )
    (tmp_path / "tiny.tiktoken").write_bytes(b"".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert Vocabulary.read("tiny.tiktoken") == TINY_VOCABULARY
    monkeypatch.delenv("TOKENIZER_DIR")
    assert Vocabulary.read("tiny.tiktoken", str(tmp_path)) == TINY_VOCABULARY
    with pytest.raises(SettingsError):
        Vocabulary.read("tiny.tiktoken")
