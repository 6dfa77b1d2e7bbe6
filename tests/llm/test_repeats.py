import os
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pairmargin.llm.repeats import (
    PASSAGE_WINDOWS,
    remove_repeated_spans,
    with_repeats_removed,
)
from pairmargin.llm.suffix_sort import MODULUS, SuffixSorter
from tests.llm import brute
from tests.llm.samples import generate_text, table


def assert_matches_brute_force(spark, texts, window, **options):
    result = with_repeats_removed(table(spark, enumerate(texts)), window, **options)
    rows = result.orderBy("doc_id").collect()
    actual = [
        ([tuple(span) for span in row.spans], bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == brute.repeats(texts, window)


@pytest.mark.parametrize("modulus", [MODULUS, 257])
@settings(deadline=None, max_examples=60)
@given(raw=st.text("ab", min_size=1, max_size=24).map(str.encode))
def test_suffix_sort_is_exact_despite_hash_collisions(modulus, raw):
    starts = np.arange(len(raw))
    ends = np.full(len(raw), len(raw))
    group = np.zeros(len(raw))
    suffix_array, lcp = SuffixSorter(modulus).sort(
        np.frombuffer(raw, np.uint8), starts, ends, group
    )
    suffixes = sorted(raw[start:] for start in starts)
    assert [raw[start:] for start in suffix_array] == suffixes
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(p)) for p in pairwise(suffixes)
    ]


@pytest.mark.parametrize("window, max_group", [(12, 1024), (16, 3), (40, 2)])
def test_dense_overlapping_repeats_match_brute_force(spark, window, max_group):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, window))) for _ in range(12)
    ]
    separators = ["", "", "c", "é"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(0, 9))
        )
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, window, max_group=max_group)


def test_boundary_periodic_skewed_and_long_texts_match_brute_force(spark):
    passage = generate_text("passage", 150)
    at_window = generate_text("a", 99)[:400]
    below_window = generate_text("b", 99)[:399]
    long_text = generate_text("long", 50_000)
    # These two Thue-Morse strings collide under every polynomial hash modulo 2 ** 64.
    thue_morse = [
        "".join(pair[n.bit_count() % 2] for n in range(4096)) for pair in ("ab", "ba")
    ]
    texts = [
        None,
        "",
        f"1{at_window}2",
        f"3{at_window}4",
        f"1{below_window}2",
        f"3{below_window}4",
        *thue_morse,
    ]
    texts += ["z" * 400, "y" * 401, "x" * 300_000, "start " + "la di " * 200 + "end"]
    texts += [long_text, long_text[PASSAGE_WINDOWS - 200 : PASSAGE_WINDOWS + 200]]
    texts += [
        f"{generate_text(n, 70)} {passage} {generate_text(-n, n)}" for n in range(1, 40)
    ]
    assert_matches_brute_force(spark, texts, 400, max_group=8)


def test_output_text_drops_partial_utf8_characters(spark):
    shared = generate_text("shared", 10)
    texts = [f"1é{shared}€2", f"3©{shared}₭4", None]
    assert_matches_brute_force(spark, texts, 30)
    result = remove_repeated_spans(table(spark, enumerate(texts)), 30)
    assert dict(result.collect()) == {0: "12", 1: "34", 2: None}


def test_min_words_repeats_shorter_than_window_match_brute_force(spark):
    rng, window, n_words = random.Random(0), 14, 4
    texts = ["".join(rng.choices("aabc  \n", k=rng.randint(0, 60))) for _ in range(300)]
    for offset in (3, 0, 9):
        filler = "".join(
            rng.choices("defghijklmnopqrstuvw", k=PASSAGE_WINDOWS - offset)
        )
        texts += [f"{filler}{offset} x y z", f"{offset} x y z"][: 1 + (offset < 9)]
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(max(len(text) - 60, 0), len(text)):
            for end in range(start, min(start + window, len(text)) + 1):
                if end - start == window or len(text[start:end].split()) >= n_words:
                    occurrences[text[start:end]].append(
                        [(doc_id, i) for i in range(start, end)]
                    )
    removed_positions = {
        pos
        for spans in occurrences.values()
        if len(spans) > 1
        for span in spans
        for pos in span
    }
    result = remove_repeated_spans(
        table(spark, enumerate(texts)), window, min_words=n_words
    )
    assert dict(result.collect()) == {
        doc_id: "".join(
            char for i, char in enumerate(text) if (doc_id, i) not in removed_positions
        )
        for doc_id, text in enumerate(texts)
    }


def test_handles_null_keys_duplicate_rows_and_column_name_collisions(spark):
    a, b, c = (generate_text(seed, 20) for seed in "abc")
    docs = table(
        spark, [(1, a), (1, a), (1, b), (None, c), (None, c + "!")]
    ).withColumns(
        {name: lit("mine") for name in ("spans", "id_hash", "bytes", "odd.name")}
    )
    result = with_repeats_removed(docs, 50)
    assert sorted(row.kept_bytes.decode() for row in result.collect()) == [
        "",
        "",
        "",
        "!",
        b,
    ]
    assert result.columns.count("spans") == 1
    assert result.first().id_hash == "mine"


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(table(spark, [])).collect() == []
