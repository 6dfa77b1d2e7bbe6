import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from pairmargin.llm.fingerprints import CHAR_PATTERN, OrderMinHash
from tests.llm.samples import generate_text, table, replace_random_words

PAIRS_SCHEMA = "n int, a string, b string"


def compute_similarities(spark, pairs, hasher=OrderMinHash()):
    pairs_df = table(spark, [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA)
    similarity = hasher.likeness(hasher.fingerprint("a"), hasher.fingerprint("b"))
    return [value for _, value in sorted(pairs_df.select("n", similarity).collect())]


def expected_match_probability(a: str, b: str, k: int) -> float:
    """Return the fraction of occurrence-indexed k-mer pairs in both texts in the same order."""

    def index_kmers(text):
        counts, positions = Counter(), {}
        for i in range(len(text) - k + 1):
            counts[text[i : i + k]] += 1
            positions[text[i : i + k], counts[text[i : i + k]]] = i
        return positions

    index_a, index_b = index_kmers(a), index_kmers(b)
    shared_pairs = combinations(index_a.keys() & index_b.keys(), 2)
    n_concordant = sum(
        (index_a[x] < index_a[y]) == (index_b[x] < index_b[y]) for x, y in shared_pairs
    )
    return 2 * n_concordant / len(index_a | index_b) / (len(index_a | index_b) - 1)


def test_similarity_approximates_exact_match_probability(spark):
    text = generate_text("text", 60)
    pairs = [
        (text, replace_random_words(text, 0, 6)),
        (text, text[200:] + text[:200]),
        ("a" * 300 + "b" * 30, "a" * 30 + "b" * 300),
        ("ab" * 150, "ab" * 110),
    ]
    actual = compute_similarities(
        spark, pairs, OrderMinHash(CHAR_PATTERN, k=3, rings=128)
    )
    assert actual == pytest.approx(
        [expected_match_probability(a, b, 3) for a, b in pairs], abs=0.03
    )


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text("text", 1000)
    variants = [replace_random_words(text, 1, n) for n in (0, 30, 200)] + [
        generate_text("other", 1000)
    ]
    identical, few_edits, many_edits, unrelated = compute_similarities(
        spark, [(text, variant) for variant in variants]
    )
    assert identical == 1 > few_edits > many_edits > unrelated == 0


def test_handles_null_short_cjk_and_very_long_texts(spark):
    cjk_text = "".join(
        chr(0x4E00 + n) for n in random.Random(0).choices(range(3000), k=900)
    )
    long_text = generate_text("long", 100_000)
    pairs = [
        (None, ""),
        ("a", "a"),
        ("a", "b"),
        (cjk_text, cjk_text[1:]),
        (long_text, long_text + " la" * 100_000),
    ]
    *short, shifted, extended = compute_similarities(spark, pairs)
    assert short == [1, 1, 0] and shifted > 0.9 and 0.1 < extended < 0.45


def test_fingerprint_avoids_shuffles_python_udfs_and_column_name_collisions(
    spark, capsys
):
    docs_df = spark.range(2).withColumns(
        {name: lit("same text") for name in ("text", "x", "y")}
    )
    fingerprints_df = docs_df.select(OrderMinHash().fingerprint("text"))
    first, second = fingerprints_df.collect()
    assert first == second and len(bytes.fromhex(first[0])) == 128
    fingerprints_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
    assert compute_similarities(spark, []) == []
