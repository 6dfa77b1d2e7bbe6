import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pairmargin.errors import SettingsError
from pairmargin.llm.batches import mix64
from pairmargin.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pairmargin.llm.superminhash import compute_signatures
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.samples import generate_text, table, replace_random_words


def reference_signature(elements, size):
    """Compute a SuperMinHash signature by running each element's shuffle without early stopping."""
    signature = [2**64] * size
    salts = mix64(np.arange(1, size + 1, dtype=np.uint64))
    for element in elements:
        permutation = list(range(size))
        for step, hash_value in enumerate(mix64(salts + element).tolist()):
            swap_index = step + ((hash_value >> 32) * (size - step) >> 32)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            signature[permutation[step]] = min(
                signature[permutation[step]], step << 32 | hash_value % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    rng = np.random.default_rng(0)
    sets = [rng.integers(2**64, size=n, dtype=np.uint64) for n in (1, 2, 7, 60, 900)]
    assert compute_signatures(sets, 48).tolist() == [
        reference_signature(s, 48) for s in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(
        2**64, size=(1500, 24), dtype=np.uint64
    )
    matches = compute_signatures(list(elements[:, :18]), 64) == compute_signatures(
        list(elements[:, 6:]), 64
    )
    estimates = matches.mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 64


def test_groups_match_brute_force(spark):
    base = generate_text("base", 120)
    footer = generate_text("footer", 30)
    chain_words = generate_text("chain", 400).split()
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a\x0bb",
    ]
    texts += [base] * 40 + [replace_random_words(base, n, 1 + n % 5) for n in range(80)]
    texts += [f"{generate_text(n, n % 9)} {footer}" for n in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        "la " * 50,
        "la " * 9,
        generate_text("long", 60_000),
        generate_text("long", 52_000),
    ]
    doc_ids = random.Random(0).sample(range(-500, 500), len(texts))
    rows = list(zip(doc_ids, texts))
    groups = find_near_duplicate_groups(
        table(spark, rows), NearDuplicateConfig(shingle_words=4)
    )
    assert_same_rows(groups.collect(), brute.near_duplicate_groups(rows, 4))


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text("tie", 100).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:80])), (3, " ".join(words[21:]))]
    groups = find_near_duplicate_groups(
        table(spark, rows), NearDuplicateConfig(shingle_words=1)
    )
    assert {row.doc_id: row.component_id for row in groups.collect()} == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_handles_null_keys_duplicate_rows_and_column_name_collisions(spark):
    text = generate_text("copied", 40)
    rows = [(None, text), (5, text), (5, text), (7, text), (8, None), (9, None)]
    docs = table(spark, rows).withColumns(
        {name: lit("x") for name in ("node", "kept", "digest")}
    )
    assert_same_rows(
        find_near_duplicate_groups(docs)
        .select("doc_id", "component_id", "kept")
        .collect(),
        [
            (None, None, True),
            (5, 5, True),
            (5, 5, True),
            (7, 5, False),
            (8, 8, True),
            (9, 9, True),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept").collect(),
        [(k, "x") for k in (None, 5, 8, 9)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "setting", [{"similarity": 0}, {"bands": 0}, {"shingle_words": 0}]
)
def test_rejects_out_of_range_settings(setting):
    with pytest.raises(SettingsError):
        NearDuplicateConfig(**setting)
