import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from pairmargin.errors import SettingsError
from pairmargin.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    golden_ratio_stride,
    mix_sources,
)
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.samples import generate_text, table

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(
    {"hot": 2, "small": 5, None: 1}, budget=1.2, max_passes=2, block_words=16
)


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 6 + [None] * 3 + ["small", "unlisted"]
    rows = [(n, generate_text(n, n % 50), sources[n % 11]) for n in range(220)]
    rows += [
        (300, None, "hot"),
        (None, "no id", "small"),
        (301, generate_text(0, 3000), "hot"),
    ]
    rows += [(302, " twice\tover ", "small")] * 2
    return table(spark, rows, SOURCED_DOCUMENTS_SCHEMA).withColumns(
        {"size": lit("x"), "slot": lit("x")}
    )


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 99)), max_size=8),
    st.integers(0, 500),
)
def test_capped_shares_match_iterative_redistribution(sources, total):
    weights = [weight for weight, _ in sources]
    caps = [cap for _, cap in sources]
    expected = brute.capped_shares(total, weights, caps)
    assert allocate_capped_shares(Fraction(total), weights, caps) == expected


@given(st.integers(1, 10**13))
def test_stride_is_coprime_with_slot_count(n):
    assert math.gcd(golden_ratio_stride(n), n) == 1


def test_sources_meet_targets_within_max_passes(docs):
    usage = mix_sources(docs, RECIPE).usage.collect()
    assert len(usage) == docs.count()
    sampled_words = Counter()
    for row in usage:
        assert row.taken <= 2 * row.size
        sampled_words[row.source_size, row.target] += row.taken
    assert len(sampled_words) == 4 and all(
        n_words == round(target) for (_, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.2 * sum(r.size for r in usage)
    )


def test_blocks_are_full_and_every_prefix_matches_target_weights(docs):
    schedule = mix_sources(docs, RECIPE).schedule
    blocks = schedule.groupBy("slot", "source").sum("n_words").orderBy("slot").collect()
    assert [slot for slot, _, _ in blocks] == list(range(len(blocks)))
    assert sum(n_words != 16 for _, _, n_words in blocks) <= 3
    quotas = Counter(source for _, source, _ in blocks)
    running_counts = Counter()
    for slot, source, _ in blocks:
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - (slot + 1) * n / len(blocks)) < 4
            for s, n in quotas.items()
        )


def test_mix_is_independent_of_partitioning(spark, docs):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    reordered_df = session.createDataFrame(docs.orderBy(desc("doc_id")).toArrow())
    first, second = (
        mix_sources(df, RECIPE).schedule.collect() for df in (docs, reordered_df)
    )
    assert_same_rows(first, second)


def test_output_documents_contain_exactly_the_sampled_words(docs):
    mix = mix_sources(docs, RECIPE)
    sampled_rows = mix.documents.collect()
    texts = dict(docs.select("doc_id", "text").collect())
    assert sum(row.taken for row in sampled_rows) == sum(
        row.taken for row in mix.usage.collect()
    )
    for row in sampled_rows:
        assert len(row.text.split()) == row.taken and texts[row.doc_id].startswith(
            row.text
        )
    assert [row.size for row in sampled_rows if row.doc_id == 302] == ["x"] * 4


@pytest.mark.parametrize("rows", [[], [(1, None, "hot"), (2, "", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(table(spark, rows, SOURCED_DOCUMENTS_SCHEMA), RECIPE)
    assert_same_rows(mix.usage.collect(), [(row[0], 0, 0, 0.0, 0) for row in rows])
    assert mix.documents.collect() == []


def test_rejects_negative_weight():
    with pytest.raises(SettingsError):
        MixConfig({"a": -1}).weights_of(["a"])
