import random

import pytest
from pyspark.sql.functions import lit

from pairmargin.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    drop_contaminated,
)
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.samples import generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(spark, rows, items, overlap):
    expected = []
    for doc_id, text in rows:
        n_words, positions, item_ids = brute.contamination(
            text, items, overlap.window_words, overlap.containment
        )
        expected.append(
            (
                doc_id,
                n_words,
                len(positions),
                brute.to_contiguous_ranges(positions),
                item_ids,
            )
        )
    result_df = detect_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), overlap
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(5),
        OverlapConfig(5, block_bytes=4000),
        OverlapConfig(7, containment=0.8),
    ],
    ids=["exact", "in blocks", "partial"],
)
def test_small_vocabulary_texts_match_brute_force(spark, overlap):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("abcdE", k=rng.randint(0, 60)))) for n in range(60)
    ]
    items = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(4, 12)))) for n in range(12)
    ]
    assert_matches_brute_force(spark, rows, items, overlap)


def test_short_items_nulls_and_duplicate_rows_match_brute_force(spark):
    question = generate_text("question", 25)
    prefix = " ".join(question.split()[:9])
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, "Été"),
        (4, "two words"),
        (5, None),
    ]
    items += [(6, "?!"), (None, "no id here")]
    rows = [
        (1, None),
        (2, ""),
        (3, question.upper()),
        (3, question.upper()),
        (3, prefix),
    ]
    rows += [
        (None, "été ÉTé, two_words"),
        (None, "two"),
        (4, f"No id here: {question} {question}"),
    ]
    assert_matches_brute_force(spark, rows, items, OverlapConfig())


def test_detects_contamination_at_end_of_very_long_text(spark):
    question = generate_text("question", 12)
    docs_df = table(spark, [(1, f"{generate_text('long', 300_000)} {question}")])
    (row,) = detect_contamination(
        docs_df, table(spark, [(9, question)], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.spans, row.item_ids) == (
        300_012,
        [(300_000, 300_012)],
        [9],
    )


def test_drop_contaminated_preserves_clean_rows_regardless_of_column_names(spark):
    question = generate_text("question", 12)
    rows = [(1, question), (1, "clean"), (None, question), (None, None)]
    docs_df = table(spark, rows).withColumns(
        {name: lit(0) for name in ("id", "text_hash", "words")}
    )
    clean_df = drop_contaminated(docs_df, table(spark, [(1, question)], ITEMS_SCHEMA))
    assert_same_rows(clean_df.collect(), [(1, "clean", 0, 0, 0), (None, None, 0, 0, 0)])


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [], OverlapConfig())
    assert_matches_brute_force(spark, [], [(1, "some words")], OverlapConfig())


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, capsys):
    detect_contamination(
        table(spark, [(1, "a b")]), table(spark, [(1, "a b")], ITEMS_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "Arrow" not in plan
