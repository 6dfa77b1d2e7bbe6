"""Synthetic texts and DataFrames for the corpus operator tests."""

import random

from pairmargin.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_text(seed, n_words: int, alphabet: str = "abcdefghiklmnoprstuv") -> str:
    """Generate a text of random words. Texts from different seeds rarely share a word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = generate_text(f"{seed} {position}", 1)
    return " ".join(words)


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Create a DataFrame with three partitions from tuples."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(3)
