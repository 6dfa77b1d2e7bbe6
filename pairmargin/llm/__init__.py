"""Operators that turn raw text into training data for language models.

Each operator takes and returns DataFrames, with input columns specified by name. Other columns are
ignored, or passed through if the operator appends columns to its input. An existing column with
the same name as an output column is overwritten. Multi-pass operators run eagerly and store their
intermediate tables in ``spark.checkpoint.dir``.

Operators never truncate text, and return an empty result for empty input.
"""
