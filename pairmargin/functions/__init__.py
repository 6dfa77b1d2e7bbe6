"""Column expressions for validation, vectors, deterministic sampling, dates and scoring."""
