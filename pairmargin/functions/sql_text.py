"""SQL string helpers for expressions too large to build with one JVM call per term."""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite number as a SQL double literal with no loss of precision."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double, values))})"
