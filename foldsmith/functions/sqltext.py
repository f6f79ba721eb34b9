"""Quoting and escaping helpers for generated SQL expressions.

Operators that produce hundreds of columns generate SQL strings: parsing a string takes a single
JVM call, whereas building the same expression from `Column` objects takes dozens.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape dollar signs to prevent Spark's variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def double_array_sql(columns: Iterable[str]) -> str:
    """Build a SQL expression for an array of the given columns cast to double."""
    return "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
