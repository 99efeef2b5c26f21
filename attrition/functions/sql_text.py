"""Helpers for safely building SQL expression strings.

Projections over a hundred features are built as SQL strings: one `selectExpr` replaces thousands of
Py4J calls, and the strings can be saved with a fitted model.
"""

import math
from collections.abc import Iterable

# `$` is escaped because Spark substitutes `${name}` in SQL text, even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal: an escaped string, a full-precision double or NULL."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_sql(name: str) -> str:
    """Return SQL that casts a numeric column to a double, mapping NaN to null."""
    return f"nanvl(double({quote(name)}), NULL)"


def double_array_sql(names: Iterable[str]) -> str:
    """Return SQL that assembles numeric columns into an array of doubles."""
    return f"array({', '.join(f'double({quote(name)})' for name in names)})"


def literal_array(values: Iterable[str | float | None]) -> str:
    """Return SQL for an array of literals."""
    return f"array({', '.join(map(literal, values))})"


def dot_product(left: str, right: str) -> str:
    """Return SQL for the dot product of two arrays of equal length."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"
