"""Numeric functions that Spark lacks or whose built-in versions would fail in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log, try_divide

_DIGAMMA_SHIFT = 8


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def digamma(x: Column) -> Column:
    """Compute the digamma function of a positive number, accurate to about 1e-10.

    The recurrence psi(x) = psi(x + 1) - 1/x shifts the argument to where the asymptotic series is accurate.
    """
    shifted = x.cast("double") + _DIGAMMA_SHIFT
    inverse_square = 1.0 / (shifted * shifted)
    series_tail = inverse_square * (
        1 / 12 - inverse_square * (1 / 120 - inverse_square / 252)
    )
    shift_correction = sum(1.0 / (x + offset) for offset in range(_DIGAMMA_SHIFT))
    return log(shifted) - 0.5 / shifted - series_tail - shift_correction
