"""Strict parsers for string columns. Malformed values become null, even in ANSI mode."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_replace, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
)

from attrition.functions.sql_text import double_sql, quote

# Strings that represent null in source files. Matching is case-sensitive and does not trim whitespace.
NULL_TOKENS = (
    "",
    "\\N",
    "None",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
COMPACT_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def is_missing(column: str) -> Column:
    """Return whether a string column is null or one of `NULL_TOKENS`."""
    raw_value = col(quote(column))
    return raw_value.isNull() | raw_value.isin(*NULL_TOKENS)


def parse_date(column: str) -> Column:
    """Parse a valid year-month-day date with no surrounding characters; zero padding is optional."""
    return expr(_cast_if_matches(column, DATE_PATTERN, "date"))


def parse_compact_date(column: str) -> Column:
    """Parse a valid date in yyyyMMdd format (exactly eight digits)."""
    raw_value = col(quote(column))
    iso_date = regexp_replace(raw_value, COMPACT_DATE_PATTERN, "$1-$2-$3")
    return when(raw_value.rlike(COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def parse_decimal(column: str) -> Column:
    """Parse a finite decimal number, with an optional sign and exponent, as a double."""
    # Modulo infinity preserves finite values and turns overflows into NaN, so the string is cast only once.
    return expr(
        f"nanvl({_cast_if_matches(column, DECIMAL_PATTERN, 'double')} % double('inf'), NULL)"
    )


def parse_as(column: str, data_type: DataType) -> Column:
    """Parse a string column as the given type."""
    if isinstance(data_type, DateType):
        return parse_date(column)
    if isinstance(data_type, DoubleType):
        return parse_decimal(column)
    if isinstance(data_type, IntegralType):
        return expr(_cast_if_matches(column, INTEGER_PATTERN, data_type.simpleString()))
    if isinstance(data_type, FractionalType):
        return expr(_cast_if_matches(column, DECIMAL_PATTERN, data_type.simpleString()))
    return when(~is_missing(column), col(quote(column))).try_cast(data_type)


def to_date_column(df: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp column to a date."""
    return (
        parse_date(column)
        if _is_string_column(df, column)
        else col(quote(column)).cast("date")
    )


def to_double_column(df: DataFrame, column: str) -> Column:
    """Convert a string or numeric column to a double, mapping NaN to null."""
    return (
        parse_decimal(column)
        if _is_string_column(df, column)
        else expr(double_sql(column))
    )


def require_valid_dates(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `ValueError` with an example value if any of the columns has a missing or malformed date."""
    for column in columns:
        if (
            invalid_rows := df.filter(to_date_column(df, column).isNull())
            .select(quote(column))
            .take(1)
        ):
            raise ValueError(
                f"Missing or malformed date in {column}: {invalid_rows[0][0]!r}"
            )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _cast_if_matches(column: str, pattern: str, type_name: str) -> str:
    return f"if({quote(column)} RLIKE r'{pattern}', try_cast({quote(column)} AS {type_name}), NULL)"
