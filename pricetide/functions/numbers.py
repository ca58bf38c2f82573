"""Reading whole numbers from text, exact means of whole numbers, and checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, shiftright, when

# An optional sign and 1 to 18 ASCII digits, which always fit in 64 bits. Allows surrounding ASCII whitespace.
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]{1,18}\s*\z"
_BLANK_PATTERN = r"\A\s*\z"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | text.rlike(_BLANK_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse text as an integer, returning null for invalid input such as `1,200` or `12.5`."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse like `parse_number`, but map blank text to 0, since the search service leaves unknown prices blank."""
    return when(is_blank(text), 0).otherwise(parse_number(text))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def exact_sum(value: Column) -> Column:
    """Sum a column of 64-bit integers as a decimal wide enough to avoid overflow."""
    return F.sum(value.cast("decimal(28,0)"))


def truncated_mean(total: Column, count: Column) -> Column:
    """Return `total / count` truncated toward zero, or null if `count` is 0."""
    return when(count > 0, integer_divide(total, count))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to the nearest integer (half away from zero), or null if `count` is 0."""
    half = shiftright(count, 1)
    return truncated_mean(total + when(total < 0, -half).otherwise(half), count)


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. Unlike plain `xxhash64`, it distinguishes which columns are null."""
    quoted_names = [f"`{name}`" for name in df.columns]
    return expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in quoted_names)})"
    )
