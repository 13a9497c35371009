"""Numeric expressions that are safe to use with ANSI mode on or off."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when


def to_column(value: Column | str) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return coalesce(F.abs(to_column(value).cast("double")) < float("inf"), lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), to_column(value))


def is_probability(value: Column | str) -> Column:
    """Check whether the value is in [0, 1]."""
    return to_column(value).between(0.0, 1.0)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Perform true division, returning null when the divisor is 0."""
    return try_divide(dividend, divisor)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division without converting to double."""
    return call_function("div", to_column(dividend), lit(divisor))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count how many of the conditions are true for each row."""
    return reduce(operator.add, map(flag, conditions))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` (modulo 64) set."""
    return call_function("shiftleft", lit(1).cast("long"), position)
