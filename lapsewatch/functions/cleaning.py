"""Expressions that null out invalid values and check for missing features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnan, isnull, when

from lapsewatch.schemas import FEATURES

# Valid age range (inclusive) and recognised gender values.
AGE_RANGE = (5, 100)
GENDERS = ("male", "female")


def null_if_out_of_range(name: str, low: float, high: float) -> Column:
    """Return the column value if it is between `low` and `high` inclusive, otherwise null."""
    return when(col(name).between(low, high), col(name))


def null_if_not_in(name: str, allowed: Sequence[object]) -> Column:
    """Return the column value if it exactly matches one of `allowed`, otherwise null."""
    return when(col(name).isin(*allowed), col(name))


def cleaned_age() -> Column:
    """Return the member's age, or null if it is outside `AGE_RANGE`."""
    return null_if_out_of_range("bd", *AGE_RANGE)


def cleaned_gender() -> Column:
    """Return the member's gender, or null if it is not in `GENDERS`."""
    return null_if_not_in("gender", GENDERS)


def is_labelled() -> Column:
    """Check whether `is_churn` is a valid label (0 or 1)."""
    return col("is_churn").isin(0, 1)


def is_missing(name: str) -> Column:
    """Check whether a feature is null or NaN."""
    return isnull(name) | isnan(name)


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Check that none of a row's features are null or NaN."""
    conditions = (f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)" for name in features)
    return expr(" AND ".join(conditions))
