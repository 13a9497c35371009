"""Helpers for day keys, the yyyyMMdd integers used as dates in the raw tables.

Valid day keys sort chronologically. Jobs therefore filter and group on the integers, which allows
predicate pushdown to the Parquet scan, and convert to dates only to compute date differences.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    hour,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from lapsewatch.functions.numbers import integer_divide


def _date_part_exprs(name: str) -> tuple[str, str, str]:
    return f"int(`{name}` div 10000)", f"int(`{name}` div 100 % 100)", f"`{name}` % 100"


def is_valid_day(name: str) -> Column:
    """Check whether the column is a valid eight-digit yyyyMMdd date; false for null."""
    year, month, day = _date_part_exprs(name)
    return expr(
        f"""`{name}` IS NOT NULL AND `{name}` >= 10000101 AND `{name}` <= 99991231
            AND CASE WHEN {month} < 1 OR {month} > 12 OR {day} < 1 THEN false
                     WHEN {day} <= 28 THEN true
                     ELSE {day} <= day(last_day(make_date({year}, {month}, 1))) END"""
    )


def is_valid_day_until(name: str, cutoff: int) -> Column:
    """Check whether the column is a valid day key on or before `cutoff`."""
    return is_valid_day(name) & (col(name) <= cutoff)


def as_date(name: str) -> Column:
    """Convert a day key column to a date, or null if it is invalid."""
    return when(
        is_valid_day(name), expr(f"make_date({', '.join(_date_part_exprs(name))})")
    )


def date_literal(day_key: int) -> Column:
    """Convert a day key to a date literal, raising `ValueError` if it is invalid."""
    return lit(
        datetime.date(day_key // 10000, day_key // 100 % 100, day_key % 100).isoformat()
    ).cast("date")


def to_day_key(timestamp: Column | str) -> Column:
    """Convert a date or `timestamp_ntz` to a yyyyMMdd day key."""
    year = F.year(timestamp).cast("long")
    return (year * 10000 + F.month(timestamp) * 100 + dayofmonth(timestamp)).try_cast(
        "int"
    )


def to_month_key(day_key: Column | str) -> Column:
    """Convert a day key to a yyyyMM month key."""
    return integer_divide(day_key, 100).cast("int")


def truncate_to_hour(name: str) -> Column:
    """Truncate a `timestamp_ntz` column to the hour, independent of the session time zone."""
    midnight = to_date(name).cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(name))
