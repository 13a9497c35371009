"""Strict parsing of input CSV lines: fields are split on every comma, with no quoting or trimming.

Spark's CSV reader is more lenient (it accepts `NaN`, `1d` and padded numbers) and does not report
why a line is malformed, so loads that must account for every line use these expressions instead.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    size,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, StructType

from lapsewatch.schemas import DOUBLE, INT, LONG, TEXT

OK = "ok"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

# Ordered from narrowest to widest; each type accepts every value of the preceding types.
WIDENING_TYPES = (INT, LONG, DOUBLE, TEXT)

_INTEGER_PATTERN = "[+-]?[0-9]++"
_FLOAT_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Patterns for values that are valid for a type without needing a range check.
_FAST_PATH_PATTERNS = {
    INT: "[+-]?[0-9]{1,9}+",
    LONG: "[+-]?[0-9]{1,18}+",
    DOUBLE: _FLOAT_PATTERN,
    TEXT: "[^,]++",
}


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def split_fields(line: Column | str) -> Column:
    """Split a line on commas, keeping empty fields."""
    return split(line, ",")


def split_quoted_fields(line: Column) -> Column:
    """Split like `split_fields`, but allow commas in double-quoted fields and strip the quotes."""
    field_pattern = r'(?:"([^"]*+)"|([^,]*+)),'
    newline_delimited = regexp_replace(concat(line, lit(",")), field_pattern, "\n$1$2")
    unquoted_fields = split(substr(newline_delimited, lit(2)), "\n")
    return when(line.contains('"'), unquoted_fields).otherwise(split_fields(line))


def is_castable(field: Column, data_type: DataType) -> Column:
    """Check whether a non-empty field is a valid value of `data_type`."""
    if data_type == TEXT:
        return lit(True)
    if data_type == DOUBLE:
        return _matches(field, _FLOAT_PATTERN)
    return _matches(field, _INTEGER_PATTERN) & field.try_cast(data_type).isNotNull()


def narrowest_type(field: Column) -> Column:
    """Return the index in `WIDENING_TYPES` of the first type a non-empty field can be cast to."""
    return coalesce(
        *(
            when(is_castable(field, data_type), i)
            for i, data_type in enumerate(WIDENING_TYPES)
        )
    )


def validate_line(line: Column, schema: StructType) -> Column:
    """Return `OK` or the reason the line fails the schema. A fast-path regex handles most lines."""
    fields = split_fields(line)
    fast_path_pattern = ",".join(
        f"(?:{_FAST_PATH_PATTERNS[column.dataType]})?+" for column in schema
    )
    field_checks = (
        (fields[i] == "") | is_castable(fields[i], column.dataType)
        for i, column in enumerate(schema)
    )
    return (
        when(_matches(line, fast_path_pattern), OK)
        .when(size(fields) != len(schema), FIELD_COUNT)
        .when(reduce(operator.and_, field_checks), OK)
        .otherwise(BAD_VALUE)
    )


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast the fields of an `OK` line to the schema's columns; empty fields become null."""
    return [
        when(fields[i] != "", fields[i]).try_cast(column.dataType).alias(column.name)
        for i, column in enumerate(schema)
    ]
