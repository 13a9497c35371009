"""Strict parsing of flat numeric JSON records, entirely within the JVM.

`from_json` alone is too lenient for validation: it ignores text after the first value, converts
numbers through doubles, and cannot distinguish `true` from `"true"`. Every scalar member is
therefore first rewritten as the tagged string `<unquoted token>|<string content>`, with one side
empty. `12`, `"12"` and `true` then reach Spark as `12|`, `|12` and `true|`, with no loss of
precision. The rewrite neither repairs invalid JSON nor breaks valid JSON.

Spark's parser has fixed limits to guard against malicious input. It rejects even valid JSON that
is nested about 1,000 levels deep, has a field name over 50,000 characters, or has a number over
1,000 digits inside an array.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType

from lapsewatch.functions.numbers import finite_or_null
from lapsewatch.schemas import TEXT, schema_of

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR_PREFIX = (
    rf'(?:[^":]++|"{_STRING_CONTENT}"|:(?={_WHITESPACE}[\[{{n]))*+:{_WHITESPACE}'
)
_NEXT_SCALAR = rf'\G({_SCALAR_PREFIX})(?:({_NUMBER}|true|false)|"({_STRING_CONTENT})")'

_MARK, _BROKEN = "_mark", "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _BROKEN,
}


def parse_json_fields(text: Column | str, field_names: Sequence[str]) -> Column:
    """Parse the text wrapped in an array between two sentinels, for `extract_single_object`.

    A sentinel contains no `|`, so the input cannot spoof one. The sentinels are parsed as the first
    and third elements only if the text was exactly one JSON value.
    """
    tagged = regexp_replace(text, _NEXT_SCALAR, '$1"$2|$3"')
    sentinel = json.dumps({_MARK: _MARK})
    wrapped = concat(
        lit('{"items":[' + sentinel + ","), tagged, lit("," + sentinel + "]}")
    )
    item_schema = schema_of(**dict.fromkeys([*field_names, _MARK], TEXT))
    return from_json(
        wrapped,
        schema_of(items=ArrayType(item_schema), **{_BROKEN: TEXT}),
        _STRICT_JSON_OPTIONS,
    )


def extract_single_object(parsed: Column) -> Column:
    """Return the tagged top-level members, or null unless the text was exactly one JSON object.

    Field names are case-sensitive. For duplicate names, the last value is used.
    """
    first, record, third = (get(parsed["items"], i) for i in range(3))
    # Spark keeps parsing after an error in a nested value and only flags the record as corrupt.
    is_valid = (
        parsed[_BROKEN].isNull() & (first[_MARK] == _MARK) & (third[_MARK] == _MARK)
    )
    return when(is_valid, record)


def number_text(member: Column) -> Column:
    """Extract a tagged member's quoted or unquoted number as a string; booleans map to 1 and 0."""
    quoted_number = regexp_substr(substr(member, lit(2)), lit(rf"\A{_NUMBER}\z"))
    return (
        when(member == "true|", "1")
        .when(member == "false|", "0")
        .when(member.startswith("|"), quoted_number)
        .when(member.endswith("|"), substring_index(member, "|", 1))
    )


def real_value(number: Column) -> Column:
    """Cast a JSON number to a double, or null on overflow."""
    return finite_or_null(number.try_cast("double"))


def whole_value(number: Column) -> Column:
    """Cast a JSON number to a long, or null if it has a fractional part or is out of range.

    `30.0` and `3e2` count as integers. The check uses the digit string to avoid rounding errors.
    """
    lowercase = lower(number)
    mantissa = substring_index(lowercase, "e", 1)
    exponent = when(mantissa == number, "0").otherwise(
        substring_index(lowercase, "e", -1)
    )
    trimmed_digits = rtrim(replace(mantissa, lit(".")), lit("0"))
    scale = length(trimmed_digits) - length(substring_index(mantissa, ".", 1))
    is_integer = exponent.try_cast("int") >= scale
    return coalesce(
        number.try_cast("long"),
        when(trimmed_digits.isin("", "-"), 0),
        when(is_integer, number.try_cast("decimal(38,0)").try_cast("long")),
    )
