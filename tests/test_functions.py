"""Test date parsing, hash-based sampling and request validation against plain Python."""

import datetime
import json
import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr

from lapsewatch.functions.dates import as_date, date_literal, to_day_key, is_valid_day
from lapsewatch.functions.hashing import hash_to_uniform
from lapsewatch.modeling.requests import validate_requests
from lapsewatch.schemas import FEATURES, FLOAT_FEATURES, REQUIRED_FEATURES
from tests.hostile import EDGE_CASE_DATES, START
from tests.support import make_table_df, make_df, to_tuples

JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")

# These values and payloads, including the malformed ones, are synthetic test data.
JSON_VALUES = [
    *(
        "30",
        "30.0",
        "3e2",
        "3E+2",
        "300e-1",
        "305e-1",
        "0.5",
        "-0",
        "-0.0",
        "0e999",
        "1e400",
    ),
    *("1e-400", "9223372036854775807", "9223372036854775808", "-9223372036854775808"),
    *(
        "9007199254740993.0",
        "1.00000000000000000001",
        "9.223372036854775807e18",
        "1e19",
    ),
    *(
        "true",
        "false",
        "null",
        '"7"',
        '"7.0"',
        '" 7"',
        '"+7"',
        '"07"',
        '"7\\n"',
        '"\\u0037"',
    ),
    *(
        '"true"',
        '"null"',
        '""',
        '"NaN"',
        '"7|"',
        '"|7"',
        "[7]",
        '["7"]',
        '{"is_male":1}',
    ),
    *("NaN", "Infinity", "07", "+7", "7.", ".5", "'7'", "tru", "7 7", "0x7"),
]
GENDER_FLAGS_JSON = '"is_male":0,"is_female":1'
JSON_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "{}",
        f"[{{{GENDER_FLAGS_JSON}}}]",
        f"{{{GENDER_FLAGS_JSON}",
    ),
    *(
        f" \t\r\n{{ {GENDER_FLAGS_JSON} }}\n",
        f"{{{GENDER_FLAGS_JSON}}}x",
        f"{{{GENDER_FLAGS_JSON}}}{{}}",
        f"{{{GENDER_FLAGS_JSON}}},{{}}",
    ),
    *(
        f"{{{GENDER_FLAGS_JSON},}}",
        f"{{{GENDER_FLAGS_JSON}}}]",
        f"\ufeff{{{GENDER_FLAGS_JSON}}}",
        f"{{{GENDER_FLAGS_JSON}}}\x00",
    ),
    *(
        f'{{}}],"items":[{{"_mark":"_mark"}},{{{GENDER_FLAGS_JSON}}}',
        f'{{"age_cleaned":["7"-],{GENDER_FLAGS_JSON}}}',
    ),
    *(
        f'{{{GENDER_FLAGS_JSON}}},{{"_mark":"_mark"}}',
        f'{{{GENDER_FLAGS_JSON},"is_male":null}}',
        f"{{{GENDER_FLAGS_JSON}/**/}}",
    ),
    *(
        f'{{"is_male":"x",{GENDER_FLAGS_JSON}}}',
        '{"IS_MALE":1,"is_female":0}',
        f'{{"user":{{{GENDER_FLAGS_JSON}}}}}',
    ),
    '{"is_m\\u0061le":1,"is_female":0}',
    f'{{"note":"a\\":1,\\\\","more":[{{"age_cleaned":"x"}},"b:2"],{GENDER_FLAGS_JSON}}}',
    f'{{"note":"line\nbreak",{GENDER_FLAGS_JSON}}}',
    json.dumps({"note": '"x\\' * 20_000, "is_male": 1, "is_female": 0}),
    json.dumps({"list": list(range(10_000)), "is_male": 1, "is_female": 0}),
]


def parse_date_or_none(day_key):
    try:
        day = datetime.date(day_key // 10000, day_key // 100 % 100, day_key % 100)
    except (TypeError, ValueError):
        return None
    return day if day.year >= 1000 else None


def refuse(constant):
    raise ValueError(constant)


def typed(feature, value):
    """Cast a JSON value to the feature's numeric type, or return None if it is invalid."""
    if isinstance(value, bool) or (
        isinstance(value, str) and JSON_NUMBER.fullmatch(value)
    ):
        value = Decimal(value)
    if not isinstance(value, Decimal):
        return None
    if feature in FLOAT_FEATURES:
        return float(value) if math.isfinite(value) else None
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None


def verdict(payload):
    null_features = [None] * len(FEATURES)
    try:
        record = json.loads(
            payload, parse_int=Decimal, parse_float=Decimal, parse_constant=refuse
        )
    except (TypeError, ValueError):
        record = None
    if not isinstance(record, dict):
        return "malformed", None, *null_features
    values = {name: typed(name, record.get(name)) for name in FEATURES}
    fields_to_check = [
        name
        for name in FEATURES
        if name in REQUIRED_FEATURES or record.get(name) is not None
    ]
    invalid_fields = sorted(name for name in fields_to_check if values[name] is None)
    return (
        ("invalid", ",".join(invalid_fields), *null_features)
        if invalid_fields
        else ("valid", None, *values.values())
    )


def mutate_payload(payload, rng):
    pos = rng.randrange(len(payload))
    return (
        payload[:pos]
        + rng.choice(["", *'"\\{}[]:,.e-0 |n'])
        + payload[pos + rng.randrange(2) :]
    )


def test_day_key_parsing_matches_python_datetime(spark):
    years = (1900, 2000, 2016, 2017)
    day_keys = EDGE_CASE_DATES + [
        year * 10000 + mmdd for year in years for mmdd in range(1400)
    ]
    days_df = make_df(spark, "n int", [(n,) for n in day_keys])
    parsed_df = days_df.select(
        "n", is_valid_day("n"), as_date("n"), to_day_key(as_date("n"))
    )
    assert to_tuples(parsed_df) == [
        (
            n,
            bool(parse_date_or_none(n)),
            parse_date_or_none(n),
            parse_date_or_none(n) and n,
        )
        for n in day_keys
    ]


def test_date_literal_rejects_invalid_date(spark):
    with pytest.raises(ValueError):
        date_literal(20170229)


def test_hash_samples_are_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        *(hash_to_uniform(seed, "id").alias(f"d{seed}") for seed in (1, 2))
    )
    summary_df = samples_df.agg(F.min("d1"), F.max("d1"), avg("d1"), corr("d1", "d2"))
    min_value, max_value, mean, correlation = summary_df.first()
    assert 0 <= min_value < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.03)


def test_request_validation_matches_strict_json_parser(spark):
    rng = random.Random(3)
    base_payloads = [
        f'{{"{name}": {value}, {GENDER_FLAGS_JSON}}}'
        for name in ("age_cleaned", "total_amount_paid", "unknown")
        for value in JSON_VALUES
    ]
    payloads = [
        *JSON_PAYLOADS,
        *base_payloads,
        *(mutate_payload(payload, rng) for payload in base_payloads * 30),
    ]
    requests_df = make_table_df(
        spark,
        "score_requests",
        [(n, START, payload) for n, payload in enumerate(payloads)],
    )
    validated_rows = to_tuples(
        validate_requests(requests_df).drop("request_id", "received_at")
    )
    assert len(validated_rows) == len(payloads)
    assert [row for row in validated_rows if row[1:] != verdict(row[0])] == []


def test_valid_json_is_rejected_only_beyond_parser_limits(spark):
    def build_payloads(depth, n_digits, name_length):
        nested = "[" * depth + "]" * depth
        number = f"[{'7' * n_digits}]"
        fields = [f'"x": {nested}', f'"x": {number}', f'"{"x" * name_length}": 1']
        return [f"{{{field}, {GENDER_FLAGS_JSON}}}" for field in fields]

    payloads = [
        *build_payloads(990, 1_000, 50_000),
        *build_payloads(1_100, 1_200, 60_000),
    ]
    requests_df = make_table_df(
        spark,
        "score_requests",
        [(n, START, payload) for n, payload in enumerate(payloads)],
    )
    statuses = [
        row.status
        for row in validate_requests(requests_df).orderBy("request_id").collect()
    ]
    assert statuses == ["valid"] * 3 + ["malformed"] * 3
