"""Validate JSON scoring requests against the record schema and score them with a model.

Both steps are plain projections, so they work on batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode_outer,
    isnull,
    transform,
    when,
)

from lapsewatch.functions.json_records import (
    number_text,
    parse_json_fields,
    real_value,
    extract_single_object,
    whole_value,
)
from lapsewatch.modeling.model import ChurnModel
from lapsewatch.schemas import FEATURES, FLOAT_FEATURES, REQUIRED_FEATURES

VALID = "valid"
INVALID = "invalid"
MALFORMED = "malformed"
SCORED = "scored"
SKIPPED = "skipped"
REJECTED = "rejected"

_INTEGER_FEATURES = tuple(name for name in FEATURES if name not in FLOAT_FEATURES)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests. They are exact duplicates, so they are combined map-side."""
    return requests.distinct()


def _pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator so that predicate pushdown does not re-evaluate it."""
    return explode_outer(array(value))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `status`, plus `bad_fields` for invalid bodies and the parsed features for valid ones.

    A body must be a single JSON object. A feature may be a number, a numeric string or a boolean;
    only the gender flags are required.
    """
    record = col("record")

    def extract_numeric_strings(names: tuple[str, ...]) -> Column:
        return transform(array(*(f"record.{name}" for name in names)), number_text)

    values = {name: col("wholes")[i] for i, name in enumerate(_INTEGER_FEATURES)}
    values |= {name: col("reals")[i] for i, name in enumerate(FLOAT_FEATURES)}

    def is_invalid(name: str) -> Column:
        is_unparsed = values[name].isNull()
        return (
            is_unparsed
            if name in REQUIRED_FEATURES
            else is_unparsed & record[name].isNotNull()
        )

    invalid_fields = concat_ws(
        ",", *(when(is_invalid(name), name) for name in sorted(FEATURES))
    )
    status = (
        when(record.isNull(), MALFORMED)
        .when(col("failing") != "", INVALID)
        .otherwise(VALID)
    )
    is_valid = col("status") == VALID
    return (
        requests.withColumn(
            "parsed", _pushdown_barrier(parse_json_fields("body", FEATURES))
        )
        .withColumn("record", _pushdown_barrier(extract_single_object(col("parsed"))))
        .withColumn(
            "wholes",
            _pushdown_barrier(
                transform(extract_numeric_strings(_INTEGER_FEATURES), whole_value)
            ),
        )
        .withColumn(
            "reals",
            _pushdown_barrier(
                transform(extract_numeric_strings(FLOAT_FEATURES), real_value)
            ),
        )
        .withColumn("failing", invalid_fields)
        .withColumn("status", status)
        .select(
            *requests.columns,
            "status",
            when(col("status") == INVALID, col("failing")).alias("bad_fields"),
            *(when(is_valid, values[name]).alias(name) for name in FEATURES),
        )
    )


def clear_valid_bodies(validated_df: DataFrame) -> DataFrame:
    """Null out the bodies of valid requests before storage; only quarantined requests need them."""
    return validated_df.withColumn("body", when(col("status") != VALID, col("body")))


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their body and rejection reason."""
    return validated_df.filter(col("status") != VALID).selectExpr(
        "request_id", "received_at", "body", "status AS reason", "bad_fields"
    )


def score_status() -> Column:
    """Return `skipped` if a missing feature left the probability null, otherwise `scored`."""
    return when(isnull("probability"), SKIPPED).otherwise(SCORED)


def score_requests(validated_df: DataFrame, model: ChurnModel) -> DataFrame:
    """Return one response per request: `scored`, `skipped` for a missing feature, or `rejected`."""
    is_valid = col("status") == VALID
    return model.score(validated_df).select(
        "request_id",
        "received_at",
        when(is_valid, score_status()).otherwise(REJECTED).alias("status"),
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("probability", "prediction")
        ),
    )
