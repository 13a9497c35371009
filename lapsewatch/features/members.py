"""Clean member profiles for modelling and segment them for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lapsewatch.functions.cleaning import GENDERS, cleaned_age, cleaned_gender
from lapsewatch.functions.numbers import flag, integer_divide
from lapsewatch.operators.roc import CLASS_COUNT_COLUMNS
from lapsewatch.operators.skew import count_duplicates

SEGMENT_DIMENSIONS = ("city", "age_band", "gender")
UNKNOWN = "unknown"


def member_features() -> list[Column]:
    """Return the member feature columns: cleaned age and one-hot encoded gender."""
    gender_flags = (
        flag(col("gender") == gender).alias(f"is_{gender}") for gender in GENDERS
    )
    return [cleaned_age().alias("age_cleaned"), *gender_flags]


def clean_members(members: DataFrame) -> DataFrame:
    """Null out age outliers and unrecognised gender values, and one-hot encode gender."""
    age, *gender_flags = member_features()
    return members.select(
        "msno", "city", age, cleaned_gender().alias("gender_cleaned"), *gender_flags
    )


def count_classes_by_segment(class_counts: DataFrame, members: DataFrame) -> DataFrame:
    """Return each user's `positives` and `negatives` by city, age band and gender (as strings).

    Counts are multiplied by the number of member rows the user has in that segment. Missing or
    invalid values become `UNKNOWN`, as do all dimensions for users without a member row.
    """
    profiles = count_duplicates(
        members.select(
            "msno",
            col("city").cast("string"),
            (integer_divide(cleaned_age(), 10) * 10).cast("string").alias("age_band"),
            cleaned_gender().alias("gender"),
        )
    )
    return class_counts.join(profiles, "msno", "left").select(
        "msno",
        *(coalesce(name, lit(UNKNOWN)).alias(name) for name in SEGMENT_DIMENSIONS),
        *(
            (col(name) * coalesce("copies", lit(1))).alias(name)
            for name in CLASS_COUNT_COLUMNS
        ),
    )
