"""Build the feature table, with one row per label row and matching member row.

Neither labels nor members are unique by user, so joining them directly would fan out. To avoid
skew, both are first deduplicated with a `copies` count, leaving only a few rows per join key. The
duplicates are expanded again in the last step.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, explode_outer, struct

from lapsewatch.features.history import user_totals
from lapsewatch.features.members import member_features
from lapsewatch.functions.dates import is_valid_day_until
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.skew import count_duplicates, expand_duplicates
from lapsewatch.schemas import FEATURE_TABLE_COLUMNS
from lapsewatch.session import materialize
from lapsewatch.sources.raw import RawTables


def count_distinct_profiles(members: DataFrame) -> DataFrame:
    """Return distinct cleaned profiles with their `copies` count, at most a few hundred per user."""
    return count_duplicates(members.select("msno", *member_features()))


def _join_labels_with_profiles(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Left join each user's distinct labels to their distinct profiles, multiplying the `copies`."""
    labels_and_profiles = union_all(
        [
            labels.select("msno", struct("is_churn").alias("label")),
            members.filter("msno IS NOT NULL").select(
                "msno", struct(*member_features()).alias("profile")
            ),
        ]
    )
    collect_exprs = (
        collect_list(col(name).withField("copies", col("copies"))).alias(name)
        for name in ("label", "profile")
    )
    return (
        count_duplicates(labels_and_profiles)
        .groupBy("msno")
        .agg(*collect_exprs)
        .withColumn("label", explode("label"))
        .withColumn("profile", explode_outer("profile"))
        .selectExpr(
            "msno",
            "label.is_churn",
            "profile.age_cleaned",
            "coalesce(profile.is_male, 0) AS is_male",
            "coalesce(profile.is_female, 0) AS is_female",
            "label.copies * coalesce(profile.copies, 1) AS copies",
        )
    )


def _assemble_numbered_features(
    labels: DataFrame, members: DataFrame, totals: DataFrame
) -> DataFrame:
    distinct_features = _join_labels_with_profiles(labels, members).join(
        totals, "msno", "left"
    )
    return expand_duplicates(distinct_features, ["msno"]).select(
        *FEATURE_TABLE_COLUMNS, "copy_no"
    )


def build_features_from_totals(
    labels: DataFrame, members: DataFrame, totals: DataFrame
) -> DataFrame:
    """Build the feature table from per-user totals. Gender flags are 0 if there is no member row."""
    return _assemble_numbered_features(labels, members, totals).drop("copy_no")


def build_numbered_features(raw: RawTables) -> DataFrame:
    """Build the feature table with a `copy_no` column that distinguishes duplicate rows."""
    totals = user_totals(raw.user_transactions, raw.user_logs)
    return _assemble_numbered_features(raw.train_labels, raw.members, totals)


def build_features(raw: RawTables) -> DataFrame:
    """Build the feature table. Users missing from a history table get null totals for it, not zeros."""
    return build_numbered_features(raw).drop("copy_no")


def build_materialized_features(raw: RawTables) -> DataFrame:
    """Build and materialize the feature table for plans that shuffle on feature values.

    Floating-point sums can differ in the last digit when a task is retried. The affected row would
    then hash to a different partition and be duplicated or lost.
    """
    return materialize(build_features(raw))


def filter_history_until(raw: RawTables, cutoff: int) -> RawTables:
    """Keep only transactions and logs with a valid date on or before `cutoff` (yyyyMMdd)."""
    transaction_filter = is_valid_day_until("transaction_date", cutoff)
    return replace(
        raw,
        user_transactions=raw.user_transactions.filter(transaction_filter),
        user_logs=raw.user_logs.filter(is_valid_day_until("log_date", cutoff)),
    )


def filter_history_between(
    raw: RawTables, after: int | None, until: int | None
) -> RawTables:
    """Keep only transactions and logs dated in (`after`, `until`]; None leaves that end unbounded.

    Dates are compared as integers with nulls ordered first, so consecutive periods cover every row.
    """

    def filter_period(df: DataFrame, date_col: str) -> DataFrame:
        day = col(date_col)
        df = df if after is None else df.filter(day > after)
        return df if until is None else df.filter(day.isNull() | (day <= until))

    return replace(
        raw,
        user_transactions=filter_period(raw.user_transactions, "transaction_date"),
        user_logs=filter_period(raw.user_logs, "log_date"),
    )
