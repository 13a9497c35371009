"""Feature and label tables computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features.as_of import compute_totals_before_expiry
from lapsewatch.features.history import compute_listening_totals, compute_payment_totals
from lapsewatch.features.listening import compute_recent_engagement
from lapsewatch.features.members import clean_members
from lapsewatch.features.subscriptions import (
    TRAINING_CUTOFF,
    build_membership_spells,
    compute_payment_features,
)
from lapsewatch.features.table import build_features, filter_history_until
from lapsewatch.sources.raw import read_raw, read_table


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-user feature table without writing it to storage."""
    return build_features(read_raw(spark, data_dir))


def features_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Build the feature table from history up to `cutoff` to prevent data leakage."""
    return build_features(filter_history_until(read_raw(spark, data_dir), cutoff))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment totals for every user with transactions."""
    return compute_payment_totals(read_table(spark, data_dir, "user_transactions"))


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening totals for every user in the log."""
    return compute_listening_totals(read_table(spark, data_dir, "user_logs"))


def member_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all member rows with age and gender cleaned."""
    return clean_members(read_table(spark, data_dir, "members"))


def subscription_habit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user renewal, cancellation and discount features as of the training cutoff."""
    return compute_payment_features(read_table(spark, data_dir, "user_transactions"))


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's continuous membership spells and the gaps between them."""
    return build_membership_spells(read_table(spark, data_dir, "user_transactions"))


def recent_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled user's engagement in the 7, 30 and 90 days up to the training cutoff."""
    labels = read_table(spark, data_dir, "train_labels")
    return compute_recent_engagement(
        labels, read_table(spark, data_dir, "user_logs"), TRAINING_CUTOFF
    )


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per past expiry, with features computed from earlier days only."""
    transactions = read_table(spark, data_dir, "user_transactions")
    return compute_totals_before_expiry(
        transactions, read_table(spark, data_dir, "user_logs")
    )
