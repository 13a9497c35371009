"""Data quality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.quality.keys import (
    heavy_accounts,
    compute_key_overlap,
    find_duplicate_keys,
)
from lapsewatch.quality.rules import check_raw_tables, reconcile_labels
from lapsewatch.sources.raw import read_raw, read_table


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose duplicate label or member rows cause join fan-out in the feature table."""
    labels = read_table(spark, data_dir, "train_labels")
    return find_duplicate_keys(labels, read_table(spark, data_dir, "members"))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap of user keys across the four raw tables."""
    return compute_key_overlap(read_raw(spark, data_dir))


def raw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each data quality rule the feature job relies on."""
    return check_raw_tables(read_raw(spark, data_dir))


def label_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the provided labels with labels derived from transactions."""
    labels = read_table(spark, data_dir, "train_labels")
    return reconcile_labels(labels, read_table(spark, data_dir, "user_transactions"))


def heavy_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as shared accounts, with at least 0.5% of an activity table's rows."""
    table_names = ("user_logs", "user_transactions", "play_events")
    return heavy_accounts(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
