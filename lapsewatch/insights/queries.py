"""Feature, churn and listening reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features.subscriptions import derive_labels
from lapsewatch.features.table import build_materialized_features
from lapsewatch.insights.churn_rates import (
    compute_churn_by_cohort,
    compute_churn_by_plan,
    compute_churn_by_segment,
    compute_survival_curves,
)
from lapsewatch.insights.feature_stats import (
    compute_univariate_auc,
    compute_churn_by_decile,
    correlate_columns,
    profile_features,
)
from lapsewatch.insights.usage import (
    estimate_active_users,
    aggregate_listening_before_expiry,
    aggregate_listening_by_plan,
    estimate_monthly_percentiles,
    estimate_distinct_songs,
)
from lapsewatch.schemas import FEATURES
from lapsewatch.sources.raw import read_raw, read_table


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing counts and summary statistics for each feature by churn label."""
    return profile_features(build_materialized_features(read_raw(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations among the features and the label, to detect redundancy or leakage."""
    return correlate_columns(
        build_materialized_features(read_raw(spark, data_dir)), [*FEATURES, "is_churn"]
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC AUC of each feature as a standalone churn predictor."""
    return compute_univariate_auc(
        build_materialized_features(read_raw(spark, data_dir))
    )


def churn_by_engagement_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rates by decile of each engagement feature."""
    return compute_churn_by_decile(
        build_materialized_features(read_raw(spark, data_dir))
    )


def segment_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rates by city, age band and gender, with subtotals."""
    labels_df = read_table(spark, data_dir, "train_labels")
    return compute_churn_by_segment(labels_df, read_table(spark, data_dir, "members"))


def plan_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rates at expiry by plan type and auto-renewal status."""
    return compute_churn_by_plan(read_table(spark, data_dir, "user_transactions"))


def cohort_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly churn rates for each cohort of first-time payers."""
    return compute_churn_by_cohort(read_table(spark, data_dir, "user_transactions"))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return membership survival curves for new and returning subscribers."""
    return compute_survival_curves(read_table(spark, data_dir, "user_transactions"))


def usage_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly listening totals for paying, lapsed and never-paying users."""
    logs_df = read_table(spark, data_dir, "user_logs")
    return aggregate_listening_by_plan(
        logs_df, read_table(spark, data_dir, "user_transactions")
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return estimate_active_users(read_table(spark, data_dir, "user_logs"))


def usage_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of daily listening, for setting outlier thresholds."""
    return estimate_monthly_percentiles(read_table(spark, data_dir, "user_logs"))


def unique_songs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct songs per user; summing the daily unique counts would overcount."""
    return estimate_distinct_songs(read_table(spark, data_dir, "play_events"))


def usage_before_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening activity for each of the 60 days before expiry, by churn label."""
    expiries_df = derive_labels(read_table(spark, data_dir, "user_transactions"))
    return aggregate_listening_before_expiry(
        expiries_df, read_table(spark, data_dir, "user_logs")
    )
