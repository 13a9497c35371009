"""Reports on logged scores and scoring requests, read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.evaluation.bootstrap import compute_auc_intervals
from lapsewatch.evaluation.comparisons import (
    compute_daily_auc,
    compute_segment_auc,
    compare_models,
)
from lapsewatch.evaluation.curves import (
    compute_calibration_bins,
    evaluate_thresholds,
    compute_lift_by_decile,
    recalibrate,
    compute_roc_points,
)
from lapsewatch.evaluation.drift import compute_daily_drift
from lapsewatch.evaluation.retention import (
    rank_at_risk_users_by_city,
    get_upcoming_renewals,
)
from lapsewatch.evaluation.scores import score_outcomes
from lapsewatch.features.subscriptions import count_user_classes
from lapsewatch.features.table import build_materialized_features
from lapsewatch.modeling.requests import VALID, deduplicate_requests, validate_requests
from lapsewatch.operators.roc import exact_auc
from lapsewatch.sources.raw import read_raw, read_table

# The last day before the membership expiry month that the logged scores cover.
CAMPAIGN_DAY = 20170131


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    class_counts_df = count_user_classes(read_table(spark, data_dir, "train_labels"))
    return score_outcomes(read_table(spark, data_dir, "score_log"), class_counts_df)


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each logged model."""
    return exact_auc(_outcomes(spark, data_dir), ["run_id"])


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's AUC to separate real gains from noise."""
    return compute_auc_intervals(_outcomes(spark, data_dir))


def daily_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's approximate AUC per scoring day."""
    return compute_daily_auc(_outcomes(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each model."""
    return compute_roc_points(_outcomes(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's classification metrics at the serving and best-F1 thresholds."""
    return evaluate_thresholds(_outcomes(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with observed churn, since class weights inflate predicted probabilities."""
    return compute_calibration_bins(_outcomes(spark, data_dir))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monotonic mapping from each model's scores to calibrated churn probabilities."""
    return recalibrate(_outcomes(spark, data_dir))


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lift and the churners a campaign captures per score decile, starting from the top."""
    return compute_lift_by_decile(_outcomes(spark, data_dir))


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC by city, age band and gender."""
    table_names = ("score_log", "train_labels", "members")
    return compute_segment_auc(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the same users to inform promotion decisions."""
    scores_df = read_table(spark, data_dir, "score_log")
    return compare_models(scores_df, read_table(spark, data_dir, "train_labels"))


def top_risk_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk users in each city for retention offers."""
    scores_df = read_table(spark, data_dir, "score_log")
    return rank_at_risk_users_by_city(scores_df, read_table(spark, data_dir, "members"))


def renewals_due(
    spark: SparkSession, data_dir: str, today: int = CAMPAIGN_DAY
) -> DataFrame:
    """Return memberships that are about to expire, with their churn score and revenue at risk."""
    transactions_df = read_table(spark, data_dir, "user_transactions")
    return get_upcoming_renewals(
        transactions_df, read_table(spark, data_dir, "score_log"), today
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feature drift between scoring requests and the training table."""
    requests_df = validate_requests(
        deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    )
    features_df = build_materialized_features(read_raw(spark, data_dir))
    return compute_daily_drift(features_df, requests_df.filter(col("status") == VALID))
