"""Per-user payment and listening totals.

Every total is a sum of per-row values; the two counts are sums of 0/1 indicators. Sums ignore
nulls and can be re-aggregated, so the same definition works for full tables, single days, monthly
batches and streams. Partial aggregation also reduces hot keys before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.reshape import union_all
from lapsewatch.schemas import TOTALS


def extract_payment_activity(transactions: DataFrame) -> DataFrame:
    """Map each transaction to its user, `day` and contribution to the payment totals."""
    return transactions.selectExpr(
        "msno",
        "transaction_date AS day",
        "bigint(transaction_date IS NOT NULL) AS transaction_count",
        "bigint(payment_plan_days) AS total_plan_days",
        "actual_amount_paid AS total_amount_paid",
    )


def extract_listening_activity(logs: DataFrame) -> DataFrame:
    """Map each log row to its user, `day` and contribution to the listening totals."""
    return logs.selectExpr(
        "msno",
        "log_date AS day",
        "bigint(num_100) AS total_songs_completed",
        "bigint(num_985) AS total_songs_985_completed",
        "total_secs AS total_secs_played",
        "bigint(num_unq) AS total_unique_songs",
        "bigint(log_date IS NOT NULL) AS listening_day_count",
    )


def union_activity(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Union payment and listening activity, filling missing columns with nulls."""
    return union_all(
        [extract_payment_activity(transactions), extract_listening_activity(logs)]
    )


def total_agg_exprs(activity: DataFrame) -> list[Column]:
    """Return a sum expression for each `TOTALS` column present in `activity`."""
    return [F.sum(name).alias(name) for name in TOTALS if name in activity.columns]


def aggregate_activity(activity: DataFrame, *keys: str) -> DataFrame:
    """Sum activity by user and any additional grouping keys."""
    return activity.groupBy("msno", *keys).agg(*total_agg_exprs(activity))


def compute_payment_totals(transactions: DataFrame) -> DataFrame:
    """Compute dated transaction count, plan days and amount paid per user; null keys form one group."""
    return aggregate_activity(extract_payment_activity(transactions))


def compute_listening_totals(logs: DataFrame) -> DataFrame:
    """Compute song counts, seconds played and dated row count per user; null keys form one group."""
    return aggregate_activity(extract_listening_activity(logs))


def user_totals(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute all eight per-user totals in one shuffle; a table's totals are null for absent users."""
    return aggregate_activity(union_activity(transactions, logs))
