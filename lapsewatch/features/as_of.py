"""Point-in-time totals for backfills and leakage-free training sets.

Activity is aggregated by user and period, then accumulated with a per-user window. This avoids
rescanning history for each snapshot and limits each window partition to one row per period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, when

from lapsewatch.features.history import (
    aggregate_activity,
    union_activity,
    total_agg_exprs,
)
from lapsewatch.features.subscriptions import (
    TRAINING_CUTOFF,
    label_expiries,
    filter_purchases,
)
from lapsewatch.functions.dates import is_valid_day_until, to_month_key
from lapsewatch.operators.reshape import union_all
from lapsewatch.schemas import TOTALS


def _get_activity_until(
    transactions: DataFrame, logs: DataFrame, cutoff: int
) -> DataFrame:
    is_valid = col("msno").isNotNull() & is_valid_day_until("day", cutoff)
    return union_activity(transactions, logs).filter(is_valid)


def _cumulative_sums(window: WindowSpec) -> list[Column]:
    return [F.sum(name).over(window).alias(name) for name in TOTALS]


def compute_month_end_totals(
    transactions: DataFrame, logs: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Compute cumulative month-end totals for `months` (yyyyMM), from each user's first activity on."""
    months = sorted(set(months))
    first_snapshot_month = coalesce(
        *(when(to_month_key("day") <= month, month) for month in months)
    )
    activity = _get_activity_until(transactions, logs, months[-1] * 100 + 31)
    user_window = Window.partitionBy("msno").orderBy("since")
    running_totals = aggregate_activity(
        activity.withColumn("since", first_snapshot_month), "since"
    ).select(
        "msno",
        "since",
        lead("since", default=months[-1] + 1).over(user_window).alias("next_change"),
        *_cumulative_sums(
            user_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return (
        running_totals.withColumn("snapshot_month", explode(lit(months)))
        .filter("snapshot_month >= since AND snapshot_month < next_change")
        .select("snapshot_month", "msno", *TOTALS)
    )


def compute_totals_before_expiry(
    transactions: DataFrame, logs: DataFrame, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Return each expiry up to `cutoff` with its churn label and totals from strictly earlier days.

    Expiries are unioned with the activity, so labelling reuses the partitioning of the cumulative
    sums and needs no join or extra shuffle.
    """
    activity = _get_activity_until(transactions, logs, cutoff)
    expiries = filter_purchases(transactions).selectExpr(
        "msno", "expire_date AS day", "transaction_date"
    )
    preceding_window = (
        Window.partitionBy("msno")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expiry_totals = (
        union_all([activity, expiries])
        .groupBy("msno", "day")
        .agg(
            F.min("transaction_date").alias("transaction_date"),
            *total_agg_exprs(activity),
        )
        .select("msno", "day", "transaction_date", *_cumulative_sums(preceding_window))
        .filter("transaction_date IS NOT NULL")
        .withColumnRenamed("day", "expire_date")
    )
    return label_expiries(expiry_totals, cutoff).select(
        "msno", "expire_date", "is_churn", *TOTALS
    )
