"""Derive churn labels, membership spells and payment features from transactions.

Purchases are always aggregated to one row per user and date before applying a per-user window, so
a window partition holds at most one row per calendar day regardless of transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    struct,
    when,
)

from lapsewatch.functions.cleaning import is_labelled, null_if_not_in
from lapsewatch.functions.dates import (
    as_date,
    date_literal,
    is_valid_day,
    is_valid_day_until,
)
from lapsewatch.functions.numbers import finite_or_null, flag, sum_or_zero

# A user has churned if they do not renew within this many days after expiry.
GRACE_DAYS = 30
# Last day of the history that the provided training labels are based on.
TRAINING_CUTOFF = 20170228


def _days_between(start_col: str, end_col: str) -> Column:
    return datediff(as_date(end_col), as_date(start_col))


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep non-cancellations with a user ID, valid dates and expiry on or after the transaction date."""
    return transactions.filter(
        col("msno").isNotNull()
        & ~col("is_cancel").eqNullSafe(1)
        & (col("membership_expire_date") >= col("transaction_date"))
        & is_valid_day("transaction_date")
        & is_valid_day("membership_expire_date")
    ).withColumnRenamed("membership_expire_date", "expire_date")


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one valid label per user, resolving conflicting labels to churn."""
    return (
        labels.filter(is_labelled())
        .groupBy("msno")
        .agg(F.max("is_churn").alias("is_churn"))
    )


def count_user_classes(labels: DataFrame) -> DataFrame:
    """Count each user's churn (`positives`) and non-churn (`negatives`) labels."""
    label = col("is_churn")
    return (
        labels.filter(is_labelled())
        .groupBy("msno")
        .agg(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
        )
    )


def get_earliest_purchases(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest `transaction_date` and any `extra_aggs` per user and expiry date."""
    earliest_date = F.min("transaction_date").alias("transaction_date")
    return purchases.groupBy("msno", "expire_date").agg(earliest_date, *extra_aggs)


def label_expiries(expiries: DataFrame, cutoff: int) -> DataFrame:
    """Add `is_churn` and the user's `first_purchase` date to each expiry up to `cutoff`.

    Expects one row per user and expiry date, as returned by `get_earliest_purchases`.
    `extended_on` is the date of the earliest purchase with a later expiry. The user has churned
    unless that date is on or before the end of the grace period.
    """
    user_window = Window.partitionBy("msno")
    earliest_date = F.min("transaction_date")
    later_expiry_window = user_window.orderBy(desc("expire_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_renewed = _days_between("expire_date", "extended_on") <= GRACE_DAYS
    return (
        expiries.withColumn("extended_on", earliest_date.over(later_expiry_window))
        .withColumn("first_purchase", earliest_date.over(user_window))
        .filter(col("expire_date") <= cutoff)
        .withColumn("is_churn", 1 - flag(is_renewed))
    )


def derive_labels(transactions: DataFrame, cutoff: int = TRAINING_CUTOFF) -> DataFrame:
    """Derive a churn label for each user and expiry date up to `cutoff`."""
    expiries = get_earliest_purchases(filter_purchases(transactions))
    return label_expiries(expiries, cutoff).select("msno", "expire_date", "is_churn")


def build_membership_spells(transactions: DataFrame) -> DataFrame:
    """Merge each user's purchases into spells; a gap longer than the grace period starts a new one."""
    daily_purchases = (
        filter_purchases(transactions)
        .groupBy("msno", "transaction_date")
        .agg(
            F.max("expire_date").alias("expire_date"),
            count("*").alias("n_purchases"),
            F.sum("actual_amount_paid").alias("amount_paid"),
        )
    )
    user_window = Window.partitionBy("msno").orderBy("transaction_date")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_spell_start = col("gap").isNull() | (col("gap") > GRACE_DAYS)
    return (
        daily_purchases.withColumn(
            "paid_until", F.max("expire_date").over(preceding_window)
        )
        .withColumn("gap", _days_between("paid_until", "transaction_date"))
        .withColumn(
            "spell_no", F.sum(flag(is_spell_start)).over(cumulative_window).cast("int")
        )
        .groupBy("msno", "spell_no")
        .agg(
            F.min("transaction_date").alias("start_date"),
            F.max("expire_date").alias("end_date"),
            F.sum("n_purchases").alias("n_purchases"),
            F.sum("amount_paid").alias("amount_paid"),
            F.max(when(is_spell_start, col("gap"))).alias("gap_days"),
        )
    )


def compute_payment_features(
    transactions: DataFrame, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Compute auto-renewal, cancellation, discount and latest-transaction features as of `cutoff`."""
    discount = finite_or_null("plan_list_price") - finite_or_null("actual_amount_paid")
    is_discounted = (col("is_cancel") == 0) & (discount > 0)
    latest = F.max(struct("transaction_date", "is_cancel", "membership_expire_date"))
    return (
        transactions.filter("msno IS NOT NULL")
        .filter(is_valid_day_until("transaction_date", cutoff))
        .groupBy("msno")
        .agg(
            count("*").alias("n_transactions"),
            count_if(col("is_cancel") == 1).alias("cancel_count"),
            avg(null_if_not_in("is_auto_renew", (0, 1))).alias("auto_renew_share"),
            sum_or_zero(when(is_discounted, discount)).alias("total_discount"),
            latest["transaction_date"].alias("last_transaction_date"),
            latest["is_cancel"].alias("last_is_cancel"),
            latest["membership_expire_date"].alias("last_expiry"),
        )
        .withColumn(
            "days_to_expiry", datediff(as_date("last_expiry"), date_literal(cutoff))
        )
        .drop("last_expiry")
    )
