"""Data quality rules for the raw tables, and reconciliation of the provided labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    max_by,
    shiftright,
    when,
)

from lapsewatch.features.subscriptions import (
    TRAINING_CUTOFF,
    derive_labels,
    deduplicate_labels,
)
from lapsewatch.functions.cleaning import cleaned_age, cleaned_gender, is_labelled
from lapsewatch.functions.dates import is_valid_day
from lapsewatch.functions.numbers import bit_mask, finite_or_null, sum_or_zero
from lapsewatch.operators.reshape import stack, union_all
from lapsewatch.sources.raw import RawTables

SECONDS_PER_DAY = 86_400


def _unpivot_violations(pass_counts: DataFrame) -> DataFrame:
    """Unpivot a single row of `n_rows` and per-rule pass counts into violation counts by rule."""
    columns_by_rule = {
        rule: {"n_rows": "n_rows", "n_violations": col("n_rows") - col(rule)}
        for rule in pass_counts.columns
        if rule != "n_rows"
    }
    return pass_counts.select(stack("rule_name", columns_by_rule))


def _rule_pass_counts(rules: Mapping[str, Column]) -> list[Column]:
    pass_counts = (count_if(condition).alias(rule) for rule, condition in rules.items())
    return [count("*").alias("n_rows"), *pass_counts]


def check_rows(df: DataFrame, **rules: Column) -> DataFrame:
    """Count, in one pass, the rows for which each named condition is false or null."""
    return _unpivot_violations(df.agg(*_rule_pass_counts(rules)))


def check_log(logs: DataFrame) -> DataFrame:
    """Check the log's row-level rules and its grain (one row per user and date) in one scan.

    A user's adjacent dates are packed into a 64-bit bitmap, so the shuffle carries about one row
    per user and month instead of one per day.
    """
    rules = {
        "log_key": col("msno").isNotNull(),
        "log_date": is_valid_day("log_date"),
        "log_seconds": col("total_secs").between(0, SECONDS_PER_DAY),
    }
    has_grain_key = col("msno").isNotNull() & col("log_date").isNotNull()
    n_distinct_dates = bit_count(bit_or(when(has_grain_key, bit_mask(col("log_date")))))
    bucket_counts = logs.groupBy("msno", shiftright("log_date", 6).alias("word")).agg(
        *_rule_pass_counts(rules),
        coalesce(n_distinct_dates, count("*")).alias("log_grain"),
    )
    count_cols = ("n_rows", *rules, "log_grain")
    return _unpivot_violations(
        bucket_counts.agg(*(sum_or_zero(name).alias(name) for name in count_cols))
    )


def check_raw_tables(raw: RawTables) -> DataFrame:
    """Return the table row count and violation count for each of the ten rules."""
    label_results = check_rows(raw.train_labels, label=is_labelled())
    member_results = check_rows(
        raw.members, age=cleaned_age().isNotNull(), gender=cleaned_gender().isNotNull()
    )
    transaction_results = check_rows(
        raw.user_transactions,
        transaction_key=col("msno").isNotNull(),
        transaction_dates=is_valid_day("transaction_date")
        & is_valid_day("membership_expire_date"),
        transaction_amount=finite_or_null("actual_amount_paid") >= 0,
    )
    return union_all(
        [label_results, member_results, transaction_results, check_log(raw.user_logs)]
    )


def reconcile_labels(
    labels: DataFrame, transactions: DataFrame, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Compare provided labels with those derived from each user's last expiry in `cutoff`'s month."""
    # A transaction that expired before the month can neither expire in it nor renew one that does.
    recent_transactions = transactions.filter(
        col("membership_expire_date") > cutoff // 100 * 100
    )
    derived_labels = (
        derive_labels(recent_transactions, cutoff)
        .groupBy("msno")
        .agg(
            max_by("is_churn", "expire_date").alias("derived_label"),
            F.max("expire_date").alias("expire_date"),
        )
    )
    match_status = (
        when(isnull("derived_label"), "given_only")
        .when(isnull("given_label"), "derived_only")
        .when(col("given_label") == col("derived_label"), "agree")
        .otherwise("differ")
    )
    given_labels = deduplicate_labels(labels).withColumnRenamed(
        "is_churn", "given_label"
    )
    return given_labels.join(derived_labels, "msno", "full").withColumn(
        "verdict", match_status
    )
