"""Churn rates by segment, plan, cohort and membership tenure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    product,
    struct,
    when,
)

from lapsewatch.features.members import SEGMENT_DIMENSIONS, count_classes_by_segment
from lapsewatch.features.subscriptions import (
    TRAINING_CUTOFF,
    get_earliest_purchases,
    label_expiries,
    build_membership_spells,
    filter_purchases,
    count_user_classes,
)
from lapsewatch.functions.dates import as_date, date_literal, to_month_key
from lapsewatch.functions.numbers import safe_divide
from lapsewatch.operators.roc import class_sums


def compute_churn_by_segment(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Compute churn rates by city, age band and gender, with all subtotals labelled `all`.

    The cube runs over pre-aggregated segments rather than per-user rows.
    """
    user_segments = count_classes_by_segment(count_user_classes(labels), members)
    return (
        user_segments.groupBy(*SEGMENT_DIMENSIONS)
        .agg(*class_sums())
        .cube(*SEGMENT_DIMENSIONS)
        .agg(
            F.sum(col("positives") + col("negatives")).alias("n_rows"),
            F.sum("positives").alias("churners"),
        )
        .fillna("all", list(SEGMENT_DIMENSIONS))
        .withColumn("churn_rate", safe_divide("churners", "n_rows"))
    )


def compute_churn_by_plan(
    transactions: DataFrame, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Compute churn rates by the plan length and auto-renew flag of each expiry's latest purchase."""
    latest = F.max(struct("transaction_date", "payment_plan_days", "is_auto_renew"))
    return (
        label_expiries(
            get_earliest_purchases(
                filter_purchases(transactions), latest.alias("plan")
            ),
            cutoff,
        )
        .selectExpr(
            "plan.payment_plan_days AS plan_days", "plan.is_auto_renew", "is_churn"
        )
        .groupBy("plan_days", "is_auto_renew")
        .agg(count("*").alias("expiries"), F.sum("is_churn").alias("churned"))
        .withColumn("churn_rate", safe_divide("churned", "expiries"))
    )


def compute_churn_by_cohort(
    transactions: DataFrame, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Compute expiring users, churned users and churn rate by first-purchase month and expiry month."""
    return (
        label_expiries(get_earliest_purchases(filter_purchases(transactions)), cutoff)
        .groupBy(
            "msno",
            to_month_key("first_purchase").alias("cohort_month"),
            to_month_key("expire_date").alias("expire_month"),
        )
        .agg(F.max("is_churn").alias("is_churn"))
        .groupBy("cohort_month", "expire_month")
        .agg(count("*").alias("users_due"), F.sum("is_churn").alias("users_churned"))
        .withColumn("churn_rate", safe_divide("users_churned", "users_due"))
    )


def compute_survival_curves(
    transactions: DataFrame, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Compute Kaplan-Meier curves for first and return spells, censoring those active at `cutoff`.

    Each window partition holds one row per tenure in days, regardless of the number of spells.
    """
    has_ended = col("end_date") <= cutoff
    last_observed_date = least(as_date("end_date"), date_literal(cutoff))
    tenure_counts = (
        build_membership_spells(transactions)
        .filter(col("start_date") <= cutoff)
        .groupBy(
            when(col("spell_no") == 1, "first").otherwise("return").alias("spell_kind"),
            datediff(last_observed_date, as_date("start_date")).alias("tenure_days"),
        )
        .agg(
            count_if(has_ended).alias("churned"), count_if(~has_ended).alias("censored")
        )
    )
    kind_window = Window.partitionBy("spell_kind")
    at_risk = F.sum(col("churned") + col("censored")).over(
        kind_window.orderBy(desc("tenure_days"))
    )
    survival = product(1 - safe_divide("churned", "at_risk")).over(
        kind_window.orderBy("tenure_days")
    )
    return tenure_counts.withColumn("at_risk", at_risk).select(
        "spell_kind",
        "tenure_days",
        "at_risk",
        "churned",
        "censored",
        survival.alias("survival"),
    )
