"""Listening log reports: usage by plan, active users and daily usage percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    last,
    least,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)

from lapsewatch.features.subscriptions import filter_purchases
from lapsewatch.functions.dates import as_date, is_valid_day, to_month_key
from lapsewatch.functions.numbers import finite_or_null, integer_divide, sum_or_zero
from lapsewatch.operators.reshape import stack, union_all
from lapsewatch.session import materialize

ACTIVITY_WINDOWS = (1, 7, 30)
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
DAILY_MEASURES = ("num_100", "num_unq", "total_secs")
PERCENTILES = (1, 25, 50, 75, 99)
# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
KLL_SKETCH_SIZE = 16_384
SKETCHES_PER_MERGE = 1024


def _filter_valid_logs(logs: DataFrame) -> DataFrame:
    return logs.filter(col("msno").isNotNull() & is_valid_day("log_date"))


def _estimate_distinct_count(sketch: Column) -> Column:
    # A merged sketch is estimated from its registers only, so row order does not affect the result.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def aggregate_listening_by_plan(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate monthly listening by plan status on the log date: `paid`, `lapsed` or `unpaid`.

    The as-of join is implemented as a per-user window that forward-fills the latest plan. Logs and
    purchases are pre-aggregated to one row per user and day, and are never joined directly.
    """
    plans_df = (
        filter_purchases(transactions)
        .groupBy("msno", col("transaction_date").alias("day"))
        .agg(F.max(struct("expire_date", "payment_plan_days")).alias("plan"))
    )
    daily_usage_df = (
        _filter_valid_logs(logs)
        .groupBy("msno", col("log_date").alias("day"))
        .agg(
            count("*").alias("log_rows"),
            F.sum(finite_or_null("total_secs")).alias("total_secs"),
        )
    )
    # Purchases have null `log_rows`, so they sort before listening on the same day.
    user_window = Window.partitionBy("msno").orderBy("day", asc_nulls_first("log_rows"))
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    coverage = (
        when(isnull("plan"), "unpaid")
        .when(col("plan.expire_date") < col("day"), "lapsed")
        .otherwise("paid")
    )
    sums = [
        F.sum("log_rows").alias("log_rows"),
        sum_or_zero("total_secs").alias("total_secs"),
    ]
    return (
        union_all([plans_df, daily_usage_df])
        .withColumn("plan", last("plan", ignorenulls=True).over(running_window))
        .filter("log_rows IS NOT NULL")
        .groupBy(
            "msno",
            to_month_key("day").alias("log_month"),
            coverage.alias("coverage"),
            col("plan.payment_plan_days").alias("plan_days"),
        )
        .agg(*sums)
        .groupBy("log_month", "coverage", "plan_days")
        .agg(sums[0], count("*").alias("n_users"), sums[1])
    )


def estimate_active_users(
    logs: DataFrame, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Estimate distinct users over trailing windows of days ending on each log date.

    Logs are aggregated to one HyperLogLog sketch per day, and the sketches are merged per window.
    """
    age = col("age")
    daily_sketches_df = (
        _filter_valid_logs(logs)
        .groupBy("log_date")
        .agg(
            count("*").alias("log_rows"),
            hll_sketch_agg(xxhash64("msno"), SKETCH_BITS).alias("users"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(max(windows) - 1))))
    )

    def estimate_window_users(n_days: int) -> Column:
        sketch = hll_union_agg(when(age < n_days, col("users")))
        return _estimate_distinct_count(sketch).alias(f"users_{n_days}d")

    last_day_aggs = (
        F.max(when(age == 0, col(name))).alias(name)
        for name in ("log_date", "log_rows")
    )
    return (
        daily_sketches_df.groupBy(date_add(as_date("log_date"), age).alias("last_day"))
        .agg(*last_day_aggs, *map(estimate_window_users, windows))
        .filter("log_date IS NOT NULL")
        .drop("last_day")
    )


def estimate_distinct_songs(plays: DataFrame) -> DataFrame:
    """Count all-time plays and estimate distinct songs per user, deduplicating redeliveries."""
    sketch = hll_sketch_agg("song_id", SKETCH_BITS)
    n_plays = count("*")
    return (
        plays.select("play_id", "msno", "song_id")
        .dropna()
        .distinct()
        .groupBy("msno")
        .agg(
            n_plays.alias("n_plays"),
            least(_estimate_distinct_count(sketch), n_plays).alias("unique_songs"),
        )
    )


def estimate_monthly_percentiles(
    logs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of the daily measures using KLL sketches.

    Partial sketches are merged in two stages, so no single task receives all of a month's sketches.
    """
    sketches = (
        kll_sketch_agg_double(
            finite_or_null(name).cast("double"), KLL_SKETCH_SIZE
        ).alias(name)
        for name in DAILY_MEASURES
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percentiles])
    )
    estimates_by_pct = explode(map_from_arrays(lit(list(percentiles)), estimates))
    return (
        logs.filter(is_valid_day("log_date"))
        .withColumn("pool", integer_divide(spark_partition_id(), SKETCHES_PER_MERGE))
        .groupBy(to_month_key("log_date").alias("log_month"), "pool")
        .agg(*sketches)
        .select(
            "log_month",
            stack("measure", {name: {"sketch": name} for name in DAILY_MEASURES}),
        )
        .groupBy("log_month", "measure")
        .agg(kll_merge_agg_double("sketch", KLL_SKETCH_SIZE).alias("sketch"))
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .filter("n_values > 0")
        .select("*", estimates_by_pct.alias("pct", "estimate"))
        .select("log_month", "measure", "pct", "n_values", "estimate")
    )


def aggregate_listening_before_expiry(
    expiries: DataFrame, logs: DataFrame, days: int = 60
) -> DataFrame:
    """Aggregate active counts and listening time for each day before expiry, by month and label.

    Logs are pre-aggregated to one row per user and day. The range join is keyed on user and a bin
    of `days` days, so even the most active account has at most that many log rows per join key.
    """
    group_keys = ["expire_month", "is_churn"]
    day = col("day")
    expiry_days_df = materialize(
        expiries.select(
            "msno",
            "is_churn",
            to_month_key("expire_date").alias("expire_month"),
            unix_date(as_date("expire_date")).alias("end"),
        )
    )
    daily_usage_df = (
        _filter_valid_logs(logs)
        .groupBy("msno", unix_date(as_date("log_date")).alias("day"))
        .agg(F.sum(finite_or_null("total_secs")).alias("seconds"))
        .withColumn("block", floor(day / days))
    )
    expiry_block = floor(col("end") / days)
    days_before = col("end") - day
    active_days_df = (
        expiry_days_df.withColumn(
            "block", explode(array(expiry_block - 1, expiry_block))
        )
        .join(daily_usage_df, ["msno", "block"])
        .filter(days_before.between(1, days))
        .select(*group_keys, days_before.alias("days_before"), "day", "seconds")
    )
    day_spine_df = (
        expiry_days_df.groupBy(group_keys)
        .agg(count("*").alias("n_expiries"))
        .withColumn("days_before", explode(sequence(lit(1), lit(days))))
    )
    return (
        union_all([day_spine_df, active_days_df])
        .groupBy(*group_keys, "days_before")
        .agg(
            F.max("n_expiries").alias("n_expiries"),
            count(day).alias("n_active"),
            (count(day) / F.max("n_expiries")).alias("active_share"),
            sum_or_zero("seconds").alias("total_secs"),
        )
    )
