"""Feature drift between scoring requests and the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    get,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from lapsewatch.functions.dates import to_day_key
from lapsewatch.functions.numbers import count_true, integer_divide
from lapsewatch.insights.feature_stats import get_rounded_feature_values
from lapsewatch.operators.ordering import add_running_totals
from lapsewatch.schemas import FEATURES

NUM_BINS = 10
# Added to every bin count to keep the logarithm finite for empty bins.
SMOOTHING = 0.5


def compute_baseline_bins(features_df: DataFrame) -> DataFrame:
    """Return one row per feature with its exact, distinct decile edges (`cuts`) and bin counts."""
    value_counts_df = (
        get_rounded_feature_values(features_df, [], FEATURES)
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(count("*").alias("n"))
    )

    def decile_index(n_values: Column) -> Column:
        return least(
            integer_divide(n_values * NUM_BINS, col("n_total")), lit(NUM_BINS - 1)
        )

    cumulative_count = col("n_before") + col("n")
    bin_edge = struct("value", cumulative_count.alias("through"))
    bin_edges_df = (
        add_running_totals(value_counts_df, ["feature"], ["value"], ["n"])
        .filter(decile_index(cumulative_count) > decile_index(col("n_before")))
        .groupBy("feature", col("n_total").alias("n_base"))
        .agg(sort_array(collect_list(bin_edge)).alias("cuts"))
    )
    bin_counts = zip_with(
        array_append("cuts.through", col("n_base")),
        array_prepend("cuts.through", 0),
        lambda upper, lower: upper - lower,
    )
    return bin_edges_df.select(
        "feature", "n_base", col("cuts.value").alias("cuts"), bin_counts.alias("base")
    )


def compute_daily_drift(features_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature and day for valid, typed requests."""
    # Safe to broadcast: the baseline has one small row per feature, regardless of input size.
    baseline_df = broadcast(compute_baseline_bins(features_df))
    dated_df = requests_df.withColumn("request_day", to_day_key("received_at"))
    value = col("value")
    value_bin = count_true(get("cuts", i) < value for i in range(NUM_BINS - 1))
    daily_counts_df = (
        get_rounded_feature_values(dated_df, ["request_day"], FEATURES)
        .join(baseline_df, "feature", "left")
        .withColumn("bin", when(value.isNotNull(), value_bin))
        .groupBy("request_day", "feature", zeroifnull("n_base").alias("n_base"), "base")
        .agg(
            count("bin").alias("n_live"),
            array(*(count_if(col("bin") == i) for i in range(NUM_BINS))).alias("live"),
        )
    )

    def psi_term(base_count: Column, bin_idx: Column) -> Column:
        total_smoothing = SMOOTHING * size("base")
        base_fraction = (base_count + SMOOTHING) / (col("n_base") + total_smoothing)
        live_fraction = (get("live", bin_idx) + SMOOTHING) / (
            col("n_live") + total_smoothing
        )
        return (live_fraction - base_fraction) * log(live_fraction / base_fraction)

    psi = aggregate(transform("base", psi_term), lit(0.0), lambda acc, term: acc + term)
    return daily_counts_df.select(
        "request_day",
        "feature",
        "n_base",
        "n_live",
        when(col("n_live") > 0, psi).alias("psi"),
    )
