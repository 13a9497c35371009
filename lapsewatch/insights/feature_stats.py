"""Feature table statistics: distributions, correlations and predictive power for churn.

Exact order statistics are computed from distinct value counts with `add_running_totals`, so no
feature's values are ever collected into a single task. This shuffles by value, so pass these
functions a persisted feature table or the output of `build_materialized_features`.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    covar_pop,
    get,
    lit,
    map_from_arrays,
    rint,
    sqrt,
    stddev_pop,
    when,
)

from lapsewatch.functions.cleaning import is_labelled
from lapsewatch.functions.numbers import (
    finite_or_null,
    integer_divide,
    safe_divide,
    sum_or_zero,
)
from lapsewatch.operators.ordering import decile, add_running_totals
from lapsewatch.operators.reshape import unpivot_features, names_to_df, union_all
from lapsewatch.operators.roc import exact_auc, outcome_columns
from lapsewatch.schemas import FEATURES

ENGAGEMENT_FEATURES = (
    "total_songs_completed",
    "total_unique_songs",
    "total_secs_played",
)
# Values are ranked at this precision so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 3


def get_rounded_feature_values(
    df: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the output of `unpivot_features` with values rounded for ranking."""
    value = col("value")
    # Rounding converts through a decimal string, so skip it for whole numbers (most values).
    rounded = when(value == rint(value), value).otherwise(
        F.round(value, RANKING_DECIMALS)
    )
    return unpivot_features(df, id_columns, features).withColumn("value", rounded)


def _scale_factor(largest: float | None) -> float:
    """Return a power of two near `largest`, so scaled squares do not overflow or underflow."""
    return math.ldexp(0.5, math.frexp(largest or 1.0)[1])


def profile_features(features: DataFrame) -> DataFrame:
    """Compute each feature's missing count, range, mean, stddev and exact median by churn label."""
    group_keys = ["is_churn", "feature"]
    value = col("value")
    n = col("n")
    values_df = unpivot_features(features.filter(is_labelled()), ["is_churn"], FEATURES)
    group_name = concat_ws(" ", *group_keys)
    max_abs = dict(values_df.groupBy(group_name).agg(F.max(F.abs(value))).collect())
    scales = {"": 1.0} | {
        group: _scale_factor(magnitude) for group, magnitude in max_abs.items()
    }
    scale = map_from_arrays(lit(list(scales)), lit(list(scales.values())))[group_name]
    value_counts_df = (
        values_df.groupBy(*group_keys, "value")
        .agg(count(value).alias("n"), count_if(value.isNull()).alias("gaps"))
        .withColumn("mass", value / scale * n)
    )

    def value_at(position: Column) -> Column:
        n_before = col("n_before")
        return F.max(when((n_before <= position) & (position < n_before + n), value))

    mean = safe_divide("mass_total", "n_total")
    raw_sum_squares = F.sum(n * F.pow(value / scale - mean, 2))
    sum_squares = when(F.min(value) < F.max(value), raw_sum_squares).otherwise(0.0)
    middle_values = [
        value_at(integer_divide(col("n_total") - offset, 2)) for offset in (1, 0)
    ]
    return (
        add_running_totals(value_counts_df, group_keys, ["value"], ["n", "mass"])
        .groupBy(*group_keys)
        .agg(
            F.sum(n).alias("n_values"),
            F.sum("gaps").alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.max(mean) * scale).alias("mean_value"),
            when(
                F.sum(n) > 1, sqrt(safe_divide(sum_squares, F.sum(n) - 1)) * scale
            ).alias("stddev_value"),
            (middle_values[0] / 2 + middle_values[1] / 2).alias("median_value"),
        )
    )


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite.

    The first pass finds the maximum magnitudes and the second computes the moments. In both
    passes, each task shuffles one row per column pair.
    """
    names = sorted(columns)
    index_pairs = (
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(names)), 2)
    )
    values_df = df.select(
        array(*(finite_or_null(name).cast("double") for name in names)).alias("values")
    )
    # Add a null row so that every column pair is reported even when the input is empty.
    padded_df = union_all(
        [values_df, df.sparkSession.range(1, numPartitions=1).select()]
    )
    value_a = get("values", "a")
    value_b = get("values", "b")
    pairs_df = padded_df.selectExpr(
        "values", f"inline(array({', '.join(index_pairs)}))"
    ).select(
        "a",
        "b",
        when(value_b.isNotNull(), value_a).alias("x"),
        when(value_a.isNotNull(), value_b).alias("y"),
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    scales = [1.0] * len(names) ** 2
    max_abs_df = pairs_df.groupBy("a", "b").agg(F.max(F.abs("x")), F.max(F.abs("y")))
    for a, b, *max_abs in max_abs_df.collect():
        scales[a * len(names) + b], scales[b * len(names) + a] = map(
            _scale_factor, max_abs
        )
    x = col("x") / lit(scales)[col("a") * len(names) + col("b")]
    y = col("y") / lit(scales)[col("b") * len(names) + col("a")]
    pearson = safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        pairs_df.groupBy("a", "b")
        .agg(count("x").alias("n_rows"), when(both_vary, pearson).alias("correlation"))
        .select(
            get(lit(names), "a").alias("column_a"),
            get(lit(names), "b").alias("column_b"),
            "n_rows",
            "correlation",
        )
    )


def compute_univariate_auc(features: DataFrame) -> DataFrame:
    """Compute each feature's ROC AUC as a churn score; below 0.5, high values predict retention."""
    values_df = get_rounded_feature_values(
        features.filter(is_labelled()), ["is_churn"], FEATURES
    )
    padded_df = union_all(
        [values_df, names_to_df(features.sparkSession, "feature", FEATURES)]
    )
    masked_df = padded_df.withColumn(
        "is_churn", when(col("value").isNotNull(), col("is_churn"))
    )
    return exact_auc(
        masked_df.select("feature", *outcome_columns("value")), ["feature"]
    )


def compute_churn_by_decile(
    features: DataFrame, measures: Sequence[str] = ENGAGEMENT_FEATURES
) -> DataFrame:
    """Compute the churn rate per ascending decile of each measure. Tied values share a decile."""
    value_counts_df = (
        get_rounded_feature_values(
            features.filter(is_labelled()), ["is_churn"], measures
        )
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(count("*").alias("n"), F.sum("is_churn").alias("churners"))
    )
    return (
        add_running_totals(value_counts_df, ["feature"], ["value"], ["n"])
        .groupBy("feature", decile("n").alias("decile"))
        .agg(
            F.sum("n").alias("n_rows"),
            sum_or_zero("churners").alias("churners"),
            safe_divide(F.sum("churners"), F.sum("n")).alias("churn_rate"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
