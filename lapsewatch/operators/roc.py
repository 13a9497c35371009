"""Area under the ROC curve (AUC) for any number of groups in one query plan.

The functions operate on *outcomes*: rows with a `score` and the counts of `positives` and
`negatives` at that score. Using counts keeps duplicate labels from multiplying rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from lapsewatch.functions.numbers import to_column, flag, safe_divide, sum_or_zero
from lapsewatch.operators.ordering import (
    SLICE_ID_COLUMN,
    assign_range_slices,
    sum_preceding,
)
from lapsewatch.operators.skew import lookup_join
from lapsewatch.session import materialize, scratch_table

CLASS_COUNT_COLUMNS = ("positives", "negatives")
SCORE_BINS = 4096


def outcome_columns(score_col: Column | str) -> list[Column]:
    """Build outcome columns from `is_churn`; unlabelled rows count toward neither class."""
    label = col("is_churn")
    return [
        to_column(score_col).alias("score"),
        flag(label == 1).alias("positives"),
        flag(label == 0).alias("negatives"),
    ]


def class_sums() -> list[Column]:
    """Return aggregate expressions that sum the positive and negative counts."""
    return [F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS]


def aggregate_by_score(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate outcomes to one row per group and distinct score."""
    return outcomes_df.groupBy(*group_cols, "score").agg(*class_sums())


def _pair_count() -> Column:
    return col("positives").cast("double") * col("negatives")


def _merge_score_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Merge score ranges, adding to `wins` each positive's pairs with negatives in lower ranges."""
    negatives_below = sum_preceding(
        "negatives", Window.partitionBy(*group_cols).orderBy(order_col)
    )
    return (
        ranges_df.withColumn(
            "wins", col("wins") + col("positives").cast("double") * negatives_below
        )
        .groupBy(*group_cols)
        .agg(*class_sums(), F.sum("wins").alias("wins"), *extra_aggs)
    )


def exact_auc(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's class counts and `auc`, which is null if either class is missing.

    `auc` is the probability that a positive scores above a negative, with ties counting as half.
    Pairs are counted from running totals within slices of the score range, never enumerated.
    """
    scores_df = assign_range_slices(
        aggregate_by_score(outcomes_df, group_cols), group_cols, ["score"]
    ).withColumn("wins", _pair_count() / 2)
    slice_totals_df = _merge_score_ranges(
        scores_df, [*group_cols, SLICE_ID_COLUMN], "score"
    )
    group_totals_df = _merge_score_ranges(slice_totals_df, group_cols, SLICE_ID_COLUMN)
    return group_totals_df.select(
        *group_cols,
        *CLASS_COUNT_COLUMNS,
        safe_divide("wins", _pair_count()).alias("auc"),
    )


def overall_auc(scored_df: DataFrame, score_col: str = "probability") -> float | None:
    """Return the exact AUC over all labelled rows, or None if either class is missing."""
    outcomes_df = scored_df.select(
        lit("all").alias("scope"), *outcome_columns(score_col)
    )
    auc_rows = exact_auc(outcomes_df, ["scope"]).collect()
    return auc_rows[0].auc if auc_rows else None


def binned_auc(
    outcomes_df: DataFrame, group_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Approximate `exact_auc` within `tolerance` for scores in [0, 1], without sorting them.

    Scores are counted in `SCORE_BINS` equal-width bins. Only pairs with different scores in the
    same bin can be miscounted, each by one half, which bounds a group's error. Groups whose error
    bound exceeds the tolerance fall back to `exact_auc`.
    """
    bins_df = (
        outcomes_df.groupBy(*group_cols, floor(col("score") * SCORE_BINS).alias("bin"))
        .agg(*class_sums(), (F.min("score") < F.max("score")).alias("mixed"))
        .withColumn("wins", _pair_count() / 2)
    )
    error_bound = sum_or_zero(when(col("mixed"), _pair_count() / 2)).alias("doubt")
    estimates_df = materialize(
        _merge_score_ranges(bins_df, group_cols, "bin", error_bound).select(
            *group_cols,
            *CLASS_COUNT_COLUMNS,
            safe_divide("wins", _pair_count()).alias("auc"),
            (col("doubt") <= _pair_count() * tolerance).alias("close_enough"),
        )
    )
    within_tolerance_df = estimates_df.filter("close_enough").drop("close_enough")
    fallback_groups_df = estimates_df.filter("NOT close_enough").select(*group_cols)
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    fallback_outcomes_df = lookup_join(
        outcomes_df,
        scratch_table(fallback_groups_df, "crowded-scores"),
        group_cols,
        "left_semi",
    )
    return within_tolerance_df.unionByName(exact_auc(fallback_outcomes_df, group_cols))
