"""AUC by segment and by day, and pairwise model comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from lapsewatch.evaluation.scores import latest_scores, prediction, score_outcomes
from lapsewatch.features.members import SEGMENT_DIMENSIONS, count_classes_by_segment
from lapsewatch.features.subscriptions import count_user_classes, deduplicate_labels
from lapsewatch.functions.dates import to_day_key
from lapsewatch.operators.reshape import stack
from lapsewatch.operators.roc import (
    CLASS_COUNT_COLUMNS,
    binned_auc,
    class_sums,
    exact_auc,
    outcome_columns,
)
from lapsewatch.session import materialize

DAILY_AUC_TOLERANCE = 0.004


def compute_segment_auc(
    score_log_df: DataFrame, labels_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Compute each model's exact AUC by city, age band and gender.

    Each score is joined once to each of its user's segments, even if several conflicting member
    records contain that segment.
    """
    segments = stack(
        "dimension", {name: {"segment": name} for name in SEGMENT_DIMENSIONS}
    )
    class_counts_df = (
        count_classes_by_segment(count_user_classes(labels_df), members_df)
        .select("msno", *CLASS_COUNT_COLUMNS, segments)
        .groupBy("msno", "dimension", "segment")
        .agg(*class_sums())
    )
    return exact_auc(
        score_outcomes(score_log_df, class_counts_df),
        ["run_id", "dimension", "segment"],
    )


def compute_daily_auc(
    outcomes_df: DataFrame, tolerance: float = DAILY_AUC_TOLERANCE
) -> DataFrame:
    """Approximate each model's AUC per scoring day to within `tolerance`."""
    dated_df = outcomes_df.withColumn("score_day", to_day_key("scored_at"))
    return binned_auc(dated_df, ["run_id", "score_day"], tolerance)


def compare_models(score_log_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compare each pair of models on the labelled users both scored, using their latest scores.

    Scores are collected into one row per user, with one score per model, to avoid a self-join of
    the score log. Users with the same pattern of correct and incorrect predictions are
    pre-aggregated before the model pairs are expanded.
    """
    user_scores_df = materialize(
        latest_scores(score_log_df, ["msno", "run_id"])
        .groupBy("msno")
        .agg(sort_array(collect_list(struct("run_id", "score"))).alias("scores"))
        .join(deduplicate_labels(labels_df), "msno")
        .selectExpr("is_churn", "scores.run_id AS runs", "scores.score AS scores")
    )
    correct_flags = transform(
        "scores", lambda score: prediction(score) == col("is_churn")
    )
    run_correctness = explode(map_from_arrays("runs", "right"))
    n_users = col("count")
    a_correct = col("a_right")
    b_correct = col("b_right")
    agreement_df = (
        user_scores_df.groupBy("runs", correct_flags.alias("right"))
        .count()
        .select("*", run_correctness.alias("run_a", "a_right"))
        .select("*", run_correctness.alias("run_b", "b_right"))
        .filter("run_a < run_b")
        .groupBy("run_a", "run_b")
        .agg(
            F.sum(n_users).alias("n_users"),
            F.sum(when(a_correct & ~b_correct, n_users).otherwise(0)).alias(
                "only_a_right"
            ),
            F.sum(when(b_correct & ~a_correct, n_users).otherwise(0)).alias(
                "only_b_right"
            ),
        )
    )
    run, other_run = col("run"), col("rival")
    outcomes_df = (
        user_scores_df.select(
            "*", explode(map_from_arrays("runs", "scores")).alias("run", "score")
        )
        .select(run, explode("runs").alias("rival"), *outcome_columns("score"))
        .filter(run != other_run)
    )
    auc_df = (
        exact_auc(outcomes_df, ["run", "rival"])
        .groupBy(
            least(run, other_run).alias("run_a"),
            greatest(run, other_run).alias("run_b"),
        )
        .agg(
            F.max(when(run < other_run, col("auc"))).alias("auc_a"),
            F.max(when(run > other_run, col("auc"))).alias("auc_b"),
        )
    )
    return agreement_df.join(auc_df, ["run_a", "run_b"])
