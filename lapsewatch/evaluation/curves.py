"""ROC, threshold, calibration and lift metrics per model, from outcomes with a `run_id` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from lapsewatch.evaluation.scores import SERVING_THRESHOLD
from lapsewatch.functions.numbers import count_true, safe_divide, sum_or_zero
from lapsewatch.operators.isotonic import calibrate_isotonic
from lapsewatch.operators.ordering import decile, add_running_totals
from lapsewatch.operators.reshape import stack
from lapsewatch.operators.roc import CLASS_COUNT_COLUMNS, aggregate_by_score

CALIBRATION_BINS = 10


def _total_count() -> Column:
    return col("positives") + col("negatives")


def _f1(tp: Column, fp: Column, positives: Column) -> Column:
    return safe_divide(2 * tp, tp + fp + positives)


def _cumulative_counts_by_threshold(outcomes_df: DataFrame) -> DataFrame:
    """Count the positives (`tp`) and negatives (`fp`) at or above each distinct score."""
    ranked_df = add_running_totals(
        aggregate_by_score(outcomes_df, ["run_id"]),
        ["run_id"],
        [desc("score")],
        CLASS_COUNT_COLUMNS,
    )
    return ranked_df.selectExpr(
        "*", "positives_before + positives AS tp", "negatives_before + negatives AS fp"
    )


def compute_roc_points(outcomes_df: DataFrame) -> DataFrame:
    """Compute all points on each model's ROC and precision-recall curves."""
    return _cumulative_counts_by_threshold(outcomes_df).select(
        "run_id",
        col("score").alias("threshold"),
        col("tp").alias("true_positives"),
        col("fp").alias("false_positives"),
        safe_divide("tp", "positives_total").alias("tpr"),
        safe_divide("fp", "negatives_total").alias("fpr"),
        safe_divide("tp", col("tp") + col("fp")).alias("precision_rate"),
    )


def evaluate_thresholds(outcomes_df: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix and metrics at the serving and best-F1 thresholds."""
    tp = col("tp")
    fp = col("fp")
    positives = col("positives_total")
    above_threshold = col("score") > SERVING_THRESHOLD
    run_counts_df = (
        _cumulative_counts_by_threshold(outcomes_df)
        .groupBy("run_id", "positives_total", "negatives_total")
        .agg(
            sum_or_zero(when(above_threshold, col("positives"))).alias("served_tp"),
            sum_or_zero(when(above_threshold, col("negatives"))).alias("served_fp"),
            F.max(struct(_f1(tp, fp, positives), "score", tp, fp)).alias("best"),
        )
    )
    threshold_rules = {
        "served": {
            "threshold": lit(SERVING_THRESHOLD),
            "tp": "served_tp",
            "fp": "served_fp",
        },
        "best_f1": {"threshold": "best.score", "tp": "best.tp", "fp": "best.fp"},
    }
    return run_counts_df.select("*", stack("rule_name", threshold_rules)).select(
        "run_id",
        "rule_name",
        "threshold",
        tp,
        fp,
        (positives - tp).alias("fn"),
        (col("negatives_total") - fp).alias("tn"),
        safe_divide(tp, tp + fp).alias("precision_rate"),
        safe_divide(tp, positives).alias("recall_rate"),
        _f1(tp, fp, positives).alias("f1"),
    )


def compute_calibration_bins(outcomes_df: DataFrame) -> DataFrame:
    """Compute mean score, observed churn rate and Brier score per model and equal-width bin."""
    score = col("score")
    n_pairs = F.sum(_total_count())
    score_bin = count_true(
        score >= edge / CALIBRATION_BINS for edge in range(1, CALIBRATION_BINS)
    )
    squared_errors = (
        col("positives") * (1 - score) * (1 - score) + col("negatives") * score * score
    )
    return outcomes_df.groupBy("run_id", score_bin.alias("score_bin")).agg(
        n_pairs.alias("n_pairs"),
        safe_divide(F.sum(score * _total_count()), n_pairs).alias("mean_score"),
        safe_divide(F.sum("positives"), n_pairs).alias("churn_rate"),
        safe_divide(F.sum(squared_errors), n_pairs).alias("brier"),
    )


def compute_lift_by_decile(outcomes_df: DataFrame) -> DataFrame:
    """Compute each model's lift and cumulative gain by score decile.

    Deciles are numbered from the highest scores down, and tied scores share a decile.
    """
    score_counts_df = aggregate_by_score(outcomes_df, ["run_id"]).withColumn(
        "n_pairs", _total_count()
    )
    deciles_df = (
        add_running_totals(score_counts_df, ["run_id"], [desc("score")], ["n_pairs"])
        .groupBy("run_id", decile("n_pairs").alias("decile"))
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.sum("positives").alias("positives"),
            F.min("score").alias("min_score"),
        )
    )
    run_window = Window.partitionBy("run_id")
    total_churners = F.sum("positives").over(run_window)
    cumulative_churners = F.sum("positives").over(run_window.orderBy("decile"))
    lift = safe_divide(
        safe_divide("positives", "n_pairs"),
        safe_divide(total_churners, F.sum("n_pairs").over(run_window)),
    )
    return deciles_df.withColumns(
        {"lift": lift, "captured": safe_divide(cumulative_churners, total_churners)}
    )


def recalibrate(outcomes_df: DataFrame) -> DataFrame:
    """Map each model's scores to observed churn probabilities using isotonic regression."""
    score_counts_df = aggregate_by_score(outcomes_df, ["run_id"]).withColumn(
        "n_pairs", _total_count()
    )
    return calibrate_isotonic(score_counts_df, ["run_id"])
