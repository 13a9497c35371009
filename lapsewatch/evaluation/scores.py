"""Filter logged scores and join them with ground-truth churn labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from lapsewatch.functions.numbers import to_column, is_probability
from lapsewatch.operators.skew import lookup_join

# A user is predicted to churn if their score is strictly above this threshold.
SERVING_THRESHOLD = 0.5


def prediction(score: Column | str) -> Column:
    """Return the predicted class: 1 for churn, 0 for no churn, or null if the score is null."""
    return (to_column(score) > SERVING_THRESHOLD).cast("int")


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a non-null user ID and a score in [0, 1]."""
    return score_log.filter(col("msno").isNotNull() & is_probability("score"))


def latest_scores(score_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest valid score and the valid score count per key. Supports streaming input."""
    value_cols = [
        name
        for name in ("scored_at", "score_id", "run_id", "score")
        if name not in keys
    ]
    return (
        filter_valid_scores(score_log)
        .groupBy(*keys)
        .agg(F.max(struct(*value_cols)).alias("latest"), count("*").alias("n_scores"))
        .select(*keys, "latest.*", "n_scores")
    )


def score_outcomes(score_log: DataFrame, class_counts: DataFrame) -> DataFrame:
    """Join each labelled user's valid scores with their `positives` and `negatives` counts."""
    return lookup_join(filter_valid_scores(score_log), class_counts, ["msno"])
