"""User-level bootstrap confidence intervals for AUC, at about the cost of one exact AUC.

Spark ranks each model's scores once and aggregates them into at most `NUM_USER_BUCKETS` by
`NUM_SCORE_BINS` cells. Replicates are drawn from that table, whose size is independent of the data.

* Users are hashed into buckets (`pool`), which are resampled instead of individual users, as in
  Chamandy et al., "Estimating Uncertainty for Massive Data Streams" (2012). A very heavy user
  dominates their bucket, so their effect on the interval is preserved.
* Scores are grouped into bins (`band`). A replicate's count of discordant pairs across bins is
  computed exactly from its per-bin class counts.
* Within a bin, the ranking gives the number of discordant pairs involving each bucket's positives
  and, separately, its negatives. A replicate's count is the product of the two reweighted totals
  divided by the original count. This is exact when weights change within only one class, and a
  first-order approximation otherwise.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.operators.ordering import add_running_totals
from lapsewatch.operators.roc import CLASS_COUNT_COLUMNS, aggregate_by_score, class_sums
from lapsewatch.operators.skew import key_bucket, lookup_join
from lapsewatch.schemas import DOUBLE, TEXT, schema_of
from lapsewatch.session import materialize

NUM_USER_BUCKETS = 2048
NUM_SCORE_BINS = 64
NUM_REPLICATES = 2000
MIN_USERS_PER_CLASS = 30

_CELL_SUM_COLUMNS = (*CLASS_COUNT_COLUMNS, "positive_errors", "negative_errors")
_INTERVAL_SCHEMA = schema_of(run_id=TEXT, auc=DOUBLE, ci_low=DOUBLE, ci_high=DOUBLE)


def _aggregate_cells(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate class counts and discordant pairs by model, user bucket and score bin."""
    scores_df = aggregate_by_score(outcomes_df, ["run_id"]).withColumn("rank", lit(1))
    ranks_df = add_running_totals(
        scores_df, ["run_id"], ["score"], [*CLASS_COUNT_COLUMNS, "rank"]
    ).selectExpr(
        "run_id",
        "score",
        f"{NUM_SCORE_BINS} * rank_before div rank_total AS band",
        "negatives_total - negatives_before - negatives / 2 AS negatives_above",
        "positives_before + positives / 2 AS positives_below",
    )
    return (
        lookup_join(outcomes_df, ranks_df, ["run_id", "score"])
        .groupBy("run_id", key_bucket(["msno"], NUM_USER_BUCKETS).alias("pool"), "band")
        .agg(
            *class_sums(),
            F.sum(col("positives") * col("negatives_above")).alias("positive_errors"),
            F.sum(col("negatives") * col("positives_below")).alias("negative_errors"),
        )
    )


def _exclusive_cumsum(counts: np.ndarray) -> np.ndarray:
    return counts.cumsum(axis=-1) - counts


def _compute_weighted_aucs(cell_sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the AUC for each row of bucket `weights`, skipping rows that leave a class empty."""
    positives, negatives, positive_errors, negative_errors = cell_sums
    negatives_above = _exclusive_cumsum(negatives.sum(axis=0)[::-1])[::-1]
    positive_errors = positive_errors - positives * negatives_above
    negative_errors = negative_errors - negatives * _exclusive_cumsum(
        positives.sum(axis=0)
    )
    # A tie counts as half a discordant pair, so 0.5 is the smallest nonzero count in a bin.
    original_errors = np.maximum(positive_errors.sum(axis=0), 0.5)
    positives = weights @ positives
    negatives = weights @ negatives
    within_bin_errors = (
        (weights @ positive_errors) * (weights @ negative_errors) / original_errors
    )
    errors = within_bin_errors.clip(
        0, positives * negatives
    ) + negatives * _exclusive_cumsum(positives)
    n_pairs = positives.sum(axis=1) * negatives.sum(axis=1)
    return 1 - errors.sum(axis=1)[n_pairs > 0] / n_pairs[n_pairs > 0]


def _bootstrap_auc(cells: pa.Table, level: float, seed: int) -> pa.Table:
    """Compute one model's AUC and confidence bounds; all are null if either class is missing."""
    buckets, bucket_idx = np.unique(cells["pool"].to_numpy(), return_inverse=True)
    cell_sums = np.zeros((len(_CELL_SUM_COLUMNS), len(buckets), NUM_SCORE_BINS))
    unit_weights = np.ones(len(buckets))
    cell_sums[:, bucket_idx, cells["band"].to_numpy()] = [
        cells[name].to_numpy() for name in _CELL_SUM_COLUMNS
    ]
    record = {"run_id": cells["run_id"][0].as_py()}
    observed_auc = _compute_weighted_aucs(cell_sums, unit_weights[None])
    if observed_auc.size:
        weights = np.random.default_rng(seed).multinomial(
            len(buckets), unit_weights / len(buckets), NUM_REPLICATES
        )
        ci_low, ci_high = np.quantile(
            _compute_weighted_aucs(cell_sums, weights),
            [(1 - level) / 2, (1 + level) / 2],
        )
        record |= {"auc": observed_auc[0], "ci_low": ci_low, "ci_high": ci_high}
    return pa.Table.from_pylist([record], to_arrow_schema(_INTERVAL_SCHEMA))


def compute_auc_intervals(
    outcomes_df: DataFrame, level: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute each model's exact `auc` and percentile bootstrap interval.

    The interval is null if either class has fewer than `MIN_USERS_PER_CLASS` users.
    """
    outcomes_df = materialize(
        outcomes_df.select("run_id", "msno", "score", *CLASS_COUNT_COLUMNS)
    )
    minority_count = least(*(count_if(col(name) > 0) for name in CLASS_COUNT_COLUMNS))
    user_counts_df = (
        outcomes_df.groupBy("run_id", "msno")
        .agg(*class_sums())
        .groupBy("run_id")
        .agg(
            count("*").alias("n_users"),
            (minority_count >= MIN_USERS_PER_CLASS).alias("enough"),
        )
    )
    ci_bounds = (
        when(col("enough"), col(bound)).alias(bound) for bound in ("ci_low", "ci_high")
    )
    return (
        _aggregate_cells(outcomes_df)
        .groupBy("run_id")
        .applyInArrow(
            lambda cells: _bootstrap_auc(cells, level, seed), _INTERVAL_SCHEMA
        )
        .join(user_counts_df, "run_id")
        .select("run_id", "n_users", "auc", *ci_bounds)
    )
