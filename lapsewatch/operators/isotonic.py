"""Exact per-group isotonic regression, without collecting a whole group into one task.

Adjacent points that must be pooled within a slice of the score range are also pooled in the global
solution. Each slice is therefore solved independently, its pooled blocks become the points of a
smaller problem, and slices are merged `FAN_IN` at a time until one remains. The block rates in a
solved slice are distinct fractions, so n trials produce at most O(n^(2/3)) blocks.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lapsewatch.functions.numbers import integer_divide
from lapsewatch.operators.ordering import SLICE_ID_COLUMN, assign_range_slices
from lapsewatch.schemas import DOUBLE, schema_of
from lapsewatch.session import materialize

FAN_IN = 256


def _pool_adjacent_violators(points: pa.Table) -> pa.Table:
    """Pool adjacent violators (PAVA), setting `block` to the lowest score in each point's block."""
    points = points.sort_by("score")
    blocks: list[tuple[int, int, int]] = []
    counts = zip(
        points["positives"].to_numpy().tolist(), points["n_pairs"].to_numpy().tolist()
    )
    for start, (positives, trials) in enumerate(counts):
        while blocks and blocks[-1][1] * trials >= positives * blocks[-1][2]:
            start, prev_positives, prev_trials = blocks.pop()
            positives = positives + prev_positives
            trials = trials + prev_trials
        blocks.append((start, positives, trials))
    starts, positives, trials = np.array(blocks).T
    block_sizes = np.diff(starts, append=len(points))
    block_scores = np.repeat(points["score"].to_numpy()[starts], block_sizes)
    rates = np.repeat(positives / trials, block_sizes)
    return points.append_column("block", [block_scores]).append_column(
        "calibrated", [rates]
    )


def _fit_isotonic(
    points: DataFrame, group_cols: Sequence[str], n_slices: int, fan_in: int
) -> DataFrame:
    schema = StructType([*points.schema, *schema_of(block=DOUBLE, calibrated=DOUBLE)])
    pooled_df = points.groupBy(*group_cols, SLICE_ID_COLUMN).applyInArrow(
        _pool_adjacent_violators, schema
    )
    if n_slices == 1:
        return pooled_df
    pooled_df = materialize(pooled_df.drop("calibrated"))
    blocks_df = pooled_df.groupBy(
        *group_cols,
        integer_divide(SLICE_ID_COLUMN, fan_in).alias(SLICE_ID_COLUMN),
        col("block").alias("score")
    ).agg(F.sum("n_pairs").alias("n_pairs"), F.sum("positives").alias("positives"))
    fitted_df = _fit_isotonic(
        blocks_df, group_cols, math.ceil(n_slices / fan_in), fan_in
    )
    rates_df = fitted_df.select(*group_cols, col("score").alias("block"), "calibrated")
    return pooled_df.join(rates_df, [*group_cols, "block"])


def calibrate_isotonic(
    points: DataFrame, group_cols: Sequence[str], fan_in: int = FAN_IN
) -> DataFrame:
    """Add `calibrated`, the least-squares fit of the positive rate, non-decreasing in `score`.

    `points` has one row per group and score, with `n_pairs` trials and their `positives`.
    """
    columns = [*group_cols, "score", "n_pairs", "positives"]
    sliced_df = materialize(
        assign_range_slices(points.select(*columns), group_cols, ["score"])
    )
    n_slices = max(sliced_df.rdd.getNumPartitions(), 1)
    return _fit_isotonic(sliced_df, group_cols, n_slices, fan_in).select(
        *columns, "calibrated"
    )
