"""Running totals over groups of any size.

A window partitioned by model or by feature would send a whole group to one task. Instead, rows are
range-partitioned into slices of similar size. Each slice is summed independently, and only one
subtotal per slice goes through the group-level window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from lapsewatch.functions.numbers import integer_divide
from lapsewatch.session import materialize

SLICE_ID_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add `SLICE_ID_COLUMN`, a partition ID that is non-decreasing in `order_cols` within a group.

    Range boundaries are sampled, so a plan that reads the result twice must materialize it.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        SLICE_ID_COLUMN, spark_partition_id()
    )


def sum_preceding(measure: str, window: WindowSpec) -> Column:
    """Sum `measure` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(measure).over(preceding_window), lit(0))


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add `<measure>_before`, the sum over the group's preceding rows, and `<measure>_total`.

    `group_cols` must be non-null, and `order_cols` must be unique within a group. Callers ensure
    uniqueness by aggregating equal values first, which also keeps a hot key from skewing a slice.
    """
    sliced_df = materialize(assign_range_slices(df, group_cols, order_cols))
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        sliced_df.groupBy(*group_cols, SLICE_ID_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *group_cols,
            SLICE_ID_COLUMN,
            *(
                sum_preceding(m, group_window.orderBy(SLICE_ID_COLUMN)).alias(
                    f"{m}_before"
                )
                for m in measures
            ),
            *(F.sum(m).over(group_window).alias(f"{m}_total") for m in measures),
        )
    )
    slice_window = Window.partitionBy(*group_cols, SLICE_ID_COLUMN).orderBy(*order_cols)
    local_sums = {f"_{m}_in_slice": sum_preceding(m, slice_window) for m in measures}
    running_sums = {
        f"{m}_before": col(f"{m}_before") + col(f"_{m}_in_slice") for m in measures
    }
    joined_df = sliced_df.withColumns(local_sums).join(
        offsets_df, [*group_cols, SLICE_ID_COLUMN]
    )
    return joined_df.withColumns(running_sums).drop(SLICE_ID_COLUMN, *local_sums)


def add_row_positions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based `position` and `group_size`. `order_cols` must be unique within a group."""
    counted_df = add_running_totals(
        df.withColumn("_one", lit(1)), group_cols, order_cols, ["_one"]
    )
    renames = {"_one_before": "position", "_one_total": "group_size"}
    return counted_df.withColumnsRenamed(renames).drop("_one")


def _compute_slice_bounds(
    df: DataFrame, key: Column, load: Column, target_load: int
) -> DataFrame:
    """Return one row with `_ends`, the sorted keys at which the cumulative load fills a slice."""
    loads_df = df.groupBy(key.alias("key")).agg(F.sum(load).alias("load"))
    totals_df = add_running_totals(
        loads_df.withColumn("all", lit(0)), ["all"], ["key"], ["load"]
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    slice_capacity = least(lit(target_load), integer_divide("load_total", n_cores) + 1)
    is_boundary = integer_divide(
        col("load_before") + col("load"), slice_capacity
    ) > integer_divide("load_before", slice_capacity)
    return materialize(
        totals_df.filter(is_boundary).agg(
            sort_array(collect_list("key")).alias("_ends")
        )
    )


def sort_in_balanced_slices(
    df: DataFrame, order_cols: Sequence[str], load: Column, target_load: int
) -> DataFrame:
    """Sort by `order_cols` into slices balanced by `load`, with one task per `SLICE_ID_COLUMN`.

    Spark's range partitioning balances row counts, so adjacent heavy rows end up in the same task.
    Here a slice's `load` exceeds `target_load` by at most the load of its last key, and small
    inputs get smaller slices to use all cores. Boundaries are computed from keys and loads alone,
    so full rows are shuffled only once.
    """
    sort_key = struct(*order_cols)
    bounds_df = _compute_slice_bounds(df, sort_key, load, target_load)
    n_bounds = bounds_df.select(size("_ends")).first()[0]
    sliced_df = df.crossJoin(broadcast(bounds_df)).withColumn(SLICE_ID_COLUMN, lit(0))
    # Binary search for the number of boundaries below the row's sort key.
    for bit in reversed(range(n_bounds.bit_length())):
        candidate_id = col(SLICE_ID_COLUMN) + (1 << bit)
        is_above_bound = try_element_at("_ends", candidate_id) < sort_key
        sliced_df = sliced_df.withColumn(
            SLICE_ID_COLUMN,
            when(is_above_bound, candidate_id).otherwise(col(SLICE_ID_COLUMN)),
        )
    return (
        sliced_df.drop("_ends")
        .repartitionById(n_bounds + 1, SLICE_ID_COLUMN)
        .sortWithinPartitions(*order_cols)
    )


def decile(measure: str) -> Column:
    """Return the decile (1 to 10) in which a row from `add_running_totals` starts."""
    return expr(f"int(1 + (10 * {measure}_before) div {measure}_total)")
