"""Skew-aware joins, deduplication and row expansion for tables with hot keys."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

KEY_BUCKETS = 65_536
# A bucket is split when it exceeds both SKEW_FACTOR times the mean size and ROWS_PER_SPLIT rows.
# On a large table, each split holds at most 1/8192 of the rows, enough to use thousands of cores.
SKEW_FACTOR = 8
ROWS_PER_SPLIT = 20_000
COPIES_PER_CHUNK = 10_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without executing the query."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few file splits to use every core.

    Useful before expensive per-row work, such as parsing. Large inputs are not shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_small = (
        len(df.inputFiles()) < n_cores
        and estimate_size_bytes(df) < n_cores * split_bytes
    )
    return df.repartition(n_cores) if is_small else df


def key_bucket(keys: Sequence[str], n_buckets: int = KEY_BUCKETS) -> Column:
    """Return the hash bucket of each row's key."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def find_skewed_buckets(
    df: DataFrame, keys: Sequence[str], load: Column, split_load: int
) -> dict[int, int]:
    """Return the number of splits needed for each skewed key bucket.

    Scans the key columns once. Each task's shuffle output and the collected result contain at
    most `KEY_BUCKETS` sums.
    """
    loads_df = df.groupBy(key_bucket(keys).alias("bucket")).agg(
        F.sum(load).alias("load")
    )
    large_buckets = collect_list(
        when(col("load") > split_load, struct("bucket", "load"))
    )
    total_load, bucket_loads = loads_df.agg(F.sum("load"), large_buckets).first()
    target_load = max(split_load, SKEW_FACTOR * (total_load or 0) / KEY_BUCKETS)
    return {
        bucket: math.ceil(n / target_load)
        for bucket, n in bucket_loads
        if n > target_load
    }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    load: Column | int = 1,
    split_load: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup_df` with few rows per key.

    A lookup within the broadcast threshold is left for Spark to broadcast. Otherwise, skewed keys
    are salted across several tasks and their lookup rows are replicated for each salt, which
    grows the lookup by at most about 1 / `SKEW_FACTOR`. Adaptive query execution cannot handle
    this case: it does not split a join whose other side comes directly from an aggregation.

    `load` is the processing cost of each row. Every split joins to the same lookup rows, so the
    result does not depend on how salts are assigned.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be split by its left side")
    splits = (
        {}
        if fits_broadcast(lookup_df)
        else find_skewed_buckets(df, keys, lit(load), split_load)
    )
    if not splits:
        return df.join(lookup_df, list(keys), how)
    splits_map = expr(
        f"map({', '.join(f'{bucket}, {n}' for bucket, n in splits.items())})"
    )
    n_splits = coalesce(try_element_at(splits_map, key_bucket(keys)), lit(1))
    # Hashing the partition ID spreads exact duplicates across salts. Unlike a random number or
    # the row's position, it is stable across task retries.
    row_hash = F.hash(spark_partition_id(), *df.columns)
    salted_df = df.withColumn("_salt", pmod(row_hash, n_splits))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_splits - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def count_duplicates(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its count. Duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by key. Rows with the same key must be exact duplicates.

    Spark shuffles every duplicate to the single task that holds the key's state. To keep a burst
    of redeliveries from overloading that task, duplicates within each Arrow batch are dropped
    before the shuffle. Only the key columns leave the JVM for this step.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(key_batch: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_batch))
        indexed_keys = pa.Table.from_struct_array(key_batch).append_column(
            "_row", [row_indices]
        )
        first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["_row_min"]))

    return stream_df.filter(
        is_first_in_batch.asNondeterministic()(struct(*keys))
    ).dropDuplicates(keys)


def expand_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Invert `count_duplicates`: repeat each row `copies` times, numbered from 0 in `copy_no`.

    Only rows with more than `COPIES_PER_CHUNK` copies are shuffled: they are split into chunks
    that separate tasks expand. Both branches reuse the same upstream shuffle, which runs once.
    """
    last_index = col("copies") - 1
    is_large = col("copies") > COPIES_PER_CHUNK
    zero = lit(0).cast("long")
    offsets = sequence(zero, last_index, lit(COPIES_PER_CHUNK).cast("long"))
    copy_indices = sequence(
        "_start", least(col("_start") + (COPIES_PER_CHUNK - 1), last_index)
    )
    large_df = (
        df.filter(is_large)
        .withColumn("_start", explode(offsets))
        .repartition(*keys, "_start")
    )
    chunks_df = df.filter(~is_large).withColumn("_start", zero).union(large_df)
    return chunks_df.withColumn("copy_no", explode(copy_indices)).drop(
        "_start", "copies"
    )
