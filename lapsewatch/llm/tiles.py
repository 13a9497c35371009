"""Skew-tolerant all-pairs comparison within hash buckets.

A hot bucket is split into blocks, and each pair of blocks forms a *tile*. Every pair of entries in
a bucket falls in exactly one tile, so no task has to hold an entire hot bucket. Pairs are only
materialized inside a task, in bounded batches.

Each entry is shuffled once per block in its bucket. Once there are enough tiles to saturate a
cluster, the block size grows instead of the block count, up to a limit that fits in a task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapsewatch.llm.batches import lengths_to_indices, split_by_weight, rebatch_by_key
from lapsewatch.operators.skew import lookup_join
from lapsewatch.session import scratch_table

BLOCK_ROWS = 512
TARGET_BLOCK_COUNT = 64
MAX_BLOCK_GROWTH = 8
PAIRS_PER_BATCH = 1 << 16


def to_signed_int64(mask: int) -> int:
    """Reinterpret an unsigned 64-bit mask as a signed integer, as Spark requires."""
    return mask - ((mask >> 63) << 64)


def count_blocks(size: Column, block_size: int) -> Column:
    """Return the block count for `size`, capping blocks at `MAX_BLOCK_GROWTH` times `block_size`."""
    block_limit = greatest(
        ceil(size / (block_size * MAX_BLOCK_GROWTH)), lit(TARGET_BLOCK_COUNT)
    )
    return least(ceil(size / block_size), block_limit)


def assign_tiles(entries: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replicate entries across tiles, replacing `bucket` with `tile` and `side`.

    Blocks are assigned by hashing `id`. Within a tile, side 0 is paired with itself and side -1
    with side 1.
    """
    block_counts = entries.groupBy("bucket").agg(
        count_blocks(count("*"), block_rows).alias("blocks")
    )
    hot_buckets = scratch_table(block_counts.filter("blocks > 1"), "crowded-buckets")
    n_blocks = coalesce("blocks", lit(1))
    replicated = lookup_join(entries, hot_buckets, ["bucket"], "left").select(
        *entries.columns,
        pmod(xxhash64("id"), n_blocks).alias("own"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    side = signum(col("own") - col("other")).cast("byte")
    return replicated.withColumns({"tile": tile, "side": side}).drop(
        "bucket", "own", "other"
    )


def map_tiles(
    tiled: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to batches of complete tiles, sorted as `generate_tile_pairs` requires."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_key(batches, "tile"))

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(map_batches, schema)
    )


def generate_tile_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs in these tiles, in batches of about `PAIRS_PER_BATCH`."""
    tile = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    base_key = 3 * np.cumsum(np.append(False, tile[1:] != tile[:-1]))
    row_key = base_key + side
    match_key = base_key - side
    first_match = np.maximum(
        np.searchsorted(row_key, match_key), np.arange(len(tile)) + 1
    )
    pair_counts = np.maximum(
        np.searchsorted(row_key, match_key, "right") - first_match, 0
    )
    for chunk in split_by_weight(pair_counts, PAIRS_PER_BATCH):
        rows, offsets = lengths_to_indices(pair_counts[chunk])
        yield rows + chunk.start, first_match[chunk][rows] + offsets
