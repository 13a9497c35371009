"""Tests that tiling generates each pair within a bucket exactly once, at a bounded cost."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from lapsewatch.llm.tiles import (
    TARGET_BLOCK_COUNT,
    count_blocks,
    assign_tiles,
    map_tiles,
    generate_tile_pairs,
)


def test_block_count_plateaus_at_target_until_max_block_size(spark):
    expected = {
        1: 1,
        10: 1,
        11: 2,
        640: 64,
        641: 64,
        5_120: 64,
        5_121: 65,
        80_000: 1_000,
    }
    counts = (
        spark.range(1)
        .select(*(count_blocks(lit(size), 10) for size in expected))
        .first()
    )
    assert list(counts) == list(expected.values())


def test_generates_each_bucket_pair_once_with_enlarged_blocks(spark):
    def list_pairs(tiles):
        ids = tiles["id"].to_numpy()
        pairs = np.hstack(
            [ids[np.stack(row_indices)] for row_indices in generate_tile_pairs(tiles)]
        )
        return pa.record_batch({"low": pairs.min(axis=0), "high": pairs.max(axis=0)})

    entries_df = spark.range(404).selectExpr(
        "id", "if(id < 400, 0, id DIV 2) AS bucket"
    )
    tiled_df = assign_tiles(entries_df, block_rows=1)
    assert tiled_df.count() == 400 * TARGET_BLOCK_COUNT + 4 * 2
    actual = (
        map_tiles(tiled_df, list_pairs, "low long, high long").toArrow().to_pydict()
    )
    expected = [(low, high) for low in range(400) for high in range(low + 1, 400)]
    assert sorted(zip(actual["low"], actual["high"])) == [
        *expected,
        (400, 401),
        (402, 403),
    ]
