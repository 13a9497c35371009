"""Tests that connected components and tiling stay exact across many tasks and Arrow batches."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from lapsewatch.llm.components import LINK_SCHEMA, connected_components
from lapsewatch.llm.tiles import assign_tiles, map_tiles, generate_tile_pairs
from tests.llm.support import reference_connected_components
from tests.support import large_data_session, assert_same_rows, make_df, to_tuples


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(400), 400)),
        *((2_000, leaf) for leaf in range(1_500, 2_500) if leaf != 2_000),
        *(rng.sample(range(-600, 0), 2) for _ in range(300)),
    ]
    edges_df = make_df(
        large_data_session(spark),
        LINK_SCHEMA,
        [(max(edge), min(edge)) for edge in edges],
    )
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in component_ids.items() if node != root]
    assert_same_rows(connected_components(edges_df), expected)


def test_tiling_emits_each_bucket_pair_once_and_bounds_tile_size(spark):
    session = large_data_session(spark)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    buckets = {0: range(120), 1: range(100, 109), 2: [7]}
    rows = [
        (bucket, member) for bucket, members in buckets.items() for member in members
    ]
    tiled_df = assign_tiles(
        make_df(session, "bucket long, id long", rows), block_rows=10
    )

    def list_pairs(tiles):
        pairs = np.sort(
            tiles["id"].to_numpy()[np.hstack(list(generate_tile_pairs(tiles)))], axis=0
        )
        return pa.record_batch(list(pairs), ["one", "other"])

    expected = [
        pair for members in buckets.values() for pair in combinations(members, 2)
    ]
    assert sorted(
        to_tuples(map_tiles(tiled_df, list_pairs, "one long, other long"))
    ) == sorted(expected)
    assert max(Counter(to_tuples(tiled_df.select("tile"))).values()) < 40
