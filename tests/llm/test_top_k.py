"""Tests that branch-and-bound top-k search matches brute-force scoring exactly."""

import math
from itertools import zip_longest

import numpy as np
import pytest

from lapsewatch.llm.queries import nearest_embeddings
from lapsewatch.llm.top_k import ColumnStore, quantize, top_k_by_inner_product
from tests.llm.support import (
    run_reference_query,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, to_tuples


def make_vectors_df(spark, rows, element_type="long"):
    return with_conflicting_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = (
            (-sum(x * y for x, y in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("magnitude", "block_components"), [(1, 200), (99, 10**6), (5 * 10**8, 900)]
)
def test_handles_ties_duplicates_and_large_scores_across_block_sizes(
    spark, magnitude, block_components
):
    rng = np.random.default_rng(magnitude)
    rows = list(
        enumerate(rng.integers(-magnitude, magnitude + 1, (300, 9)).tolist(), -20)
    )
    rows += [(400, [0] * 9), (410, []), (420, [1, 1]), rows[0]]
    rows += [(500 + n, rows[1][1]) for n in range(99)]
    vectors_df = make_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = top_k_by_inner_product(
        queries_df, vectors_df, 5, block_components=block_components
    )
    query_vectors = {vec_id: vector for vec_id, vector in rows if vec_id % 10 == 0}
    assert sorted(to_tuples(result_df)) == sorted(
        brute_force_top_k(query_vectors.items(), rows, 5)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("magnitude", [1, 99, 5 * 10**8])
def test_chunked_search_of_enlarged_blocks_matches_brute_force(spark, magnitude):
    rng = np.random.default_rng(magnitude)
    rows = list(enumerate(rng.integers(-magnitude, magnitude + 1, (4_000, 8)).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id % 400 = 0")
    result_df = top_k_by_inner_product(queries_df, vectors_df, 3, block_components=80)
    assert sorted(to_tuples(result_df)) == sorted(
        brute_force_top_k(rows[::400], rows, 3)
    )


def test_pruning_keeps_candidates_tied_with_score_threshold():
    vectors = np.random.default_rng(0).integers(-1, 2, (2_000, 8))
    exact_scores = vectors @ vectors[0]
    store = ColumnStore(np.arange(2_000), vectors, float)
    for threshold in range(exact_scores.max() + 2):
        ids, _ = store.survivors(vectors[0], 5, threshold)
        assert set(np.flatnonzero(exact_scores >= threshold)) <= set(ids)
    assert len(ids) <= 5


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
        [1e8, 1.0],
    ]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 2),
    ]
    vectors_df = make_vectors_df(spark, rows, "float").withColumn(
        "embedding", quantize("embedding")
    )
    score = 128 * 256 - 256
    assert_same_rows(
        top_k_by_inner_product(vectors_df, vectors_df),
        [(0, 1, 1, score), (1, 1, 0, score)],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_k_by_inner_product(vectors_df, empty_df).count() == 0
    assert top_k_by_inner_product(empty_df, vectors_df).count() == 0


def test_bounds_prune_most_candidates():
    vectors = np.random.default_rng(0).integers(-50, 50, (5_000, 64))
    ids, scores = ColumnStore(np.arange(5_000), vectors, float).survivors(vectors[0], 5)
    assert (
        5 <= len(ids) < 20 and scores.tolist() == (vectors[ids] @ vectors[0]).tolist()
    )


def test_sample_matches_reference_query_without_broadcast(spark, inputs):
    result_df = nearest_embeddings(spark, inputs["large"])
    assert_same_rows(
        result_df.collect(), run_reference_query(inputs["large"], "nearest_embeddings")
    )
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
