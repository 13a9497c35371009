"""Tests that the Hamming index has high recall and matches no pair below the cosine threshold."""

import math
from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm.embedding_dedup import find_near_duplicate_vectors
from lapsewatch.llm.hamming_index import fit_index, learn_rotation, normalize_rows
from lapsewatch.llm.queries import near_duplicate_embeddings
from tests.llm.support import (
    reference_connected_components,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import large_data_session, assert_same_rows, make_df, to_tuples


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(make_df(spark, schema, rows))


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Rotate each unit vector in a random direction to a given cosine similarity with its input."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    is_match = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    edges = ids[np.argwhere(np.triu(is_match, 1))].tolist()
    degrees = Counter(np.ravel(edges).tolist())
    component_ids = reference_connected_components(ids.tolist(), edges)
    return [
        (n, degrees[n], component_ids[n], component_ids[n] == n) for n in ids.tolist()
    ]


def test_rotation_is_orthogonal_and_reduces_quantization_error():
    points = np.random.default_rng(0).normal(size=(2_000, 8)) * [9, 5, 1, 1, 1, 1, 1, 1]
    rotation = learn_rotation(points, np.random.default_rng(1))
    assert rotation @ rotation.T == pytest.approx(np.eye(8), abs=1e-9)
    assert np.abs(points @ rotation).sum() > 1.4 * np.abs(points).sum()


def test_bits_are_balanced_for_uncentered_vectors():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(1, 1, (3_000, 24)))
    codes = fit_index(unit_vectors, 8, 0.93, 0.99).quantiser.encode(unit_vectors)
    assert np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) == pytest.approx(
        0.5, abs=0.06
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (200, 0.7)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, offset):
    rng = np.random.default_rng(width)
    base_vectors = normalize_rows(rng.normal(offset, 1, (1_500, width)))
    rotated = [
        rotate_to_cosine(base_vectors[:1_000], 0.9301, rng),
        rotate_to_cosine(base_vectors[1_000:], 0.9299, rng),
    ]
    rows = [
        (n, vector, n % 3)
        for n, vector in enumerate(np.vstack([base_vectors, *rotated]).tolist())
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), sample_rows=1_000
    )
    actual = dict(to_tuples(result_df.select("vec_id", "n_links")))
    expected = brute_force_dedup(rows)
    assert all(actual[vec_id] <= n_links for vec_id, n_links, *_ in expected)
    assert (
        sum(actual.values()) >= 0.97 * sum(n_links for _, n_links, *_ in expected) > 0
    )


def test_duplicates_dense_clusters_chains_and_labels_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = normalize_rows(rng.normal(size=(40, 32)))
    chain = [centroids[1:2]]
    for _ in range(25):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    cluster = rotate_to_cosine(np.repeat(centroids[:1], 150, axis=0), 0.995, rng)
    vectors = np.vstack(
        [centroids, *chain, cluster, *[centroids[:1]] * 100, cluster[:9]]
    ).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        *((vec_id, vector, 0) for vec_id, vector in zip(ids, vectors)),
        (-1, vectors[0], 1),
    ]
    embeddings_df = make_embeddings_df(large_data_session(spark), rows)
    result_df = find_near_duplicate_vectors(embeddings_df, recall=0.9999, block_rows=32)
    assert_same_rows(result_df, brute_force_dedup(rows))


def test_invalid_vectors_and_null_labels_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 10)]
    unmatched_rows += [(8, [1.0], None), (9, [1.0], None)]
    matched_rows = [
        (1, [1.0], 1),
        (1, [1.0], 1),
        (2, [1e300, 1e290], 1),
        (3, [1e-300, 0.0], 1),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, [*unmatched_rows, *matched_rows, (None, [1.0], 1)])
    )
    expected = [(n, 0, n, True) for n, *_ in unmatched_rows] + [
        (n, 2, 1, n == 1) for n in (1, 2, 3)
    ]
    assert_same_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).count() == 0


def test_sample_matches_brute_force(spark, inputs):
    rows = [
        tuple(row.values()) for row in read_corpus_rows(inputs["sample"], "embeddings")
    ]
    assert_same_rows(
        near_duplicate_embeddings(spark, inputs["sample"]), brute_force_dedup(rows)
    )
