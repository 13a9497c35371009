"""Tests that the pigeonring search finds the same groups as an all-pairs fingerprint comparison."""

import random
from itertools import combinations

import numpy as np
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from lapsewatch.llm.queries import near_duplicate_documents
from lapsewatch.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from lapsewatch.llm.tiles import to_signed_int64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    reference_connected_components,
    read_corpus_rows,
)
from tests.support import large_data_session, assert_same_rows, make_df, to_tuples


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return reference_connected_components(fingerprints, edges)


@given(st.integers(0, 9), st.sets(st.integers(0, 63), max_size=11))
def test_pigeonring_matches_exactly_the_pairs_within_max_distance(
    max_distance, differing_bits
):
    ring = Pigeonring(max_distance)
    xor_diff = sum(1 << bit for bit in differing_bits)
    starts = np.array(
        [start for start, mask in ring.keys() if not xor_diff & mask], int
    )
    matches = ring.near(np.full(len(starts), xor_diff, np.uint64), starts)
    assert bool(len(matches)) == (len(differing_bits) <= max_distance)


def test_prunes_pair_early_when_chain_exceeds_threshold():
    three_bits_in_third_segment = np.full(2, 0b111 << 32, np.uint64)
    assert Pigeonring(3).near(
        three_bits_in_third_segment, np.array([0, 3])
    ).tolist() == [1]


def test_skewed_buckets_and_long_chains_match_brute_force(spark):
    rng = random.Random(3)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    random_walk = [rng.getrandbits(64)]
    for _ in range(150):
        random_walk.append(flip_random_bits(random_walk[-1], 3))
    values = [
        *random_walk,
        *[centre] * 200,
        *(flip_random_bits(centre, rng.randint(1, 6)) for _ in range(300)),
    ]
    fingerprints = dict(zip(rng.sample(range(-999, 999), len(values)), values))
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()]
    fingerprints_df = make_df(
        large_data_session(spark), "doc_id long, fingerprint long", rows
    )
    groups_df = group_fingerprints(fingerprints_df, block_rows=16).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, reference_groups(fingerprints).items())


def test_groups_and_deduplicates_edge_case_documents(spark):
    long_text = random_text(0, 70_000)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "ONE", "TWO\nwords", long_text, long_text + " more"]
        )
    )
    docs_df = make_documents_df(
        spark, [*texts.items(), (4, "one"), (None, "one"), (None, "one")]
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), groups[doc_id])
        for doc_id in texts
    ]
    assert sorted(to_tuples(find_near_duplicate_groups(docs_df))) == expected
    assert groups[len(texts) - 1] == len(texts) - 2
    deduplicated_df = drop_near_duplicates(docs_df)
    representatives = [(doc_id, texts[doc_id]) for doc_id in set(groups.values())]
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [*representatives, (None, "one"), (None, "one")],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_matches_brute_force(spark, inputs):
    documents = read_corpus_rows(inputs["sample"], "documents")
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in documents
    }
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(near_duplicate_documents(spark, inputs["sample"]), expected)
