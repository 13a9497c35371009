"""Tests that sequence packing preserves all tokens, respects capacity and adds little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.llm.inputs import resolve_vocabulary_path
from lapsewatch.llm.packing import (
    Piece,
    fill_sequences,
    solve_subset_sum,
    pack_documents,
    explode_sequence_pieces,
)
from lapsewatch.llm.queries import TOKENIZER, packing_layout
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    random_text,
    read_corpus_rows,
)
from tests.support import to_tuples


@pytest.fixture(scope="module")
def id_bytes():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER))
    tokenizer.encode_special_tokens = True

    def encode(text):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*token_ids, 0], "<u4").tobytes()

    return encode


def make_pieces(lengths):
    return [Piece(n, 0, length, bytes(4 * length)) for n, length in enumerate(lengths)]


def get_piece_lengths(sequences):
    return [[piece.length for piece in pieces] for pieces in sequences]


@given(st.lists(st.integers(1, 40), max_size=12), st.integers(0, 60))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    pending_by_length = {
        length: range(count) for length, count in Counter(lengths).items()
    }
    selected = Counter(solve_subset_sum(pending_by_length, capacity))
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        reachable_sums
    )


def test_finds_exact_fit_where_greedy_packing_fails():
    sequences = fill_sequences(make_pieces([5, 4, 3, 3, 3, 2]), 10, max_slack=10)
    assert [sorted(lengths) for lengths in get_piece_lengths(sequences)] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_splits_piece_only_when_max_slack_is_exceeded():
    assert get_piece_lengths(fill_sequences(make_pieces([7] * 3), 10, 3)) == [
        [7],
        [7],
        [7],
    ]
    assert get_piece_lengths(fill_sequences(make_pieces([7] * 3), 10, 2)) == [
        [7, 3],
        [7, 3],
        [1],
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("capacity", "pool_size"), [(64, 5), (1024, 8192)])
def test_edge_case_documents_round_trip(spark, id_bytes, capacity, pool_size):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 60_000),
        *(random_text(n, rng.randrange(90)) for n in range(200)),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    tokenizer_path = resolve_vocabulary_path(TOKENIZER)
    sequences_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_path, capacity, pool_size=pool_size
    )
    sequences_df = sequences_df.cache()
    for sequence in sequences_df.collect():
        end_offsets = np.cumsum([piece.length for piece in sequence.pieces])
        assert [piece.offset for piece in sequence.pieces] == [0, *end_offsets[:-1]]
        assert sequence.token_bytes[4 * end_offsets[-1] :] == bytes(
            4 * (capacity - sequence.n_tokens)
        )
    assert sequences_df.select("sequence_id").distinct().count() == sequences_df.count()
    reconstructed = defaultdict(bytes)
    expected = defaultdict(bytes)
    for piece in explode_sequence_pieces(sequences_df).orderBy("start").collect():
        reconstructed[piece.doc_id] += piece.token_bytes
    for doc_id, text in rows:
        expected[doc_id] += id_bytes(text)
    assert reconstructed == expected


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), resolve_vocabulary_path(TOKENIZER)
        ).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a byte-level tokenizer"):
        pack_documents(
            make_documents_df(spark, []), resolve_vocabulary_path("word_bpe_49k.json")
        )


def test_sample_layout_is_lossless_with_little_padding(spark, inputs, id_bytes):
    documents = read_corpus_rows(inputs["sample"], "documents")
    bytes_by_doc = {row["doc_id"]: id_bytes(row["text"]) for row in documents}
    layout_df = packing_layout(spark, inputs["sample"])
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in sorted(
        to_tuples(layout_df)
    ):
        assert start == doc_lengths[doc_id] and 4 * doc_tokens == len(
            bytes_by_doc[doc_id]
        )
        assert checksum == zlib.crc32(
            bytes_by_doc[doc_id][4 * start : 4 * (start + length)]
        )
        doc_lengths[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {
        doc_id: len(data) // 4 for doc_id, data in bytes_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)
    assert "hashpartitioning" not in get_physical_plan(layout_df)
