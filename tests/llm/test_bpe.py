"""Tests that the tree encoder matches tiktoken and that decoding is lossless."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.bpe import (
    SPLIT_PATTERN,
    TreeEncoder,
    decode_ids,
    encode_texts,
    merge_by_rank,
    read_ranks,
)
from lapsewatch.llm.inputs import resolve_vocabulary_path
from lapsewatch.llm.queries import TOKEN_RANKS, token_round_trip
from lapsewatch.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, to_tuples

EDGE_CASE_CHARACTERS = "aeinst'01=.é東à \t\n\r\x1c\x85\xa0\u2003\u3000"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path(TOKEN_RANKS))


@pytest.fixture(scope="module")
def encoder(ranks):
    return TreeEncoder(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=60), min_size=1, max_size=6))
def test_encoding_matches_tiktoken(encoder, expected_ids, texts):
    cache = WordCache(encoder.encode_words, capacity=4)
    for batch in (texts, texts[::-1], []):
        encoded = cache.encode(pa.array(batch, pa.string()))
        assert encoded.to_pylist() == [expected_ids(text) for text in batch]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=40),
    st.text("ab", max_size=40),
)
def test_join_matches_encoding_concatenated_text_for_any_vocabulary(
    tokens, left, right
):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    encoder = TreeEncoder(ranks)
    expected = merge_by_rank((left + right).encode(), ranks)
    assert (
        encoder.join(encoder.reduce(left.encode()), encoder.reduce(right.encode()))
        == expected
    )


def test_join_expands_window_until_token_boundaries_stabilize():
    encoder = TreeEncoder({b"a": 0, b"b": 1, b"aa": 2})
    assert encoder.join((1, 0), (2, 2, 2, 2, 2, 1)) == (1, 2, 2, 2, 2, 2, 0, 1)


def test_edge_case_documents_round_trip(spark, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 60_000),
        "a" * 20_001,
        "=" * 5_000 + " " * 3_000 + "x",
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    vocab_path = resolve_vocabulary_path(TOKEN_RANKS)
    decoded = to_tuples(
        decode_ids(encode_texts(make_documents_df(spark, rows), vocab_path), vocab_path)
    )
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted(decoded, key=repr) == sorted(expected, key=repr)


def test_handles_invalid_utf8_and_unknown_token_ids(spark, expected_ids):
    vocab_path = resolve_vocabulary_path(TOKEN_RANKS)
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert to_tuples(encode_texts(invalid_utf8_df, vocab_path)) == [
        (1, expected_ids("a\ufffdb"))
    ]
    rows = list(enumerate([None, [], [64, 65], [64, None], [-1], [50_256], [10**9]]))
    encoded_df = with_conflicting_columns(
        make_df(spark, "doc_id long, ids array<int>", rows)
    )
    decoded = [
        row.decoded
        for row in decode_ids(encoded_df, vocab_path).orderBy("doc_id").collect()
    ]
    assert decoded == [b"", b"", b"ab", None, None, None, None]
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), vocab_path), vocab_path
        ).count()
        == 0
    )


def test_sample_digests_match_reference(spark, inputs, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        hashers = (
            hashlib.sha256(part.encode()) for part in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *(hasher.hexdigest() for hasher in hashers)

    documents = read_corpus_rows(inputs["sample"], "documents")
    expected = [build_expected_row(row["doc_id"], row["text"]) for row in documents]
    assert_same_rows(token_round_trip(spark, inputs["sample"]), expected)
