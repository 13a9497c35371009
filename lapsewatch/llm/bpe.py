"""Byte-level BPE encoding and decoding, implemented as tree reductions.

Encodings form a monoid: joining the encodings of two strings gives the encoding of their
concatenation. A string is recursively split into short leaves, whose tokens are joined bottom-up.

A join only needs to inspect tokens near the boundary. A token pair is *stable* if re-encoding its
bytes in isolation gives the same pair. A sequence is the encoding of its bytes if and only if all
adjacent pairs are stable, because the first merge across any token boundary would also happen in
isolation. The join therefore re-encodes a window around the boundary, doubling the window until
both of its edges are stable.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from lapsewatch.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_indices,
    split_by_weight,
    rebatch_by_text_size,
)
from lapsewatch.llm.word_cache import BYTES_PER_CALL, WordCache
from lapsewatch.operators.skew import repartition_small_input

# Pre-tokenization pattern for byte-level vocabularies; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 4
CHILDREN_PER_NODE = 256
_MAX_CACHE_ENTRIES = 1 << 17
_MAX_CACHE_KEY_LENGTH = 16
_IDS_PER_SLICE = 1 << 20

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank (also its token id) per line."""
    with open(path, "rb") as lines:
        fields = filter(None, map(bytes.split, lines))
        ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} does not have a token for every byte")
    return ranks


def merge_by_rank(data: bytes, ranks: Mapping[bytes, int]) -> Tokens:
    """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
    size = len(data)
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (boundary := token_end[start]) < size:
            rank = ranks.get(data[start : token_end[boundary]])
            if rank is not None:
                heapq.heappush(merge_heap, (rank, start, boundary, token_end[boundary]))

    for start in range(size):
        push_candidate(start)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if token_end[start] == boundary and token_end[boundary] == end:
            token_end[start], token_end[boundary], prev_start[end] = end, 0, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return tuple(ranks[data[start:end]] for start, end in enumerate(token_end) if end)


class TreeEncoder:
    """Divide-and-conquer BPE encoder. Short halves and windows recur, so they are cached."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._short_half = lru_cache(_MAX_CACHE_ENTRIES)(self.reduce)
        self._short_window = lru_cache(_MAX_CACHE_ENTRIES)(self._encode_anew)

    def reduce(self, data: bytes) -> Tokens:
        """Encode arbitrary bytes by recursively encoding and joining the two halves."""
        if len(data) <= LEAF_BYTES:
            return merge_by_rank(data, self._ranks)
        middle = len(data) // 2
        encode_half = (
            self._short_half if middle < _MAX_CACHE_KEY_LENGTH else self.reduce
        )
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two strings into the encoding of their concatenation."""
        radius = 1
        while True:
            prefix = left[:-radius]
            window = left[-radius:] + right[:radius]
            suffix = right[radius:]
            encode = (
                self._short_window
                if len(window) < _MAX_CACHE_KEY_LENGTH
                else self._encode_anew
            )
            reencoded = encode(window)
            if reencoded == window or (
                self._is_stable(prefix[-1:] + reencoded[:1])
                and self._is_stable(reencoded[-1:] + suffix[:1])
            ):
                return prefix + reencoded + suffix
            radius *= 2

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. A pattern match in the vocabulary stays a single token."""
        ids: list[int] = []
        offsets = [0]
        for word in words.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            for match in map(str.encode, self._split(word)):
                ids += (
                    (self._ranks[match],)
                    if match in self._ranks
                    else self.reduce(match)
                )
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _encode_anew(self, tokens: Tokens) -> Tokens:
        return merge_by_rank(b"".join(map(self._spelling.get, tokens)), self._ranks)

    def _is_stable(self, pair: Tokens) -> bool:
        return len(pair) < 2 or self._short_window(pair) == pair


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row's full text into `doc_id` and `ids`, without special tokens or a shuffle.

    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Merges of equal
    rank are applied left to right. Every row is encoded, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(TreeEncoder(broadcast_ranks.value).encode_words)
        for batch in rebatch_by_text_size(batches, BYTES_PER_CALL):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": cache.encode(batch["text"])}
            )

    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        make_valid_utf8(text_column).alias("text"),
    )
    return repartition_small_input(texts_df).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def _tree_concat(nodes: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate each text's `counts` nodes level by level until one root per text remains."""
    parent_counts = np.maximum(-(-counts // CHILDREN_PER_NODE), 1)
    text_indices, positions = lengths_to_indices(parent_counts)
    child_offsets = (
        lengths_to_offsets(counts)[text_indices] + positions * CHILDREN_PER_NODE
    )
    parents = pc.binary_join(
        to_list_array(nodes, np.append(child_offsets, len(nodes))), b""
    )
    return (
        parents if len(parents) == len(counts) else _tree_concat(parents, parent_counts)
    )


def decode_ids(
    encoded: DataFrame,
    ranks_file: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids to bytes, returning `doc_id`, `ids` and `decoded`.

    A null or empty list decodes to empty bytes. `decoded` is null if any token id is null or
    unknown. Rows and other columns are handled as in `encode_texts`.
    """
    id_to_token = {rank: token for token, rank in read_ranks(ranks_file).items()}
    unknown_id = max(id_to_token) + 1
    vocab = pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocab)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in split_by_weight(counts, _IDS_PER_SLICE):
                ids = batch["ids"][row_slice].flatten().fill_null(unknown_id).to_numpy()
                tokens = broadcast_vocab.value.take(
                    np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                )
                yield batch[row_slice].append_column(
                    "decoded", _tree_concat(tokens, counts[row_slice])
                )

    ids_df = encoded.select(
        col(id_column).cast("long").alias("doc_id"),
        col(ids_column).cast("array<int>").alias("ids"),
    )
    return ids_df.mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
