"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

Each document is split into as many full sequences as possible. Its remainder is buffered in a pool,
and a subset-sum search selects the remainders that best fill each additional sequence. Each task
packs its own partition, so tokens are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sized
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    make_valid_utf8,
    spark_partition_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from lapsewatch.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    rebatch_by_text_size,
)
from lapsewatch.llm.word_cache import BYTES_PER_CALL, WordCache, word_boundary_mask
from lapsewatch.operators.skew import repartition_small_input

ID_TYPE = np.dtype("<u4")
PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_bytes": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(PIECE_FIELDS, pa.int64()))),
    }
)
_WORDS_PER_STRING = 512
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    token_bytes: bytes

    @property
    def length(self) -> int:
        return len(self.token_bytes) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        token_bytes = self.token_bytes[
            start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize
        ]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, token_bytes)


def solve_subset_sum(
    items_by_length: Mapping[int, Sized], target: int
) -> dict[int, int]:
    """Return item counts by length whose total is closest to `target` without exceeding it.

    Bit `s` of `reachable` is set if the lengths seen so far can sum to `s`. Longer items are tried
    first and the search stops at an exact fit, which saves shorter items for later gaps.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    history = []
    for length in filter(items_by_length.get, range(target, 0, -1)):
        history.append((length, reachable))
        for _ in range(min(len(items_by_length[length]), target // length)):
            reachable |= (reachable << length) & target_mask
        if reachable >> target:
            break
    total, counts = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> total) & 1:
            counts[length] = counts.get(length, 0) + 1
            total -= length
    return counts


def fill_sequences(
    pool: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack short pieces into sequences, starting each with the longest remaining piece.

    A piece is split to fill the gap only if the best fit leaves more than `max_slack` tokens free.
    """
    pieces_by_length: dict[int, list[Piece]] = defaultdict(list)
    for piece in pool:
        pieces_by_length[piece.length].append(piece)

    def pop_piece(length: int) -> Piece:
        return (
            pieces_by_length[length].pop()
            if len(pieces_by_length[length]) > 1
            else pieces_by_length.pop(length)[0]
        )

    while pieces_by_length:
        pieces = [pop_piece(max(pieces_by_length))]
        for length, count in solve_subset_sum(
            pieces_by_length, capacity - pieces[0].length
        ).items():
            pieces += [pop_piece(length) for _ in range(count)]
        slack = capacity - sum(piece.length for piece in pieces)
        if slack > max_slack and pieces_by_length:
            longest = pop_piece(max(pieces_by_length))
            pieces.append(longest.part(0, slack))
            pieces_by_length[longest.length - slack].append(
                longest.part(slack, longest.length)
            )
        yield pieces


def _pack(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_size: int
) -> Iterator[list[Piece]]:
    pool: list[Piece] = []
    for document in documents:
        for start in range(0, document.length, capacity):
            piece = document.part(start, start + capacity)
            if piece.length == capacity:
                yield [piece]
            else:
                pool.append(piece)
        if len(pool) >= pool_size:
            yield from fill_sequences(pool, capacity, max_slack)
            pool = []
    yield from fill_sequences(pool, capacity, max_slack)


def _load_byte_level_tokenizer(path: str) -> tuple[str, np.ndarray]:
    """Return the tokenizer's serialized JSON and the byte length of each token, indexed by id."""
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not splits_words
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves its text unchanged"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_sizes = [
        len(tokenizer.id_to_token(token_id))
        for token_id in range(tokenizer.get_vocab_size())
    ]
    return tokenizer.to_str(), np.array(token_sizes)


def _cached_tokenizer(tokenizer_json: str, token_sizes: np.ndarray) -> WordCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode_string(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_words(words: pa.Array) -> pa.ListArray:
        # Per-call overhead dominates, so concatenate words wherever their boundaries are preserved.
        data, offsets = flatten_bytes(words)
        is_string_boundary = ~word_boundary_mask(data)[offsets]
        is_string_boundary[::_WORDS_PER_STRING] = is_string_boundary[-1] = True
        strings = (
            to_binary_array(data, offsets[is_string_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(map(encode_string, strings)), np.int32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(token_sizes[ids]), offsets)
        )

    return WordCache(encode_words)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], cache: WordCache, eos_bytes: bytes
) -> Iterator[Piece]:
    for batch in rebatch_by_text_size(batches, BYTES_PER_CALL):
        encoded = cache.encode(batch["text"])
        ids = encoded.values.to_numpy().astype(ID_TYPE)
        offsets = encoded.offsets.to_pylist()
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield Piece(
                doc_id, 0, stop - start + 1, ids[start:stop].tobytes() + eos_bytes
            )


def _build_sequence_row(
    sequence_id: int, pieces: list[Piece], capacity: int, pad_bytes: bytes
) -> dict:
    piece_records, n_tokens = [], 0
    for piece in pieces:
        piece_records.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    token_bytes = b"".join(piece.token_bytes for piece in pieces) + pad_bytes * (
        capacity - n_tokens
    )
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "token_bytes": token_bytes,
        "pieces": piece_records,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_slack: int = 16,
    pool_size: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack them into fixed-length sequences.

    Returns one row per sequence with a unique `sequence_id`, `n_tokens`, `pieces` and `token_bytes`
    (`capacity` little-endian 32-bit token ids, padded with `eos_id`). Padding is at most
    `max_slack` tokens, except in the last sequence of each pool of `pool_size` remainders. With
    `max_slack=capacity`, remainders are never split.

    Null or empty text produces only `eos_id`, and special tokens in the text are encoded as plain
    text. Every row is packed, including duplicates and rows with a null id. Among remainders of
    equal length, the highest document id is packed first. Other columns are ignored, and empty
    input produces empty output.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "the capacity must be positive and the slack must not be negative"
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        _load_byte_level_tokenizer(tokenizer_file)
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(filter(len, batches), None)
        if first_batch is None:
            return
        documents = _tokenize_batches(
            chain([first_batch], batches),
            _cached_tokenizer(*tokenizer_broadcast.value),
            eos_bytes,
        )
        sequences = _pack(documents, capacity, max_slack, pool_size)
        indexed_sequences = enumerate(
            sequences, first_batch["partition"][0].as_py() << 32
        )
        rows = (
            _build_sequence_row(sequence_id, pieces, capacity, eos_bytes)
            for sequence_id, pieces in indexed_sequences
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, SEQUENCE_SCHEMA)

    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        make_valid_utf8(text_column).alias("text"),
    )
    # Sort within partitions so that a retried task produces the same sequences and sequence ids.
    sorted_df = repartition_small_input(texts_df).sortWithinPartitions("doc_id", "text")
    partitioned_df = sorted_df.withColumn("partition", spark_partition_id())
    return partitioned_df.mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `sequence_id` and its slice of `token_bytes`."""
    start_byte = (col("offset") * ID_TYPE.itemsize + 1).cast("int")
    n_bytes = (col("length") * ID_TYPE.itemsize).cast("int")
    pieces_df = sequences.select(inline("pieces"), "sequence_id", "token_bytes")
    return pieces_df.withColumn(
        "token_bytes", substring("token_bytes", start_byte, n_bytes)
    )
