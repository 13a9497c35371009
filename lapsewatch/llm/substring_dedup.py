"""Exact substring deduplication across documents using Aho-Corasick automata.

Documents are hash-partitioned into blocks of a few megabytes. Each block builds automata only for
the passages that can occur in it, so a text is scanned by a few automata regardless of corpus size.

1. **Filter.** A window's *anchor* is its minimizer, the smallest hash among its shorter n-grams.
   Identical windows have the same anchor and adjacent windows usually share one, so counting
   anchors cheaply rules out most text.
2. **Verify.** Segments with a repeated anchor are shuffled together and compared word by word. This
   yields the duplicate passages, each with its *owner*, the smallest document id containing it.
3. **Match.** Each block receives one position for each of its passages, compiles the passages into
   automata, and scans all its documents to find every occurrence.

Anchors and segments are deduplicated within each block before the shuffle, so even a passage shared
by a third of the corpus costs only one row per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from lapsewatch.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    split_by_weight,
)
from lapsewatch.llm.words import TokenizedTexts, ngram_hashes

BLOCK_BYTES = 2 << 20
AUTOMATON_WORDS = 750_000
HOT_ANCHOR_THRESHOLD = 4096

_ANCHOR_SCHEMA = "block long, anchor long, uses long"
_SEGMENT_SCHEMA = (
    "block long, route long, text binary, start long, first_doc long, last_doc long"
)
_PASSAGE_SCHEMA = "block long, start long, length long, owner long"
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"
_NO_DOCUMENT = np.iinfo(np.int64).min


def _find_runs(
    starts: np.ndarray, keys: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of up to `max_length` adjacent same-key windows."""
    index = np.arange(len(starts))
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (np.diff(starts) != 1) | (keys[1:] != keys[:-1])
    run_starts = np.flatnonzero(
        (index - np.maximum.accumulate(index * is_run_start)) % max_length == 0
    )
    return run_starts, np.diff(run_starts, append=len(starts))


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort rows deterministically so that word positions are consistent across steps."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _encode_as_symbols(word_ids: np.ndarray) -> str:
    """Encode each word id as two characters from disjoint alphabets, keeping matches word-aligned.

    The resulting automaton is a third of the size of one built from the raw text.
    """
    base = math.isqrt(word_ids.max(initial=0)) + 1
    high, low = np.divmod(word_ids, base)
    return (
        np.column_stack([high + 1, low + 1 + base])
        .astype("<u2")
        .tobytes()
        .decode("utf-16-le")
    )


def _add_block_column(block: pa.Table, rows: pa.Table) -> pa.Table:
    return rows.add_column(0, "block", pa.repeat(block["block"][0], len(rows)))


def _remove_words(
    texts: pa.Array, words: TokenizedTexts, is_removed: np.ndarray
) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from the texts."""
    removed_idx = np.flatnonzero(is_removed)
    next_word_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
    stops = np.minimum(
        next_word_starts, words.byte_bounds[words.text_of[removed_idx] + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([words.starts[removed_idx], stops]).ravel()]
    )
    keep_mask = np.repeat(
        np.arange(len(boundaries)) % 2 == 0, np.diff(boundaries, append=len(words.data))
    )
    removed_bytes = lengths_to_offsets(stops - words.starts[removed_idx])[
        np.searchsorted(removed_idx, words.bounds)
    ]
    cleaned = to_binary_array(
        words.data[keep_mask], words.byte_bounds - removed_bytes
    ).cast(texts.type)
    return pc.if_else(texts.is_valid(), cleaned, texts)


def _get_removed_spans(words: TokenizedTexts, is_removed: np.ndarray) -> pa.ListArray:
    removed_idx = np.flatnonzero(is_removed)
    run_starts, lengths = _find_runs(
        removed_idx, words.text_of[removed_idx], len(is_removed) + 1
    )
    starts = removed_idx[run_starts]
    fields = [starts - words.bounds[words.text_of[starts]], lengths]
    spans = pa.StructArray.from_arrays(fields, ["start", "length"])
    return to_list_array(spans, np.searchsorted(starts, words.bounds))


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side deduplication steps, each applied to one block or one partition of segments."""

    window: int
    anchor: int
    automaton_words: int

    @property
    def _longest_run(self) -> int:
        return self.window - self.anchor + 1

    def _windows(
        self, block: pa.Table
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's words, their hashes, and each window's start position and anchor."""
        texts = pc.if_else(block["doc_id"].is_valid(), block["text"], None)
        words = TokenizedTexts(texts.combine_chunks())
        hashes = words.hashes()
        starts = words.phrase_starts(self.window)
        min_hashes = ngram_hashes(hashes, self.anchor)
        for _ in range(self._longest_run - 1):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        return words, hashes, starts, min_hashes[starts].view(np.int64)

    def count_anchors(self, block: pa.Table) -> pa.Table:
        _, _, starts, anchors = self._windows(block)
        run_starts, _ = _find_runs(starts, anchors, self._longest_run)
        distinct, counts = np.unique(anchors[run_starts], return_counts=True)
        return _add_block_column(block, pa.table({"anchor": distinct, "uses": counts}))

    def cut_stretches(self, block: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        """Extract the distinct segments with a repeated anchor, each with its shuffle key `route`.

        A hot anchor can occur in arbitrarily many distinct windows, so those windows are keyed by
        their full hash instead to avoid skew.
        """
        block = _sort_block(block)
        words, hashes, starts, anchors = self._windows(block)
        anchor_idx = (
            pc.index_in(anchors, repeated_anchors["anchor"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        starts = starts[anchor_idx >= 0]
        anchors = anchors[anchor_idx >= 0]
        anchor_idx = anchor_idx[anchor_idx >= 0]
        window_hashes = ngram_hashes(hashes, self.window)[starts].view(np.int64)
        shuffle_keys = np.where(
            repeated_anchors["crowded"].to_numpy()[anchor_idx], window_hashes, anchors
        )
        run_starts, run_lengths = _find_runs(starts, shuffle_keys, self._longest_run)
        segments = pa.table(
            {
                "route": shuffle_keys[run_starts],
                "text": words.spell(starts[run_starts], run_lengths + self.window - 1),
                "start": starts[run_starts],
                "doc": block["doc_id"].take(words.text_of[starts[run_starts]]),
            }
        )
        grouped = segments.group_by(["route", "text"], use_threads=False)
        distinct = grouped.aggregate([("start", "min"), ("doc", "min"), ("doc", "max")])
        renames = {"start_min": "start", "doc_min": "first_doc", "doc_max": "last_doc"}
        return _add_block_column(block, distinct.rename_columns(renames))

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the passages within each segment that also occur in an earlier document.

        Rows must be sorted by `route` and `first_doc`, so an owner never follows its duplicates.
        Only the distinct segments of the last `route` are carried over to the next batch.
        """
        carryover: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*carryover, batch])
            yield self._owned_passages(rows)
            last_group = rows.filter(pc.equal(rows["route"], rows["route"][-1]))
            last_group = last_group.take(
                pc.index_in(last_group["text"].unique(), last_group["text"])
            )
            processed = {
                **last_group.to_pydict(),
                "last_doc": [_NO_DOCUMENT] * len(last_group),
            }
            carryover = [pa.record_batch(processed, rows.schema)]

    def _owned_passages(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(segments["text"])
        starts = words.phrase_starts(self.window)
        segment_idx = words.text_of[starts]
        windows = sliding_window_view(words.numbered()[0], self.window)[starts]
        byte_offsets = np.arange(len(starts) + 1) * self.window * windows.itemsize
        window_ids = (
            to_binary_array(windows.ravel(), byte_offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        owners = np.full(len(starts), np.iinfo(np.int64).max)
        np.minimum.at(owners, window_ids, segments["first_doc"].to_numpy()[segment_idx])
        is_duplicate = owners[window_ids] < segments["last_doc"].to_numpy()[segment_idx]
        starts = starts[is_duplicate]
        owners = owners[window_ids[is_duplicate]]
        run_starts, run_lengths = _find_runs(starts, owners, self._longest_run)
        segment_idx = words.text_of[starts[run_starts]]
        offsets = starts[run_starts] - words.bounds[segment_idx]
        return pa.record_batch(
            {
                "block": segments["block"].take(segment_idx),
                "start": segments["start"].to_numpy()[segment_idx] + offsets,
                "length": run_lengths + self.window - 1,
                "owner": owners[run_starts],
            }
        )

    def _occurrences(
        self, words: TokenizedTexts, passages: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start positions, exclusive end positions and owners of each automaton's matches."""
        symbols = _encode_as_symbols(words.numbered()[0])
        starts = passages["start"].to_numpy()
        lengths = passages["length"].to_numpy()
        spans = list(
            map(slice, (2 * starts).tolist(), (2 * (starts + lengths)).tolist())
        )
        for shard in split_by_weight(lengths, self.automaton_words):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for passage_id, span in enumerate(spans[shard], shard.start):
                automaton.add_word(symbols[span], passage_id)
            automaton.make_automaton()
            matches = np.fromiter(
                chain.from_iterable(automaton.iter(symbols)), np.int64
            )
            end_indices, passage_ids = matches.reshape(-1, 2).T
            stops = end_indices // 2 + 1
            yield stops - lengths[passage_ids], stops, passages["owner"].to_numpy()[
                passage_ids
            ]

    def remove_passages(self, block: pa.Table, passages: pa.Table) -> pa.Table:
        block = _sort_block(block)
        texts = block["text"].combine_chunks()
        words = TokenizedTexts(texts)
        doc_ids = block["doc_id"].fill_null(_NO_DOCUMENT).to_numpy()
        match_ends = np.zeros(len(words.starts), np.int64)
        for starts, stops, owners in self._occurrences(words, passages):
            text_idx = words.text_of[starts]
            is_duplicate = (text_idx == words.text_of[stops - 1]) & (
                owners < doc_ids[text_idx]
            )
            np.maximum.at(match_ends, starts[is_duplicate], stops[is_duplicate])
        is_removed = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        return pa.table(
            {
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
                "removed_spans": _get_removed_spans(words, is_removed),
                "text": _remove_words(texts, words, is_removed),
                "rest": block["rest"],
            }
        )


def _assign_blocks(
    docs: DataFrame, id_column: str, text_column: str, block_bytes: int
) -> DataFrame:
    """Return each row's `block`, `doc_id` and `text`, plus the row with its text blanked as `rest`."""
    total_bytes = docs.agg(F.sum(octet_length(text_column))).first()[0] or 0
    n_blocks = max(
        total_bytes // block_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    return docs.select(
        pmod(xxhash64(id_column, text_column), lit(n_blocks)).alias("block"),
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("binary").alias("text"),
        struct("*").withField(text_column, lit("")).alias("rest"),
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    anchor_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    automaton_words: int = AUTOMATON_WORDS,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs in a document with a smaller id.

    Each input row is returned as a `document` struct with all its columns and the deduplicated
    text, alongside `n_words`, `n_removed` and `removed_spans` (zero-based word positions). Words
    are matched exactly, windows are evaluated on the original text, and trailing whitespace is
    removed with each word. `anchor_words`, `block_bytes`, `automaton_words` and `crowded_anchor`
    affect only performance, never the result.

    Null text stays null, and text shorter than a window is unchanged. Duplicates within a document
    or between rows with the same id are kept. Rows with a null id are neither modified nor matched
    against. Empty input produces an empty result.
    """
    if min(window_words, anchor_words) < 1:
        raise ValueError("windows and anchors need at least one word")
    steps = _DedupSteps(window_words, min(anchor_words, window_words), automaton_words)
    rows = _assign_blocks(docs, id_column, text_column, block_bytes)
    # All three steps reuse the same shuffle of the documents.
    blocks = rows.groupBy("block")

    anchor_count = F.sum("uses").over(Window.partitionBy("anchor"))
    repeated_anchors = (
        blocks.applyInArrow(lambda block: steps.count_anchors(block), _ANCHOR_SCHEMA)
        .withColumn("uses", anchor_count)
        .filter("uses > 1")
        .select("block", "anchor", (col("uses") > crowded_anchor).alias("crowded"))
    )
    passages = (
        blocks.cogroup(repeated_anchors.groupBy("block"))
        .applyInArrow(
            lambda block, anchors: steps.cut_stretches(block, anchors), _SEGMENT_SCHEMA
        )
        .repartition("route")
        .sortWithinPartitions("route", "first_doc")
        .mapInArrow(steps.confirm, _PASSAGE_SCHEMA)
    )
    output_schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), *rows.select("text", "rest").schema]
    )
    deduplicated = blocks.cogroup(passages.groupBy("block")).applyInArrow(
        lambda block, block_passages: steps.remove_passages(block, block_passages),
        output_schema,
    )
    document = col("rest").withField(text_column, col("text").cast("string"))
    return deduplicated.select(
        document.alias("document"), "n_words", "n_removed", "removed_spans"
    )
