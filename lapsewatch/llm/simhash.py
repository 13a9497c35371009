"""SimHash near-duplicate detection, with candidate pairs generated and pruned by pigeonring.

Split the 64 bits into a ring of `m = d + 1` segments. If two fingerprints are within Hamming
distance `d`, there is a starting segment from which every chain of `n` segments differs in at most
`n * d / m` bits. The first segment must therefore match exactly, and the first two can differ in at
most one bit, so one half of the second also matches. These bits form the bucket key. Longer chains
then prune the candidate pairs in each bucket before the full fingerprints are compared.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from lapsewatch.llm.batches import rebatch_by_text_size
from lapsewatch.llm.components import LINK_SCHEMA, UnionFind, connected_components
from lapsewatch.llm.tiles import (
    BLOCK_ROWS,
    assign_tiles,
    map_tiles,
    to_signed_int64,
    generate_tile_pairs,
)
from lapsewatch.operators.skew import lookup_join, repartition_small_input
from lapsewatch.session import scratch_table

HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased first. Text shorter than `shingle_words` words forms a single
    shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(length)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big")


class Pigeonring:
    """Bucket key masks and chain filters for a given maximum Hamming distance."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < 32:
            raise ValueError("the greatest distance must lie between 0 and 31 bits")
        n_segments = max_distance + 1
        bit_ranges = list(pairwise(64 * n // n_segments for n in range(n_segments + 1)))
        self._max_distance = max_distance
        self._segments = [(1 << high) - (1 << low) for low, high in bit_ranges]
        self._halves = [
            (1 << (low + high) // 2) - (1 << low) for low, high in bit_ranges
        ]

    def _chain(self, start: int, length: int) -> int:
        return sum((self._segments * 2)[start : start + length])

    def keys(self) -> list[tuple[int, int]]:
        """Return (start segment, mask) pairs; near duplicates match under at least one mask."""
        keys = set()
        for start, segment in enumerate(self._segments):
            half = (self._halves * 2)[start + 1]
            keys |= {
                (start, segment | half),
                (start, segment | (self._chain(start + 1, 1) - half)),
            }
        return sorted(keys)

    def near(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass every chain filter; the last covers all 64 bits."""
        n_segments = len(self._segments)
        candidates = np.arange(len(differences))
        for length in range(min(2, n_segments), n_segments + 1):
            chain_masks = np.array(
                [self._chain(start, length) for start in range(n_segments)], np.uint64
            )
            distances = np.bitwise_count(differences & chain_masks[starts])
            in_range = distances <= length * self._max_distance // n_segments
            candidates = candidates[in_range]
            differences = differences[in_range]
            starts = starts[in_range]
        return candidates


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            contents = batch["text"].fill_null(b"").to_pylist()
            hashes = np.array(
                [compute_simhash(text, shingle_words) for text in contents], np.uint64
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": hashes.view(np.int64)}
            )

    rows = repartition_small_input(texts).mapInArrow(
        hash_batches, "doc_id long, fingerprint long"
    )
    return rows.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))


def _find_near_duplicate_links(
    fingerprints: DataFrame, ring: Pigeonring, block_rows: int
) -> DataFrame:
    """Return `id` edges that put every pair of near-duplicate fingerprints in the same component."""

    def find_links(tiles: pa.RecordBatch) -> pa.RecordBatch:
        hashes = tiles["fingerprint"].to_numpy().view(np.uint64)
        starts = tiles["start"].to_numpy()
        union_find = UnionFind(tiles["id"].to_numpy())
        for left, right in generate_tile_pairs(tiles):
            matches = ring.near(hashes[left] ^ hashes[right], starts[left])
            union_find.link(left[matches], right[matches])
        return union_find.links()

    bucket_keys = [
        struct(
            lit(start).alias("start"),
            xxhash64(
                lit(table_idx), col("fingerprint").bitwiseAND(to_signed_int64(mask))
            ).alias("bucket"),
        )
        for table_idx, (start, mask) in enumerate(ring.keys())
    ]
    entries = fingerprints.select("id", "fingerprint", inline(array(*bucket_keys)))
    return map_tiles(assign_tiles(entries, block_rows), find_links, LINK_SCHEMA)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits, with no false negatives.
    Identical fingerprints are deduplicated before the search.
    """
    ring = Pigeonring(max_distance)
    doc_fingerprints = scratch_table(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    min_ids = doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    distinct = scratch_table(min_ids, "fingerprint-classes")
    components = connected_components(
        _find_near_duplicate_links(distinct, ring, block_rows)
    )
    component_lookup = distinct.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select("fingerprint", coalesce("component", "id").alias("component_id"))
    grouped = lookup_join(doc_fingerprints, component_lookup, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each `doc_id`, its 64-bit `fingerprint` and its group's smallest id as `component_id`.

    Text is never truncated. Null or blank text has fingerprint 0 and is matched like any other.
    Rows with the same id are treated as one document with their minimum fingerprint, and rows with
    a null id are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("binary").alias("text"),
    ).filter("doc_id IS NOT NULL")
    return group_fingerprints(_compute_fingerprints(texts, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id and preserving all columns.

    See `find_near_duplicate_groups`. Rows with a null id are not grouped and are always kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicate_ids = groups.filter("doc_id <> component_id").select("doc_id")
    rows = docs.select(
        col(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    id_window = Window.partitionBy("doc_id").orderBy(xxhash64(col("row")[text_column]))
    deduplicated = (
        rows.filter("doc_id IS NOT NULL")
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("copy_no", row_number().over(id_window))
        .filter("copy_no = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(col(id_column).isNull()))
