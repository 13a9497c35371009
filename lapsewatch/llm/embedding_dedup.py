"""Near-duplicate embedding detection with Hamming LSH tables and exact cosine reranking.

Exact duplicates are grouped so that each group is searched once. The hash tables store only binary
codes, and only entries with a candidate are joined back to their vectors. Each pair is scored in
the first table where it collides, and tasks emit only link counts and a spanning forest.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    min_by,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lapsewatch.llm.batches import to_padded_matrix
from lapsewatch.llm.components import LINK_SCHEMA, UnionFind, connected_components
from lapsewatch.llm.fitting import bounded_sample
from lapsewatch.llm.hamming_index import (
    CODE_WORDS,
    HammingIndex,
    fit_index,
    normalize_rows,
)
from lapsewatch.llm.tiles import (
    BLOCK_ROWS,
    assign_tiles,
    map_tiles,
    to_signed_int64,
    generate_tile_pairs,
)
from lapsewatch.operators.skew import lookup_join
from lapsewatch.session import scratch_table

# Target bucket size: the key length is chosen so that about this many unrelated vectors collide.
BUCKET_ROWS = 256
_CODE_COLUMNS = tuple(f"code_{word}" for word in range(CODE_WORDS))
_ELEMENTS_PER_BATCH = 1 << 20


def _prepare_embeddings(
    embeddings: DataFrame, id_column: str, vector_column: str, label_column: str
) -> DataFrame:
    """Select `id`, `vector`, a label hash `scope` and a 128-bit `content` hash (null if invalid)."""
    df = embeddings.select(id_column, vector_column, label_column).toDF(
        "id", "vector", "label"
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = col("label").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    hash_parts = [
        xxhash64(lit(part), "label", "vector").alias(part) for part in ("high", "low")
    ]
    return df.filter("id IS NOT NULL").select(
        col("id").cast("long"),
        "vector",
        xxhash64("label").alias("scope"),
        when(is_valid, struct(*hash_parts)).alias("content"),
    )


def _fit_index_on_sample(
    df: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> HammingIndex:
    valid_df = df.filter("content IS NOT NULL").select("id", "vector")
    n_rows, n_dims = valid_df.agg(count("*"), F.max(size("vector"))).first()
    sample = bounded_sample(valid_df, "id", sample_rows).toArrow()["vector"]
    unit_vectors = (
        normalize_rows(to_padded_matrix(sample, n_dims))
        if len(sample)
        else np.eye(n_dims or 1)
    )
    return fit_index(
        unit_vectors, max((n_rows // BUCKET_ROWS).bit_length(), 4), min_cosine, recall
    )


def _to_unit_vectors(vectors: pa.Array, index: HammingIndex) -> np.ndarray:
    return normalize_rows(to_padded_matrix(vectors, len(index.quantiser.centre)))


def _encode_vectors(df: DataFrame, index: HammingIndex) -> DataFrame:
    """Replace each vector with its binary code and deduplicate by id."""

    @arrow_udf(", ".join(f"{name} long" for name in _CODE_COLUMNS))
    def encode(vectors: pa.Array) -> pa.Array:
        codes = index.quantiser.encode(_to_unit_vectors(vectors, index)).view(np.int64)
        return pa.StructArray.from_arrays(list(codes.T), _CODE_COLUMNS)

    encoded_df = df.withColumn(
        "code", encode(when(col("content").isNotNull(), col("vector")))
    )
    min_record = F.min(struct("content", "scope", "code")).alias("least")
    return encoded_df.groupBy("id").agg(min_record).select("id", "least.*")


def _build_table_entries(groups_df: DataFrame, index: HammingIndex) -> DataFrame:
    masks = [
        lit([to_signed_int64(int(word)) for word in words]) for words in index.masks.T
    ]
    table_id = explode(sequence(lit(0), lit(len(index.masks) - 1))).alias("table")
    bucket_key = [
        col(name).bitwiseAND(words[col("table")])
        for name, words in zip(_CODE_COLUMNS, masks)
    ]
    return groups_df.select("id", "copies", "scope", "code.*", table_id).select(
        "id",
        "copies",
        *_CODE_COLUMNS,
        "table",
        xxhash64("scope", "table", *bucket_key).alias("bucket"),
    )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, index: HammingIndex
) -> Iterator[np.ndarray]:
    """Yield candidate pairs as 2 x N arrays of row indices into `tiles`."""
    codes = np.column_stack([tiles[name].to_numpy() for name in _CODE_COLUMNS]).view(
        np.uint64
    )
    table_ids = tiles["table"].to_numpy()
    for left_rows, right_rows in generate_tile_pairs(tiles):
        xor_codes = codes.take(left_rows, axis=0) ^ codes.take(right_rows, axis=0)
        candidates = index.candidates(xor_codes, table_ids[left_rows])
        yield np.stack([left_rows[candidates], right_rows[candidates]])


def _retrieve_candidates(tiled_df: DataFrame, index: HammingIndex) -> DataFrame:
    """Keep only the entries that have at least one candidate in their tile."""

    def filter_candidates(tiles: pa.RecordBatch) -> pa.RecordBatch:
        has_candidate = np.zeros(len(tiles), bool)
        for pairs in _generate_candidate_pairs(tiles, index):
            has_candidate[pairs] = True
        return tiles.filter(has_candidate)

    return map_tiles(tiled_df, filter_candidates, tiled_df.schema.toNullable())


def _rerank(
    candidates_df: DataFrame, index: HammingIndex, min_cosine: float
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Each output row holds an exact-duplicate group (`node`), its `parent` in a spanning forest, and
    the number of vectors it matched (`links`).
    """

    def verify_pairs(tiles: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = _to_unit_vectors(tiles["vector"], index)
        group_sizes = tiles["copies"].to_numpy()
        forest = UnionFind(tiles["id"].to_numpy())
        link_counts = np.zeros(len(forest.ids), np.int64)
        for pairs in _generate_candidate_pairs(tiles, index):
            n_chunks = pairs.size * unit_vectors.shape[1] // _ELEMENTS_PER_BATCH + 1
            for chunk in np.array_split(pairs, n_chunks, axis=1):
                matches = chunk[
                    :, np.einsum("ij,ij->i", *unit_vectors[chunk]) >= min_cosine
                ]
                np.add.at(
                    link_counts,
                    forest.node_of_row[matches].ravel(),
                    group_sizes[matches[::-1]].ravel(),
                )
                forest.link(*matches)
        return (
            forest.parents().append_column("links", link_counts).filter(link_counts > 0)
        )

    return map_tiles(candidates_df, verify_pairs, f"{LINK_SCHEMA}, links long")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.99,
    sample_rows: int = 5_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate vectors and return `vec_id`, `n_links`, `component_id` and `kept`.

    Two vectors are linked only if they have the same label and a cosine similarity of at least
    `min_cosine`. The index is fitted on at most `sample_rows` vectors and applied to all of them.
    Recall is approximately `recall` for pairs at the threshold, and higher for more similar pairs.
    `component_id` is the smallest id in the connected component, and `kept` is true for that id.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has
    a null label. Shorter vectors are zero-padded. Rows with the same id are deduplicated by content
    hash, and rows with a null id are dropped. Other columns are ignored, and empty input produces
    empty output.
    """
    if not (-1 <= min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError(
            "the cosine must lie between -1 and 1, and the recall between 0 and 1"
        )
    prepared_df = _prepare_embeddings(
        embeddings, id_column, vector_column, label_column
    )
    index = _fit_index_on_sample(prepared_df, min_cosine, recall, sample_rows)
    encoded_df = scratch_table(_encode_vectors(prepared_df, index), "vector-codes")
    grouped_by_content = encoded_df.filter("content IS NOT NULL").groupBy(
        "content", "scope", "code"
    )
    groups_df = scratch_table(
        grouped_by_content.agg(F.min("id").alias("id"), count("*").alias("copies")),
        "vector-classes",
    )

    candidates_df = _retrieve_candidates(
        assign_tiles(_build_table_entries(groups_df, index), block_rows), index
    )
    vectors_df = prepared_df.groupBy("id").agg(
        min_by("vector", "content").alias("vector")
    )
    links_df = scratch_table(
        _rerank(candidates_df.join(vectors_df.hint("merge"), "id"), index, min_cosine),
        "vector-links",
    )

    components_df = connected_components(links_df.filter("node <> parent"))
    group_results_df = (
        groups_df.select("content", "copies", col("id").alias("node"))
        .join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    return lookup_join(
        encoded_df.select("id", "content"), group_results_df, ["content"], "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component, id) = id AS kept",
    )
