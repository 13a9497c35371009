"""Exact top-k inner product search using branch and bound over a columnar layout.

Each pair of query and candidate blocks is processed in one task, which stores the candidates by
dimension. Scores are accumulated a few dimensions at a time. The remaining dimensions can add at
most the product of the two residual norms (Cauchy-Schwarz), so candidates whose upper bound is
below the k-th best score are pruned and the rest are compacted.

Large tables use larger blocks so that each vector is shuffled fewer times. A task then processes
its candidates in chunks, using the k-th best score so far as the next chunk's pruning threshold.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from lapsewatch.llm.batches import to_padded_matrix
from lapsewatch.llm.tiles import count_blocks

BLOCK_COMPONENTS = 1 << 20
DIMENSION_STEPS = 4
# Below this squared norm no score or bound can overflow 64 bits.
MAX_SQUARED_NORM = 2.0**62
_DOUBLE_EXACT_LIMIT = 2.0**52
_ROUNDING_MARGIN = 1 + 1e-9
_SHORTLIST_FACTOR = 4
_EMPTY_HITS = np.empty((0, 3), np.int64)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component `x` to `floor(scale * x)`, or null if not representable as int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


class ColumnStore:
    """Integer candidate vectors stored one row per dimension, by descending sum of squares."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dtype: type):
        sum_squares = np.square(vectors, dtype=float).sum(axis=0)
        self._order = np.argsort(-sum_squares, kind="stable")
        stride = math.ceil(len(sum_squares) / DIMENSION_STEPS)
        self._steps = [
            slice(start, start + stride) for start in range(0, len(sum_squares), stride)
        ]
        self._ids = ids
        self._columns = np.ascontiguousarray(vectors.T[self._order], dtype)
        self._remaining = self._remaining_norms(self._columns)

    def _remaining_norms(self, columns: np.ndarray) -> list[np.ndarray]:
        return [np.linalg.norm(columns[step.stop :], axis=0) for step in self._steps]

    def _score_to_reach(
        self, query: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
    ):
        """Return the k-th best full score among the candidates with the highest partial scores."""
        shortlist_size = min(_SHORTLIST_FACTOR * k, len(candidates))
        shortlist = candidates[
            np.argpartition(scores, -shortlist_size)[-shortlist_size:]
        ]
        return np.sort(query @ self._columns[:, shortlist])[-k]

    def survivors(
        self, query: np.ndarray, k: int, min_score: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the candidates that remain after top-`k` pruning.

        `min_score` is a score already reached by `k` candidates outside this store.
        """
        query = query[self._order].astype(self._columns.dtype)
        candidates = np.arange(len(self._ids))
        scores = np.zeros(len(self._ids), query.dtype)
        for step, query_norm, candidate_norms in zip(
            self._steps, self._remaining_norms(query), self._remaining
        ):
            active = candidates if len(candidates) < len(self._ids) else slice(None)
            scores += query[step] @ self._columns[step, active]
            if len(candidates) > k:
                max_gain = np.ceil(
                    query_norm * _ROUNDING_MARGIN * candidate_norms[active]
                ).astype(query.dtype)
                threshold = (
                    self._score_to_reach(query, candidates, scores, k)
                    if min_score is None
                    else min_score
                )
                keep_mask = scores + max_gain >= threshold
                # Gathering non-contiguous columns only pays off once at least half can be pruned.
                if 2 * np.count_nonzero(keep_mask) <= len(candidates):
                    candidates = candidates[keep_mask]
                    scores = scores[keep_mask]
        return self._ids[candidates], scores.astype(np.int64)

    def improve(
        self, hits: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> np.ndarray:
        """Merge these candidates into `hits` and return the top `k` as ranked (query id, id, score) rows."""
        min_score = hits[-1, -1] if len(hits) == k else None
        ids, scores = self.survivors(
            query, k + np.count_nonzero(self._ids == query_id), min_score
        )
        new_hits = np.column_stack([np.full(len(ids), query_id), ids, scores])
        hits = np.concatenate([hits, new_hits[ids != query_id]])
        _, ids, scores = hits.T
        return hits[np.lexsort([ids, -scores])[:k]]


def _max_norm(vectors: np.ndarray) -> float:
    return math.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int, chunk_size: int
) -> pa.Table:
    """Return each query's top `k` candidates, loading about `chunk_size` components at a time."""
    vector_columns = [table["vector"] for table in (queries, candidates)]
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(column)).as_py() or 0
            for column in vector_columns
        )
    )
    query_ids = queries["id"].to_numpy()
    query_matrix = to_padded_matrix(queries["vector"], n_dims)
    top_hits, max_query_norm = [_EMPTY_HITS] * len(query_matrix), _max_norm(
        query_matrix
    )
    n_chunks = max(len(candidates) * n_dims // chunk_size, 1)
    for rows in np.array_split(np.arange(len(candidates)), n_chunks):
        chunk = candidates.take(rows)
        candidate_matrix = to_padded_matrix(chunk["vector"], n_dims)
        dtype = (
            float
            if max_query_norm * _max_norm(candidate_matrix) < _DOUBLE_EXACT_LIMIT
            else np.int64
        )
        store = ColumnStore(chunk["id"].to_numpy(), candidate_matrix, dtype)
        top_hits = [
            store.improve(*args, k) for args in zip(top_hits, query_ids, query_matrix)
        ]
    return pa.table(
        list(np.concatenate([_EMPTY_HITS, *top_hits]).T),
        ["query_id", "vec_id", "score"],
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return rows.filter(col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))


def _count_blocks(df: DataFrame, block_components: int) -> int:
    n_components = count("*") * F.max(size("vector"))
    return df.agg(count_blocks(n_components, block_components)).first()[0] or 1


def _replicate_across_blocks(
    df: DataFrame,
    block_column: str,
    n_blocks: int,
    other_column: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row into one block and replicate it for every block on the other side of the join."""
    return df.select(
        col("id").alias("id"),
        col("vector").alias("vector"),
        pmod(F.hash("id"), lit(n_blocks)).alias(block_column),
        explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(other_column),
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Vectors must contain integers; see `quantize`. Ties are broken by the smaller id, and candidates
    with the query's own id are excluded. Each block holds about `block_components` components.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm is at
    least `MAX_SQUARED_NORM`. Shorter vectors are zero-padded. Queries are deduplicated by id,
    keeping the minimum vector, whereas duplicate candidates are ranked separately. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_candidates = _filter_valid_vectors(candidates, id_column, vector_column)
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    n_query_blocks, n_candidate_blocks = (
        _count_blocks(df, block_components) for df in (valid_queries, valid_candidates)
    )
    distinct_queries = valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _top_k_in_tile(query_block, candidate_block, k, block_components)

    tile_keys = ("query_block", "candidate_block")
    left = _replicate_across_blocks(
        distinct_queries,
        "query_block",
        n_query_blocks,
        "candidate_block",
        n_candidate_blocks,
    ).groupBy(*tile_keys)
    right = _replicate_across_blocks(
        valid_candidates,
        "candidate_block",
        n_candidate_blocks,
        "query_block",
        n_query_blocks,
    ).groupBy(*tile_keys)
    hits = left.cogroup(right).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
