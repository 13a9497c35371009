"""Connected components of an edge list, with each component labelled by its smallest id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from lapsewatch.llm.batches import rebatch_by_key
from lapsewatch.operators.skew import lookup_join
from lapsewatch.session import scratch_table

LINK_SCHEMA = "node long, parent long"


class UnionFind:
    """Vectorized union-find over the ids in one batch of rows.

    Regardless of how many row pairs are linked, it stores one edge per id, pointing to its
    `parent`: the smallest id in its component.
    """

    def __init__(self, ids: np.ndarray):
        self.ids, self.node_of_row = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self.ids))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the ids at each pair of row indices in `left_rows` and `right_rows`."""
        left_roots = self._root[self.node_of_row[left_rows]]
        right_roots = self._root[self.node_of_row[right_rows]]
        while (unmerged := left_roots != right_roots).any():
            left_roots = left_roots[unmerged]
            right_roots = right_roots[unmerged]
            np.minimum.at(
                self._root,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left_roots = self._root[left_roots]
            right_roots = self._root[right_roots]

    def parents(self) -> pa.RecordBatch:
        """Return every id as `node` with its `parent`; a root is its own parent."""
        return pa.record_batch({"node": self.ids, "parent": self.ids[self._root]})

    def links(self) -> pa.RecordBatch:
        """Return the rows of `parents`, excluding self-loops."""
        return self.parents().filter(pa.array(self.ids != self.ids[self._root]))


def _merge_locally(edges: DataFrame) -> DataFrame:
    """Partition the edges by node and reduce each batch to its union-find forest.

    A node has at most one edge from each previous forest, so even the largest component stays
    distributed across all tasks.
    """

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node"):
            union_find = UnionFind(
                np.concatenate([batch["node"].to_numpy(), batch["parent"].to_numpy()])
            )
            row_indices = np.arange(len(batch))
            union_find.link(row_indices, row_indices + len(batch))
            yield union_find.links()

    partitioned_df = edges.repartition("node").sortWithinPartitions("node")
    return scratch_table(partitioned_df.mapInArrow(merge_batches, LINK_SCHEMA), "links")


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents_df = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined_df = lookup_join(edges, grandparents_df, ["parent"], "left")
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one outgoing edge and no parent has any."""
    endpoints_df = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    role_counts_df = endpoints_df.groupBy("id").agg(
        (F.sum("is_child") + 1 - F.min("is_child")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with the smallest id in its component as `component`.

    `edges` has a `node` and a smaller `parent`, as produced by `UnionFind`. Each iteration at least
    halves the path lengths and is written to the shared scratch directory.
    """
    edges = _merge_locally(edges.select("node", "parent"))
    while not _is_star_forest(edges):
        edges = _merge_locally(_compress_paths(edges))
    return edges.toDF("node", "component")
