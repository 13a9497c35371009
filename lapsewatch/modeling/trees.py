"""Tree ensemble inspection: staged predictions and per-feature SHAP values."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, expr, get, posexplode_outer

from lapsewatch.modeling.model import LEAVES, ChurnModel
from lapsewatch.session import new_scratch_dir


@dataclass(frozen=True)
class Leaf:
    """A leaf's log-odds contribution and its decision path.

    `path` maps each split feature to the range `low < value <= high` that leads to this leaf and
    the fraction of training weight that satisfied those splits (the cover fraction).
    """

    log_odds: float
    path: dict[int, tuple[float, float, float]]


def _iter_subtree_leaves(
    nodes: dict[int, Row], node_id: int, scale: float, path: dict
) -> Iterator[Leaf]:
    node = nodes[node_id]
    if node.leftChild < 0:
        yield Leaf(scale * node.prediction, path)
        return
    feature, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    low, high, cover = path.get(feature, (-math.inf, math.inf, 1.0))
    for child_id, bounds in (
        (node.leftChild, (low, threshold)),
        (node.rightChild, (threshold, high)),
    ):
        child_cover = cover * nodes[child_id].impurityStats[0] / node.impurityStats[0]
        yield from _iter_subtree_leaves(
            nodes, child_id, scale, {**path, feature: (*bounds, child_cover)}
        )


def _load_tree_nodes(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Load the node table saved by Spark ML. Leaf IDs increase left to right within a tree."""
    scratch_dir = new_scratch_dir(spark, "trees")
    model.trees.save(scratch_dir)
    return spark.read.parquet(f"{scratch_dir}/data").select("treeID", "nodeData.*")


def _tree_scales(model: ChurnModel) -> np.ndarray:
    """Return per-tree factors that convert predictions to log odds (twice the weighted sum)."""
    return 2 * np.array(model.trees.treeWeights)


def iter_leaves_by_tree(spark: SparkSession, model: ChurnModel) -> Iterator[list[Leaf]]:
    """Yield each tree's leaves with their decision paths, fetching nodes one tree at a time."""
    scales = _tree_scales(model).tolist()
    sorted_nodes = _load_tree_nodes(spark, model).orderBy("treeID").toLocalIterator()
    for tree_id, nodes in groupby(sorted_nodes, lambda node: node.treeID):
        yield list(
            _iter_subtree_leaves(
                {node.id: node for node in nodes}, 0, scales[tree_id], {}
            )
        )


def _pack_leaves(leaves: Sequence[Leaf]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack leaves into arrays of log odds, (feature, low, high, cover) rows and end offsets."""
    conditions = [
        (feature, *condition)
        for leaf in leaves
        for feature, condition in leaf.path.items()
    ]
    end_offsets = np.cumsum([len(leaf.path) for leaf in leaves])
    return (
        np.array([leaf.log_odds for leaf in leaves]),
        np.array(conditions),
        end_offsets,
    )


def _as_matrix(list_array: pa.Array, n_cols: int) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_cols)


def _as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def staged_log_odds(
    model: ChurnModel, df: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Return one row per input row and tree count, with `log_odds` from the first `n_trees`."""
    leaves_df = _load_tree_nodes(df.sparkSession, model).filter("leftChild < 0")
    sort_keys = [("treeID", "ascending"), ("id", "ascending")]
    leaf_table = (
        leaves_df.select("treeID", "id", "prediction").toArrow().sort_by(sort_keys)
    )
    tree_ids = leaf_table["treeID"].to_numpy()
    leaf_values = _tree_scales(model)[tree_ids] * leaf_table["prediction"].to_numpy()
    tree_offsets = np.unique(tree_ids, return_index=True)[1]
    stage_indices = np.array(tree_counts) - 1

    @arrow_udf("array<double>")
    def sum_leaf_values(leaves: pa.Array) -> pa.Array:
        leaf_indices = _as_matrix(leaves, len(tree_offsets)).astype(int) + tree_offsets
        return _as_lists(leaf_values[leaf_indices].cumsum(axis=1)[:, stage_indices])

    tree_counts_col = expr(f"array({', '.join(map(str, tree_counts))})")
    return (
        model.score(df, LEAVES)
        .select(
            *df.columns,
            posexplode_outer(sum_leaf_values(LEAVES)).alias("stage", "log_odds"),
        )
        .select(*df.columns, get(tree_counts_col, "stage").alias("n_trees"), "log_odds")
    )


def _leaf_shapley(matches: np.ndarray, covers: np.ndarray) -> np.ndarray:
    """Compute Shapley values for reaching a leaf, given which path conditions each row matches.

    The probability of reaching the leaf is a product with one factor per feature: its match
    indicator if the feature is known, otherwise its cover fraction. A Shapley value of such a
    product is the integral of a polynomial, which Gauss-Legendre quadrature evaluates exactly.
    """
    points, weights = np.polynomial.legendre.leggauss((len(covers) + 1) // 2)
    deltas, shap_values = matches - covers, 0.0
    for point, weight in zip((points + 1) / 2, weights / 2):
        factors = covers + point * deltas
        shap_values = shap_values + weight * deltas * factors.prod(axis=0) / factors
    return shap_values


def feature_contributions(
    spark: SparkSession, model: ChurnModel, features_col: str
) -> Column:
    """Compute each feature's exact SHAP value in log odds, relative to the average prediction.

    Unknown features are averaged over the training weight in each branch, as in Lundberg et al.,
    "Consistent Individualized Feature Attribution for Tree Ensembles" (2018).
    """
    n_features = len(model.features)
    packed_trees = [
        _pack_leaves(leaves)
        for leaves in iter_leaves_by_tree(spark, model)
        if len(leaves) > 1
    ]
    # Each leaf has at most one condition per feature, so model size, not data size, bounds this.
    broadcast_trees = spark.sparkContext.broadcast(packed_trees)

    @arrow_udf("array<double>")
    def contributions(vectors: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(_as_matrix(vectors, n_features).T)
        shap_values = np.zeros_like(values)
        for leaf_log_odds, conditions, end_offsets in broadcast_trees.value:
            for log_odds, path in zip(leaf_log_odds, np.split(conditions, end_offsets)):
                feature_indices, (low, high, covers) = (
                    path[:, 0].astype(int),
                    path.T[1:, :, None],
                )
                matches = (values[feature_indices] > low) & (
                    values[feature_indices] <= high
                )
                shap_values[feature_indices] += log_odds * _leaf_shapley(
                    matches, covers
                )
        return _as_lists(shap_values.T)

    return contributions(features_col)
