"""Deterministic train/test splits and cross-validation folds, independent of partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, when

from lapsewatch.features.subscriptions import deduplicate_labels
from lapsewatch.functions.hashing import md5_to_long, hash_to_uniform
from lapsewatch.operators.ordering import add_row_positions, sum_preceding
from lapsewatch.operators.skew import count_duplicates, expand_duplicates
from lapsewatch.schemas import MEMBER_FEATURES

TRAIN, TEST = "train", "test"
TRAIN_PERCENT = 80
SEED = 42


def _user_key_hash() -> Column:
    return md5_to_long("msno", 8)


def split_by_key() -> Column:
    """Assign train or test by user key hash, which is stable across engines and as data grows."""
    return when(_user_key_hash() % 100 < TRAIN_PERCENT, TRAIN).otherwise(TEST)


def fold_by_key(n_folds: int) -> Column:
    """Assign a fold by user key hash, so that all of a user's rows are held out together."""
    return (_user_key_hash() % n_folds).cast("int")


def assign_splits_by_key(
    labels_df: DataFrame, fold_counts: tuple[int, ...] = (4, 3)
) -> DataFrame:
    """Return each user's split and, for training users, their fold for each of `fold_counts`."""
    users_df = labels_df.select("msno").distinct().withColumn("side", split_by_key())
    is_train = col("side") == TRAIN
    return users_df.withColumns(
        {f"fold_of_{n}": when(is_train, fold_by_key(n)) for n in fold_counts}
    )


def assign_stratified_folds(labels_df: DataFrame, n_folds: int = 4) -> DataFrame:
    """Assign users to folds round-robin in hash order; per-class sizes differ by at most one."""
    users_df = deduplicate_labels(labels_df).selectExpr(
        "msno", "is_churn AS label", "xxhash64(msno) AS draw"
    )
    return add_row_positions(users_df, ["label"], ["draw", "msno"]).select(
        "msno", "label", (col("position") % n_folds).cast("int").alias("fold")
    )


def add_user_row_number(features_df: DataFrame) -> DataFrame:
    """Add `row_no`, a per-user row number that is unique even across exact duplicates."""
    order_cols = [name for name in features_df.columns if name != "is_churn"] + [
        "is_churn"
    ]
    row_offset = sum_preceding(
        "copies", Window.partitionBy("msno").orderBy(*order_cols)
    )
    expanded_df = expand_duplicates(
        count_duplicates(features_df).withColumn("earlier", row_offset), ["msno"]
    )
    return expanded_df.select(
        *features_df.columns, (col("earlier") + col("copy_no")).alias("row_no")
    )


def split_numbered_rows(
    numbered_df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Replace `copy_no` with a train/test `side`, assigned independently to each duplicate row.

    The split hashes the user key, member features and `copy_no`, so it needs no shuffle.
    `randomSplit` would give different results whenever the partitioning changed.
    """
    is_train = (
        hash_to_uniform(seed, "msno", *MEMBER_FEATURES, "copy_no") < train_percent / 100
    )
    return numbered_df.withColumn("side", when(is_train, TRAIN).otherwise(TEST)).drop(
        "copy_no"
    )


def split_rows(
    features_df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Apply the same split to a stored feature table, using one shuffle to renumber duplicates."""
    return split_numbered_rows(
        expand_duplicates(count_duplicates(features_df), ["msno"]), train_percent, seed
    )
