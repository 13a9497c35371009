"""Version statistics and listing digests computed from a dataset manifest."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    lit,
    md5,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
)

from lapsewatch.functions.numbers import integer_divide
from lapsewatch.operators.reshape import union_all
from lapsewatch.session import materialize

LINES_PER_PAGE = 4096
# Path hash prefix length at each level of the Merkle tree, from the leaves to the root.
TREE_LEVELS = (4, 2, 0)


def _listing_line(digest_col: str, name_col: str) -> Column:
    return concat(digest_col, lit(" "), name_col, lit("\n"))


def _hash_listings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashers = {}
    for batch in batches:
        for version, text in zip(
            batch["version_no"].to_pylist(), batch["text"].to_pylist()
        ):
            if version not in hashers:
                hashers[version] = hashlib.md5(usedforsecurity=False)
            hashers[version].update(text.encode())
    versions = pa.array(hashers, pa.int32())
    hex_digests = pa.array(
        (hasher.hexdigest() for hasher in hashers.values()), pa.string()
    )
    yield pa.record_batch({"version_no": versions, "version_md5": hex_digests})


def _compute_listing_digests(manifest_df: DataFrame) -> DataFrame:
    """Compute the MD5 of each version's listing of digests and paths, sorted by path.

    Lines are sorted and concatenated into pages in parallel. MD5 is sequential, so a single task
    then streams each version's pages through the hash without holding them all in memory.
    """
    line = _listing_line("digest", "file_path")
    sorted_lines = sort_array(collect_list(struct("position", "line")))["line"]
    return (
        manifest_df.orderBy("version_no", "file_path", "digest")
        .select(
            "version_no",
            monotonically_increasing_id().alias("position"),
            line.alias("line"),
        )
        .groupBy("version_no", integer_divide("position", LINES_PER_PAGE).alias("page"))
        .agg(array_join(sorted_lines, "").alias("text"))
        .repartition("version_no")
        .sortWithinPartitions("version_no", "page")
        .mapInArrow(_hash_listings, "version_no int, version_md5 string")
    )


def summarize_versions(manifest_df: DataFrame) -> DataFrame:
    """Return each version's file count, total size, distinct and new object counts, and digest."""
    sizes_df = manifest_df.groupBy("version_no").agg(
        count("*").alias("n_files"),
        F.sum("n_bytes").alias("total_bytes"),
        count_distinct("digest").alias("n_objects"),
    )
    new_objects_df = (
        manifest_df.groupBy("digest")
        .agg(F.min("version_no").alias("version_no"))
        .groupBy("version_no")
        .agg(count("*").alias("new_objects"))
    )
    stats_df = sizes_df.join(new_objects_df, "version_no", "left").fillna(
        {"new_objects": 0}
    )
    return stats_df.join(_compute_listing_digests(manifest_df), "version_no")


def compute_merkle_digests(manifest_df: DataFrame) -> DataFrame:
    """Build a Merkle tree per version, grouping files by ever shorter prefixes of their path MD5.

    No step holds a full listing, and two versions differ only in the ancestors of changed files.
    """
    nodes_df = manifest_df.selectExpr(
        "version_no",
        "md5(file_path) AS prefix",
        "file_path AS name",
        "1L AS n_files",
        "n_bytes AS total_bytes",
        "digest AS tree_md5",
    )
    children = collect_list(
        struct("name", _listing_line("tree_md5", "name").alias("line"))
    )
    level_dfs = []
    for prefix_len in TREE_LEVELS:
        parents_df = nodes_df.groupBy(
            "version_no", substring("prefix", 1, prefix_len).alias("prefix")
        ).agg(
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
            md5(array_join(sort_array(children)["line"], "")).alias("tree_md5"),
        )
        level_dfs.append(materialize(parents_df))
        nodes_df = level_dfs[-1].withColumn("name", col("prefix"))
    return union_all(level_dfs)
