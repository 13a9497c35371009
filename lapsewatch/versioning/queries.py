"""Reports on the versioned CSV datasets in an input data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.skew import repartition_small_input
from lapsewatch.sources.raw import read_table
from lapsewatch.versioning.changes import diff_files, fingerprint_tables, diff_rows
from lapsewatch.versioning.digests import compute_merkle_digests
from lapsewatch.versioning.lines import infer_column_types
from lapsewatch.versioning.store import build_manifest


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and content hash of every file in every version."""
    return build_manifest(read_table(spark, data_dir, "dataset_files"))


def dataset_tree_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Merkle tree of each version's listing, used to locate where two versions differ."""
    return compute_merkle_digests(dataset_manifest(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type per version, to detect schema drift before it breaks a job."""
    return infer_column_types(
        repartition_small_input(read_table(spark, data_dir, "dataset_files"))
    )


def dataset_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, removed, modified or renamed in each version."""
    return diff_files(read_table(spark, data_dir, "dataset_files"))


def dataset_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose raw rows changed between versions, making their features stale."""
    return diff_rows(read_table(spark, data_dir, "dataset_files"))


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a checksum per table and version that is independent of the file layout."""
    return fingerprint_tables(
        repartition_small_input(read_table(spark, data_dir, "dataset_files"))
    )
