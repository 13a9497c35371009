"""Batch commands for building features and maintaining the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from lapsewatch.features.subscriptions import TRAINING_CUTOFF
from lapsewatch.features.table import filter_history_until
from lapsewatch.plans import feature_jobs, ingest_jobs, outputs
from lapsewatch.plans.merge_jobs import FeatureStore, ListeningLog, MemberTable
from lapsewatch.plans.raw_inputs import load_by_digest, load_raw
from lapsewatch.sources.folders import Folder
from lapsewatch.sources.raw import read_table
from lapsewatch.sources.tables import read_current_table
from lapsewatch.versioning.digests import summarize_versions
from lapsewatch.versioning.store import DatasetStore, get_latest_version


def features(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "parquet",
    digest: Sequence[tuple[str, str]] | None = None,
    cutoff: int | None = None,
) -> None:
    """Build per-user features from the four raw tables and write them to OUTPUT/features."""
    if digest:
        raw_tables = load_by_digest(spark, source, dict(digest), output)
    else:
        raw_tables = load_raw(spark, source, input_format, output)
    feature_jobs.run_feature_job(
        filter_history_until(raw_tables, cutoff) if cutoff else raw_tables, output
    )


def add_version(
    spark: SparkSession, source: str, store: str, version: int
) -> DataFrame:
    """Add a directory of files of any size to the dataset store as a single version."""
    dataset_store = DatasetStore(spark, store)
    dataset_store.add_folder(Folder(spark, source), version)
    return summarize_versions(dataset_store.manifest.read()).orderBy(desc("version_no"))


def _resolve_version(dataset_store: DatasetStore, version: int | None) -> int:
    manifest_df = dataset_store.manifest.read()
    version = get_latest_version(manifest_df) if version is None else version
    if manifest_df.filter(col("version_no") == version).isEmpty():
        raise LookupError(f"{dataset_store.manifest.location} has no version {version}")
    return version


def check_out(
    spark: SparkSession, store: str, output: str, version: int | None = None
) -> None:
    """Copy a dataset version (default: latest) byte for byte into the empty directory OUTPUT."""
    dataset_store = DatasetStore(spark, store)
    dataset_store.check_out(
        _resolve_version(dataset_store, version), Folder(spark, output)
    )


def retire_versions(
    spark: SparkSession, store: str, keep: int, output: str
) -> DataFrame:
    """Retire old versions, and list the objects that no other needs as OUTPUT/unused_objects."""
    dataset_store = DatasetStore(spark, store)
    dataset_store.retire_all_but(keep)
    unused_df = outputs.store(
        dataset_store.object_use().filter("can_be_freed"), f"{output}/unused_objects"
    )
    return unused_df.selectExpr(
        "count(*) AS n_objects", "coalesce(sum(n_bytes), 0) AS n_bytes"
    )


def versioned_features(
    spark: SparkSession, store: str, output: str, version: int | None = None
) -> None:
    """Build the feature table from a stored dataset version (default: latest)."""
    dataset_store = DatasetStore(spark, store)
    feature_jobs.run_versioned_feature_job(
        dataset_store, _resolve_version(dataset_store, version), output
    )


def refresh_features(
    spark: SparkSession,
    source: str,
    delivery: str,
    output: str,
    input_format: str = "parquet",
) -> None:
    """Merge a batch of new transactions and listening logs into OUTPUT/features."""
    FeatureStore(spark, output).apply(
        delivery, load_raw(spark, source, input_format, output)
    )


def audit(
    spark: SparkSession, source: str, output: str, input_format: str = "parquet"
) -> DataFrame:
    """Write row and user counts for each stage of the feature job to OUTPUT/audit."""
    return feature_jobs.run_audit_job(
        load_raw(spark, source, input_format, output), output
    )


def labels(
    spark: SparkSession, source: str, output: str, cutoff: int = TRAINING_CUTOFF
) -> None:
    """Derive churn labels from transactions and write them to OUTPUT/labels."""
    feature_jobs.run_label_job(
        read_table(spark, source, "user_transactions"), output, cutoff
    )


def snapshots(
    spark: SparkSession, source: str, months: Sequence[int], output: str
) -> None:
    """Write or overwrite per-user month-end totals for the given months in OUTPUT/snapshots."""
    history_dfs = [
        read_table(spark, source, name) for name in ("user_transactions", "user_logs")
    ]
    feature_jobs.run_snapshot_job(*history_dfs, months, output)


def impute(spark: SparkSession, table: str, output: str) -> None:
    """Fill a feature table's gaps, as OUTPUT/imputed_features and OUTPUT/fill_values."""
    imputed_df = feature_jobs.run_imputation_job(
        read_current_table(spark, table), output
    )
    outputs.store(imputed_df, f"{output}/imputed_features")


def load_csv(
    spark: SparkSession, source: str, source_table: str, output: str
) -> DataFrame:
    """Load one table's CSV files, enforcing its schema and quarantining malformed lines."""
    files_df = read_table(spark, source, "dataset_files")
    return (
        ingest_jobs.run_csv_load(files_df, source_table, output)
        .groupBy("status")
        .count()
    )


def validate_requests(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate scoring requests, splitting them into OUTPUT/records and OUTPUT/records_quarantine."""
    requests_df = read_table(spark, source, "score_requests")
    return (
        ingest_jobs.run_request_validation(requests_df, output)
        .groupBy("status")
        .count()
    )


def roll_up_plays(spark: SparkSession, source: str, output: str) -> None:
    """Aggregate play events by user and day into OUTPUT/daily_log."""
    ingest_jobs.run_play_rollup(read_table(spark, source, "play_events"), output)


def compact_log(spark: SparkSession, source: str, output: str) -> None:
    """Compact the listening log to one row per user and day, and write it to OUTPUT/daily_log."""
    ingest_jobs.run_log_compaction(read_table(spark, source, "user_logs"), output)


def merge_plays(spark: SparkSession, source: str, delivery: str, output: str) -> None:
    """Merge play events into OUTPUT/user_logs, initializing it from the source log if missing."""
    listening_log = ListeningLog(spark, f"{output}/user_logs")
    if not listening_log.table.exists():
        listening_log.load(read_table(spark, source, "user_logs"))
    listening_log.merge_plays(delivery, read_table(spark, source, "play_events"))


def upsert_members(
    spark: SparkSession, source: str, output: str, version: int | None = None
) -> None:
    """Upsert member files into OUTPUT/members, initializing it from the source table if missing."""
    member_table = MemberTable(spark, output)
    if not member_table.table.exists():
        member_table.load(read_table(spark, source, "members"))
    member_table.upsert_version(read_table(spark, source, "dataset_files"), version)


COMMANDS = (
    features,
    add_version,
    check_out,
    retire_versions,
    versioned_features,
    refresh_features,
    audit,
    labels,
    snapshots,
    impute,
    load_csv,
    validate_requests,
    roll_up_plays,
    compact_log,
    merge_plays,
    upsert_members,
)
