"""Jobs that write the feature table and related tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.features.as_of import compute_month_end_totals
from lapsewatch.features.history import user_totals
from lapsewatch.features.subscriptions import TRAINING_CUTOFF, derive_labels
from lapsewatch.features.table import build_features_from_totals
from lapsewatch.modeling.examples import impute_missing_values, compute_fill_values
from lapsewatch.plans.outputs import store
from lapsewatch.plans.raw_inputs import write_load_reports
from lapsewatch.quality.row_counts import audit_stages
from lapsewatch.schemas import INT, TEXT, schema_of
from lapsewatch.session import materialize, run_concurrently, create_small_df
from lapsewatch.sources.csv_files import CsvLoad
from lapsewatch.sources.raw import RawTables
from lapsewatch.sources.tables import PartitionedTable
from lapsewatch.versioning.store import DatasetStore

log = logging.getLogger(__name__)

FILL_SCHEMA = schema_of(feature=TEXT, fill_value=INT)


def run_feature_job(raw: RawTables, output_dir: str) -> dict[str, int]:
    """Overwrite `<output_dir>/features`, then log and return each audited stage's row count.

    History is scanned once, and the per-user totals are reused for the table and the audit.
    """
    totals_df = materialize(user_totals(raw.user_transactions, raw.user_logs))
    features_df = build_features_from_totals(raw.train_labels, raw.members, totals_df)
    audit_df = audit_stages(raw.train_labels, raw.members, totals_df)
    write_features = partial(store, features_df, f"{output_dir}/features")
    _, audit_rows = run_concurrently(
        totals_df.sparkSession, [write_features, audit_df.collect]
    )
    for stage, n_rows, n_users in audit_rows:
        log.info("%s: %d rows of %d users", stage, n_rows, n_users)
    return {stage: n_rows for stage, n_rows, _ in audit_rows}


def run_versioned_feature_job(
    dataset_store: DatasetStore, version: int | None, output_dir: str
) -> dict[str, int]:
    """Run the feature job on one dataset version, reading only that version's CSV files."""
    csv_load = CsvLoad.by_position(dataset_store.files_of(version))
    return run_feature_job(write_load_reports(csv_load, output_dir), output_dir)


def run_audit_job(raw: RawTables, output_dir: str) -> DataFrame:
    """Overwrite `<output_dir>/audit` with row and user counts for each feature job stage."""
    totals_df = user_totals(raw.user_transactions, raw.user_logs)
    return store(
        audit_stages(raw.train_labels, raw.members, totals_df), f"{output_dir}/audit"
    )


def run_label_job(
    transactions_df: DataFrame, output_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Overwrite `<output_dir>/labels` with the churn label of every expiry up to `cutoff`."""
    return store(derive_labels(transactions_df, cutoff), f"{output_dir}/labels")


def run_snapshot_job(
    transactions_df: DataFrame,
    logs_df: DataFrame,
    months: Sequence[int],
    output_dir: str,
) -> DataFrame:
    """Write month-end totals to `<output_dir>/snapshots`, overwriting only the given `months`."""
    table = PartitionedTable(
        logs_df.sparkSession, f"{output_dir}/snapshots", col("snapshot_month")
    )
    table.replace_parts(
        compute_month_end_totals(transactions_df, logs_df, months), months
    )
    return table.read()


def run_imputation_job(features_df: DataFrame, output_dir: str) -> DataFrame:
    """Save fill values to `<output>/fill_values` and return the features with gaps filled."""
    spark = features_df.sparkSession
    features_df = materialize(features_df)
    fill_values = compute_fill_values(features_df)
    records = [
        {"feature": name, "fill_value": value} for name, value in fill_values.items()
    ]
    store(create_small_df(spark, records, FILL_SCHEMA), f"{output_dir}/fill_values")
    return impute_missing_values(features_df, fill_values)
