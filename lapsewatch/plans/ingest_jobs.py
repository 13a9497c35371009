"""Jobs that ingest raw data into typed tables. Every row is either loaded or quarantined."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapsewatch.features.listening import (
    compact_log,
    log_rejection_reason,
    play_rejection_reason,
    aggregate_daily_plays,
    get_rejected_rows,
)
from lapsewatch.functions.csv_fields import OK
from lapsewatch.modeling.requests import (
    VALID,
    deduplicate_requests,
    get_rejected_requests,
    validate_requests,
    clear_valid_bodies,
)
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.skew import repartition_small_input
from lapsewatch.plans.outputs import store, write_with_quarantine
from lapsewatch.schemas import FEATURES
from lapsewatch.session import materialize, run_concurrently
from lapsewatch.sources.tables import PartitionedTable
from lapsewatch.versioning.lines import (
    parse_valid_rows,
    get_source_schema,
    judged_lines,
    get_rejected_lines,
)


def _union_with_quarantine(
    valid_df: DataFrame, valid_status: str, quarantine_df: DataFrame
) -> DataFrame:
    """Union valid and quarantined rows, using the rejection reason as the latter's `status`."""
    rejected_df = quarantine_df.withColumnRenamed("reason", "status")
    return union_all([valid_df.withColumn("status", lit(valid_status)), rejected_df])


def run_csv_load(files_df: DataFrame, source_table: str, output_dir: str) -> DataFrame:
    """Load all versions of one table's CSV files into `<output_dir>/<source_table>`.

    Returns every data line with its status, and its typed values if it was loaded.
    """
    table = PartitionedTable(
        files_df.sparkSession, f"{output_dir}/{source_table}", col("version_no")
    )
    table_files_df = repartition_small_input(
        files_df.filter(col("source_table") == source_table)
    )
    lines_df = judged_lines(table_files_df, ["version_no", "file_id", "file_path"])
    valid_df = parse_valid_rows(
        lines_df, source_table, ["version_no", "file_id", "line_no"]
    )
    write_quarantine = partial(
        store, get_rejected_lines(lines_df), f"{table.location}_quarantine"
    )
    _, rejected_df = run_concurrently(
        table.spark, [partial(table.replace, valid_df), write_quarantine]
    )
    typed_df = table.read()
    columns = get_source_schema(source_table).names
    return _union_with_quarantine(typed_df, OK, rejected_df).select(
        "file_id", "line_no", "status", *columns
    )


def run_request_validation(requests_df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid requests as typed rows to `<output_dir>/records` and return all statuses."""
    validated_df = materialize(
        clear_valid_bodies(validate_requests(deduplicate_requests(requests_df)))
    )
    valid_df = validated_df.filter(col("status") == VALID).select(
        "request_id", "received_at", *FEATURES
    )
    typed_df, rejected_df = write_with_quarantine(
        valid_df, get_rejected_requests(validated_df), f"{output_dir}/records"
    )
    results_df = _union_with_quarantine(typed_df, VALID, rejected_df)
    return results_df.select("request_id", "status", "bad_fields", *FEATURES)


def run_play_rollup(plays_df: DataFrame, output_dir: str) -> DataFrame:
    """Aggregate play events into `<output_dir>/daily_log` and return the result."""
    rejected_df = get_rejected_rows(plays_df, play_rejection_reason()).distinct()
    return write_with_quarantine(
        aggregate_daily_plays(plays_df), rejected_df, f"{output_dir}/daily_log"
    )[0]


def run_log_compaction(logs_df: DataFrame, output_dir: str) -> DataFrame:
    """Compact the log to one row per user and day in `<output_dir>/daily_log` and return it."""
    rejected_df = get_rejected_rows(logs_df, log_rejection_reason())
    return write_with_quarantine(
        compact_log(logs_df), rejected_df, f"{output_dir}/daily_log"
    )[0]
