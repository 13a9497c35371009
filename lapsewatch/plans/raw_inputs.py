"""Load the four raw tables from Parquet, a catalog database or CSV files."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lapsewatch.plans.outputs import store
from lapsewatch.schemas import SOURCE_TABLES, LONG, TEXT, schema_of
from lapsewatch.session import run_concurrently, create_small_df
from lapsewatch.sources import files
from lapsewatch.sources.csv_files import CsvLoad, source_table_from_path
from lapsewatch.sources.folders import Folder
from lapsewatch.sources.raw import RawTables, read_raw, read_raw_catalog

log = logging.getLogger(__name__)

INPUT_FORMATS = ("parquet", "catalog", "csv", "csv-inferred")


def write_load_reports(csv_load: CsvLoad, output_dir: str) -> RawTables:
    """A load's tables, once `<output>/csv_quarantine` and `<output>/csv_report` are written."""
    writes = [
        partial(store, csv_load.rejected(), f"{output_dir}/csv_quarantine"),
        partial(store, csv_load.report(), f"{output_dir}/csv_report"),
    ]
    _, report_df = run_concurrently(csv_load.lines.sparkSession, writes)
    totals = report_df.agg(
        count("*"), F.sum("accepted_lines"), F.sum("quarantined_lines")
    ).first()
    log.info("%d files: %s lines accepted and %s quarantined", *totals)
    return csv_load.tables()


def load_raw(
    spark: SparkSession, source: str, input_format: str, output_dir: str
) -> RawTables:
    """Load the raw tables from a Parquet directory, a catalog database or a CSV directory.

    CSV inputs are `train.csv`, `members.csv`, `transactions.csv` and `user_logs.csv`, or files in
    directories of those names. `csv` uses the declared schemas, while `csv-inferred` infers
    column types from all values.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(f"input format {input_format!r} is not one of {INPUT_FORMATS}")
    if input_format == "parquet":
        return read_raw(spark, source)
    if input_format == "catalog":
        return read_raw_catalog(spark, source)
    files_df = Folder(spark, source).listing()
    files_df = files_df.withColumn("source_table", source_table_from_path("file_path"))
    return write_load_reports(
        CsvLoad.by_name(files_df, infer_types=input_format == "csv-inferred"),
        output_dir,
    )


def load_by_digest(
    spark: SparkSession, objects_dir: str, digests: Mapping[str, str], output_dir: str
) -> RawTables:
    """Load the raw tables from content-addressed CSV files with header rows.

    `digests` maps `train`, `members`, `transactions` and `user_logs` to their MD5 digests. The file
    with digest `abcdef` is at `<objects_dir>/ab/cdef`, as in a dataset store's `objects` directory.
    """
    if set(digests) != set(SOURCE_TABLES):
        raise ValueError(f"give one digest for each of {list(SOURCE_TABLES)}")
    schema = schema_of(source_table=TEXT, file_path=TEXT, location=TEXT, n_bytes=LONG)
    records = []
    for table, digest in digests.items():
        path = f"{digest[:2]}/{digest[2:]}"
        location = files.qualify_path(spark, f"{objects_dir}/{path}")
        values = (table, path, location, files.total_bytes(spark, location))
        records.append(dict(zip(schema.names, values)))
    return write_load_reports(
        CsvLoad.by_name(create_small_df(spark, records, schema)), output_dir
    )
