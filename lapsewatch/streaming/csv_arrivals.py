"""Ingest CSV files as they land at `<landing>/<version_no>/<source_table>/<file_id>.csv`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from lapsewatch.functions.csv_fields import BAD_VALUE, FIELD_COUNT, OK
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.skew import repartition_small_input
from lapsewatch.schemas import SOURCE_TABLES
from lapsewatch.session import run_concurrently
from lapsewatch.sources import files
from lapsewatch.sources.folders import Folder
from lapsewatch.sources.tables import PartitionedTable, IdempotencyKey, Table
from lapsewatch.streaming.runner import StreamJob, cached, file_stream_reader
from lapsewatch.versioning.lines import (
    parse_valid_rows,
    judged_lines,
    get_rejected_lines,
)

_LANDING_PATH_PATTERN = rf"^(-?\d+)/({'|'.join(SOURCE_TABLES)})/(-?\d+)\.csv$"
_FILE_KEY_COLUMNS = ["file_id", "version_no", "source_table"]
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
MISNAMED, HIDDEN = "misnamed", "hidden"


def land_files(dataset_files_df: DataFrame, landing: Folder) -> int:
    """Write the source tables' files to a landing folder and return the file count."""
    source_files_df = dataset_files_df.filter(col("source_table").isin(*SOURCE_TABLES))
    path = format_string("%d/%s/%d.csv", "version_no", "source_table", "file_id")
    return landing.write(
        repartition_small_input(source_files_df.withColumn("file_path", path)),
        "csv_text",
    )


def _parse_landing_paths(files_df: DataFrame) -> DataFrame:
    """Parse the file key columns from each path and flag valid paths as `well_named`."""
    version, table, file_id = (
        regexp_extract("file_path", _LANDING_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    key_exprs = (file_id.try_cast("long"), version.try_cast("int"), table)
    is_valid_path = col("file_id").isNotNull() & col("version_no").isNotNull()
    return files_df.withColumns(dict(zip(_FILE_KEY_COLUMNS, key_exprs))).withColumn(
        "well_named", is_valid_path
    )


class CsvIngestStream(StreamJob):
    """Loads four typed tables partitioned by version, a bad-line quarantine and a file ledger."""

    def __init__(self, spark: SparkSession, location: str, landing: Folder):
        super().__init__(spark, location)
        self.landing = landing
        self.table = Table(spark, f"{location}/ledger")
        self.quarantine = Table(spark, f"{location}/quarantine")
        self.misnamed = Table(spark, f"{location}/misnamed")
        self.typed = {
            name: PartitionedTable(spark, f"{location}/{name}", col("version_no"))
            for name in SOURCE_TABLES
        }

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the new files in the landing folder."""
        reader = (
            file_stream_reader(self.spark, files_per_batch)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        return reader.load(self.landing.location, recursiveFileLookup=True).select(
            self.landing.path_of("path").alias("file_path"),
            col("content").cast("string").alias("csv_text"),
        )

    def changes(self, files_df: DataFrame) -> DataFrame:
        return _parse_landing_paths(files_df).filter("well_named")

    def store(self, batch: DataFrame, idempotency_key: IdempotencyKey | None) -> None:
        batch_files_df = _parse_landing_paths(self._files_of(idempotency_key))
        with cached(judged_lines(batch, ["file_id", "version_no"])) as lines_df:
            dfs_by_table = {
                self.quarantine: get_rejected_lines(lines_df),
                self.misnamed: batch_files_df.filter("NOT well_named").select(
                    "file_path"
                ),
            }
            for name, table in self.typed.items():
                dfs_by_table[table] = parse_valid_rows(
                    lines_df, name, ["version_no", "file_id", "line_no"]
                )
            append_tasks = [
                partial(table.append, df, idempotency_key)
                for table, df in dfs_by_table.items()
            ]
            run_concurrently(self.spark, append_tasks)
            statuses = (OK, FIELD_COUNT, BAD_VALUE)
            count_exprs = (
                count_if(col("status") == s).alias(f"{s}_lines") for s in statuses
            )
            entries_df = union_all([lines_df, batch_files_df.filter("well_named")])
            self.table.append(
                entries_df.groupBy(_FILE_KEY_COLUMNS).agg(*count_exprs), idempotency_key
            )

    def passed_over(self) -> DataFrame:
        """Return the skipped files with a `reason` for each. This lists the whole landing folder.

        A file whose name starts with a dot or an underscore is ignored until it is renamed.
        """
        hidden_df = self.landing.listing().filter(col("file_path").rlike("(^|/)[._]"))
        skipped_by_reason = {MISNAMED: self.misnamed.read(), HIDDEN: hidden_df}
        return union_all(
            df.select("file_path", lit(reason).alias("reason"))
            for reason, df in skipped_by_reason.items()
        )

    def _files_of(self, idempotency_key: IdempotencyKey | None) -> DataFrame:
        """List a batch's files from Spark's source log, since empty files yield no batch rows."""
        batch_id = idempotency_key.batch if idempotency_key else -1
        log_paths = (
            f"{self.checkpoint}/sources/0/{batch_id}{suffix}"
            for suffix in ("", ".compact")
        )
        existing_paths = [path for path in log_paths if files.exists(self.spark, path)]
        source_log_df = self.spark.read.schema("path string, batchId long").json(
            existing_paths
        )
        decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
        normalized_path = regexp_replace(decoded_path, "^file:/+", "file:/")
        batch_log_df = source_log_df.filter(col("batchId") == batch_id)
        return batch_log_df.select(
            self.landing.path_of(normalized_path).alias("file_path")
        )
