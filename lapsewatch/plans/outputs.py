"""Write job outputs as plain Parquet directories that any reader can open.

Each output is written to a staging directory and renamed into place once complete. Jobs never
delete data: the previous output moves to a sibling `_replaced` directory, which Parquet readers
ignore.
"""

import uuid
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import run_concurrently
from lapsewatch.sources import files

_WRITE_MARKER_FILE = "_written.json"


@dataclass(frozen=True)
class WriteMarker:
    """The unique ID and input lineage of a completed write."""

    write_id: str
    made_from: str | None


def store(rows: DataFrame, location: str, made_from: str | None = None) -> DataFrame:
    """Overwrite the Parquet directory at `location` with `rows` and return the written data."""
    spark = rows.sparkSession
    marker = WriteMarker(uuid.uuid4().hex, made_from)
    parent, _, name = files.qualify_path(spark, location).rpartition("/")
    staging_dir = f"{parent}/_drafts/{name}-{marker.write_id}"
    rows.write.parquet(staging_dir)
    files.create_json(spark, f"{staging_dir}/{_WRITE_MARKER_FILE}", asdict(marker))
    if files.exists(spark, location):
        files.rename(spark, location, f"{parent}/_replaced/{name}-{marker.write_id}")
    files.rename(spark, staging_dir, location)
    return spark.read.schema(rows.schema).parquet(location)


def read_write_marker(spark: SparkSession, location: str) -> WriteMarker | None:
    """Return the write marker at `location`, or None if no write has completed there."""
    path = f"{location}/{_WRITE_MARKER_FILE}"
    return (
        WriteMarker(**files.read_json(spark, path))
        if files.exists(spark, path)
        else None
    )


def write_with_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, location: str
) -> list[DataFrame]:
    """Overwrite `<location>` and `<location>_quarantine` concurrently and return both."""
    writes = [
        partial(store, valid_df, location),
        partial(store, rejected_df, f"{location}_quarantine"),
    ]
    return run_concurrently(valid_df.sparkSession, writes)
