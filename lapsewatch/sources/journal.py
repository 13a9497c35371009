"""An append-only table of small records that supports concurrent writers."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewatch.sources import files


class Journal:
    """A Parquet table where each append is staged, then renamed to its own unique directory.

    Writers share only the table location, so a failed writer never blocks the others, and readers
    see each append atomically.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        """Append a small DataFrame as a single file, filling missing columns with null."""
        batch_id = uuid.uuid4().hex
        staging_dir = f"{self.location}_drafts/{batch_id}"
        df.to(self.schema).coalesce(1).write.parquet(staging_dir)
        files.rename(self.spark, staging_dir, f"{self.location}/{batch_id}")

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        existing_paths = (
            [self.location] if files.exists(self.spark, self.location) else []
        )
        return self.spark.read.schema(self.schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )
