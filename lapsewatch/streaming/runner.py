"""Shared streaming infrastructure: typed file sources and exactly-once micro-batch writes.

No stream uses a watermark, because late data must still update its day, hour or user.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lapsewatch.schemas import TABLES
from lapsewatch.session import create_small_df
from lapsewatch.sources import files
from lapsewatch.sources.tables import KeyedTable, IdempotencyKey, Table


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that picks up new files even if their modification time is old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the declared schema of `table_name`."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLES[table_name])
        .parquet(source_dir)
    )


class StreamJob(ABC):
    """Base class for a streaming job that keeps its checkpoint and output tables in one folder.

    After a restart Spark may replay the last batch. Each table records the batches it has
    committed, so a replayed batch is written only to the tables that are missing it.
    """

    # Input table names, in the order their streams are passed to `changes`.
    inputs: tuple[str, ...] = ()
    # The main output table. It is written last, so any batch committed to it is complete.
    table: Table

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.checkpoint = f"{location}/checkpoint"

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch: DataFrame, idempotency_key: IdempotencyKey | None) -> None:
        """Write one micro-batch to the output tables."""

    def read(self) -> DataFrame:
        """Read the main output table as of the last completed batch."""
        return self.table.read()

    def read_inputs(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Return one stream per input table, reading from `<data_dir>/<name>.parquet`."""
        return [
            read_stream(self.spark, f"{data_dir}/{name}.parquet", name, files_per_batch)
            for name in self.inputs
        ]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        If `every` is a trigger interval such as "1 minute", run indefinitely. Otherwise stop once
        all available data has been processed.
        """
        stream_id = self._stream_id()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            idempotency_key = IdempotencyKey(stream_id, batch_id)
            if self.table.has_applied(idempotency_key):
                # Force evaluation: Spark commits a batch's state only if the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                self.store(batch, idempotency_key)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result, which may be empty."""
        self.start(*streams).awaitTermination()
        if not self.table.exists():
            self.store(
                create_small_df(self.spark, [], self.changes(*streams).schema), None
            )
        return self.read()

    def _stream_id(self) -> str:
        """Get or create a stream ID, kept in the checkpoint so it resets with the batch IDs."""
        id_path = f"{self.checkpoint}/stream-id.json"
        if not files.exists(self.spark, id_path):
            files.create_json(self.spark, id_path, f"stream-{uuid.uuid4().hex}")
        return files.read_json(self.spark, id_path)


class UpsertStream(StreamJob):
    """A streaming aggregation whose updated groups are upserted into one table."""

    table: KeyedTable
    table_name: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = KeyedTable(spark, f"{location}/{self.table_name}", self.keys)

    def store(self, batch: DataFrame, idempotency_key: IdempotencyKey | None) -> None:
        self.table.upsert(batch, idempotency_key)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context so that multiple writes compute it only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
