"""Backfill streaming jobs from historical tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import run_concurrently, new_scratch_dir
from lapsewatch.sources.raw import read_table
from lapsewatch.streaming.runner import StreamJob, read_stream

BACKFILL_BATCHES = 3


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table as a stream, repartitioning it first if it has fewer files than batches."""
    df = read_table(spark, data_dir, name)
    source_dir = f"{data_dir}/{name}.parquet"
    files_per_batch = len(df.inputFiles()) // BACKFILL_BATCHES
    if not files_per_batch:
        source_dir = new_scratch_dir(spark, name)
        files_per_batch = spark.sparkContext.defaultParallelism
        df.repartition(BACKFILL_BATCHES * files_per_batch).write.parquet(source_dir)
    return read_stream(spark, source_dir, name, files_per_batch)


def backfill(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay a job's full, unmodified input tables through it and return the result."""
    replay_tasks = [
        partial(replay_table, job.spark, data_dir, name) for name in job.inputs
    ]
    return job.catch_up(*run_concurrently(job.spark, replay_tasks))
