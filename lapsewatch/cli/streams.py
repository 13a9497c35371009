"""Streaming commands that process all available data and exit, or keep running with `--every`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.modeling.runs import DEFAULT_EXPERIMENT, RunLog
from lapsewatch.plans.promotion import ModelPromoter
from lapsewatch.session import session_settings
from lapsewatch.sources.folders import Folder, small_file_settings
from lapsewatch.streaming.csv_arrivals import CsvIngestStream
from lapsewatch.streaming.lapses import LapseAlerts
from lapsewatch.streaming.requests import RequestHealth, RequestScoring
from lapsewatch.streaming.runner import StreamJob
from lapsewatch.streaming.scores import LatestScores, ScoreOutcomes
from lapsewatch.streaming.usage import DailyUsage, RunningTotals

STREAMS = {
    "daily-usage": DailyUsage,
    "running-totals": RunningTotals,
    "request-health": RequestHealth,
    "latest-scores": LatestScores,
    "score-outcomes": ScoreOutcomes,
}


def _run_stream(
    job: StreamJob, input_streams: Sequence[DataFrame], every: str | None
) -> None:
    if every:
        job.start(*input_streams, every=every).awaitTermination()
    else:
        job.catch_up(*input_streams)


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update a table from new Parquet files in SOURCE/<table>.parquet directories."""
    stream_job = STREAMS[job](spark, output)
    _run_stream(stream_job, stream_job.read_inputs(source, files_per_batch), every)


def stream_alerts(
    spark: SparkSession,
    source: str,
    cutoff: int,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Raise and retract alerts for memberships lapsed by the cutoff as transactions arrive."""
    job = LapseAlerts(spark, output, cutoff)
    _run_stream(job, job.read_inputs(source, files_per_batch), every)


def stream_scores(
    spark: SparkSession,
    source: str,
    run_log: str,
    output: str,
    run_id: str | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Score incoming requests using the given run or the experiment's best model."""
    runs = RunLog(spark, run_log)
    serving_run_id = run_id or ModelPromoter(runs, experiment).run_to_serve()
    job = RequestScoring(spark, output, runs.load_model(serving_run_id))
    _run_stream(job, job.read_inputs(source, files_per_batch), every)


def stream_csv(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new CSV files matching SOURCE/<version>/<table>/<file id>.csv and show skipped files."""
    job = CsvIngestStream(spark, output, Folder(spark, source))
    with session_settings(spark, small_file_settings(spark)):
        _run_stream(job, [job.arrivals(files_per_batch)], every)
    return job.passed_over()


COMMANDS = (stream, stream_alerts, stream_scores, stream_csv)
