"""Queries that backfill each streaming job from a folder of input tables in several batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features.queries import feature_table
from lapsewatch.modeling.training import Holdout
from lapsewatch.session import new_scratch_dir, session_settings
from lapsewatch.sources.folders import Folder, small_file_settings
from lapsewatch.sources.raw import read_table
from lapsewatch.streaming.backfill import BACKFILL_BATCHES, backfill
from lapsewatch.streaming.csv_arrivals import CsvIngestStream, land_files
from lapsewatch.streaming.lapses import LapseAlerts
from lapsewatch.streaming.requests import RequestHealth, RequestScoring
from lapsewatch.streaming.scores import LatestScores, ScoreOutcomes
from lapsewatch.streaming.usage import DailyUsage, RunningTotals


def daily_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily listening log incrementally from play events."""
    return backfill(DailyUsage(spark, new_scratch_dir(spark, "usage")), data_dir)


def running_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per user from transactions and listening logs."""
    return backfill(RunningTotals(spark, new_scratch_dir(spark, "totals")), data_dir)


def request_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's scoring requests, including how many cannot be scored."""
    return backfill(RequestHealth(spark, new_scratch_dir(spark, "health")), data_dir)


def request_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request, using a model that was saved and reloaded."""
    output_dir = new_scratch_dir(spark, "answers")
    model = (
        Holdout.by_user(feature_table(spark, data_dir))
        .fit()
        .publish(f"{output_dir}/model")
    )
    return backfill(RequestScoring(spark, output_dir, model), data_dir)


def latest_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest score from scores that arrive out of order."""
    return backfill(LatestScores(spark, new_scratch_dir(spark, "scores")), data_dir)


def score_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score to the user's next payment, as early feedback on a deployed model."""
    return backfill(ScoreOutcomes(spark, new_scratch_dir(spark, "outcomes")), data_dir)


def lapse_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lapse alerts that remain after all payments have been processed."""
    return backfill(LapseAlerts(spark, new_scratch_dir(spark, "alerts")), data_dir)


def csv_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered CSV files to a landing folder, ingest them and return the file ledger."""
    landing = Folder(spark, new_scratch_dir(spark, "landing"))
    n_files = land_files(read_table(spark, data_dir, "dataset_files"), landing)
    job = CsvIngestStream(spark, new_scratch_dir(spark, "ingested"), landing)
    with session_settings(spark, small_file_settings(spark)):
        return job.catch_up(job.arrivals(math.ceil(n_files / BACKFILL_BATCHES)))
