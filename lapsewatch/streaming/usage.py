"""Streaming jobs that maintain the daily listening log and per-user totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct, when

from lapsewatch.features.history import user_totals
from lapsewatch.features.listening import (
    band_count_exprs,
    play_band,
    play_rejection_reason,
)
from lapsewatch.functions.dates import to_day_key
from lapsewatch.operators.skew import deduplicate_stream
from lapsewatch.schemas import LOG_MEASURES
from lapsewatch.sources.tables import IdempotencyKey, Table
from lapsewatch.streaming.runner import UpsertStream, cached


class RunningTotals(UpsertStream):
    """Maintains per-user payment and listening totals from the transaction and log streams."""

    inputs = ("user_transactions", "user_logs")
    table_name, keys = "totals", ("msno",)

    def changes(self, transactions_df: DataFrame, logs_df: DataFrame) -> DataFrame:
        return user_totals(transactions_df, logs_df).filter("msno IS NOT NULL")


class DailyUsage(UpsertStream):
    """Aggregates a stream of play events into the daily listening log.

    Each event is exploded into two facts: the play itself, and the (user, day, song) combination.
    Facts are deduplicated and then counted. State therefore holds one small entry per fact and per
    user-day, rather than a set of songs that grows large for high-volume accounts.
    """

    inputs = ("play_events",)
    table_name, keys = "daily_log", ("msno", "log_date")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.quarantine = Table(spark, f"{location}/daily_log_quarantine")

    def changes(self, plays_df: DataFrame) -> DataFrame:
        reason = col("reason")
        is_play = col("fact") == "play"
        facts_df = (
            plays_df.withColumns(
                {"reason": play_rejection_reason(), "log_date": to_day_key("played_at")}
            )
            .withColumn("fact", explode(lit(["play", "song"])))
            .filter(is_play | (reason.isNull() & col("song_id").isNotNull()))
            .select(
                *self.keys,
                "fact",
                when(is_play, col("play_id")).otherwise(col("song_id")).alias("id"),
                when(is_play, play_band()).alias("band"),
                when(is_play, col("played_ms")).alias("played_ms"),
                # A rejected play forms its own group, so it survives aggregation for quarantining.
                when(reason.isNotNull(), struct(*plays_df.columns, reason)).alias(
                    "unusable"
                ),
            )
        )
        return (
            deduplicate_stream(facts_df, [*self.keys, "fact", "id"])
            .groupBy(*self.keys, "unusable")
            .agg(
                *band_count_exprs(),
                count_if(~is_play).alias("num_unq"),
                (F.sum("played_ms") / 1000).alias("total_secs"),
            )
        )

    def store(self, batch: DataFrame, idempotency_key: IdempotencyKey | None) -> None:
        with cached(batch):
            is_rejected = col("unusable").isNotNull()
            self.quarantine.append(
                batch.filter(is_rejected).select("unusable.*"), idempotency_key
            )
            self.table.upsert(
                batch.filter(~is_rejected).select(*self.keys, *LOG_MEASURES),
                idempotency_key,
            )
