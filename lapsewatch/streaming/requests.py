"""Streaming jobs that score requests and monitor how many of them can be scored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from lapsewatch.functions.cleaning import is_complete
from lapsewatch.functions.dates import truncate_to_hour
from lapsewatch.modeling.model import ChurnModel
from lapsewatch.modeling.requests import (
    INVALID,
    MALFORMED,
    VALID,
    score_requests,
    get_rejected_requests,
    validate_requests,
)
from lapsewatch.operators.skew import deduplicate_stream
from lapsewatch.sources.tables import IdempotencyKey, Table
from lapsewatch.streaming.runner import StreamJob, UpsertStream, cached


class RequestScoring(StreamJob):
    """Writes one response per request, deduplicating on the request IDs held in streaming state."""

    inputs = ("score_requests",)

    def __init__(self, spark: SparkSession, location: str, model: ChurnModel):
        super().__init__(spark, location)
        self.model = model
        self.table = Table(spark, f"{location}/answers")
        self.quarantine = Table(spark, f"{location}/answers_quarantine")

    def changes(self, requests_df: DataFrame) -> DataFrame:
        return validate_requests(deduplicate_stream(requests_df, ["request_id"]))

    def store(self, batch: DataFrame, idempotency_key: IdempotencyKey | None) -> None:
        with cached(batch):
            self.quarantine.append(get_rejected_requests(batch), idempotency_key)
            self.table.append(score_requests(batch, self.model), idempotency_key)


class RequestHealth(UpsertStream):
    """Counts requests per hour, split into malformed, invalid, incomplete and scorable."""

    inputs = ("score_requests",)
    table_name, keys = "hours", ("hour_start",)

    def changes(self, requests_df: DataFrame) -> DataFrame:
        status = col("status")
        return (
            validate_requests(deduplicate_stream(requests_df, ["request_id"]))
            .groupBy(truncate_to_hour("received_at").alias("hour_start"))
            .agg(
                count("*").alias("n_requests"),
                count_if(status == MALFORMED).alias("n_malformed"),
                count_if(status == INVALID).alias("n_invalid"),
                count_if((status == VALID) & ~is_complete()).alias("n_incomplete"),
                count_if(is_complete()).alias("n_scorable"),
            )
        )
