"""Streaming jobs that track each user's latest score and the next payment after each score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    date_add,
    explode,
    floor,
    to_date,
    unix_date,
    when,
)

from lapsewatch.evaluation.scores import latest_scores, prediction, filter_valid_scores
from lapsewatch.features.subscriptions import filter_purchases
from lapsewatch.functions.dates import as_date, to_day_key
from lapsewatch.functions.numbers import bit_mask
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.skew import lookup_join
from lapsewatch.session import materialize
from lapsewatch.sources.tables import PartitionedTable, IdempotencyKey
from lapsewatch.streaming.runner import UpsertStream, cached

# A payment matches a score if made 1 to this many days after it. Must not exceed `_BLOCK_DAYS`.
FOLLOW_UP_DAYS = 30
_BLOCK_DAYS = 32
_BLOCK_KEYS = ["msno", "block"]


class LatestScores(UpsertStream):
    """Maintains each user's latest score, regardless of arrival order."""

    inputs = ("score_log",)
    table_name, keys = "latest_scores", ("msno",)

    def changes(self, score_log_df: DataFrame) -> DataFrame:
        latest_df = latest_scores(score_log_df, self.keys).withColumn(
            "prediction", prediction("score")
        )
        return latest_df.select(
            "msno", "score_id", "run_id", "scored_at", "score", "prediction", "n_scores"
        )


def _day_in_block() -> Column:
    return (unix_date("day") - col("block") * _BLOCK_DAYS).cast("int")


def _build_payment_bitmasks(payments_df: DataFrame, blocks: set[int]) -> DataFrame:
    """Build a payment-day bitmask per user and block, covering 64 days from the block's start."""
    return (
        payments_df.withColumn("block", explode(array(col("block") - 1, "block")))
        .filter(col("block").isin(blocks))
        .groupBy(_BLOCK_KEYS)
        .agg(bit_or(bit_mask(_day_in_block())).alias("paid_days"))
    )


def _with_adjacent_blocks(blocks: set[int], offset: int) -> set[int]:
    """Return the union of `blocks` and the same blocks shifted by `offset`."""
    return blocks | {block + offset for block in blocks}


def _days_to_payment() -> Column:
    future_bits = call_function(
        "shiftrightunsigned", col("paid_days"), _day_in_block() + 1
    )
    follow_up_bits = future_bits.bitwiseAND(2**FOLLOW_UP_DAYS - 1)
    return when(
        follow_up_bits != 0, bit_count(follow_up_bits.bitwiseXOR(follow_up_bits - 1))
    )


class ScoreOutcomes(UpsertStream):
    """Joins each score to the user's next payment, regardless of which arrives first.

    Payment days are encoded as bitmasks over overlapping blocks of days, so a score's whole
    follow-up period fits in a single row. This turns the range join into an equi-join and avoids
    a row explosion for high-volume accounts. Scores and payments are partitioned by block, and a
    batch reads only the partitions around its new scores and the scores its payments could match.
    """

    inputs = ("score_log", "user_transactions")
    table_name, keys = "outcomes", ("score_id",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.scores = PartitionedTable(spark, f"{location}/scores", col("block"))
        self.payments = PartitionedTable(spark, f"{location}/payments", col("block"))

    def changes(self, score_log_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
        scores_df = filter_valid_scores(score_log_df).withColumn(
            "day", to_date("scored_at")
        )
        payments_df = filter_purchases(transactions_df).select(
            "msno", as_date("transaction_date").alias("day")
        )
        events_df = union_all([scores_df.drop("scored_at"), payments_df])
        return events_df.withColumn("block", floor(unix_date("day") / _BLOCK_DAYS))

    def store(self, batch: DataFrame, idempotency_key: IdempotencyKey | None) -> None:
        is_score = col("score_id").isNotNull()
        with cached(batch):
            block_flags = batch.select("block", is_score).distinct().collect()
            scores_df = batch.filter(is_score)
            payments_df = batch.filter(~is_score).select(*_BLOCK_KEYS, "day")
            # New scores always get an outcome, so only previously stored scores need matching.
            payment_blocks = {
                block for block, from_score in block_flags if not from_score
            }
            candidate_blocks = (
                _with_adjacent_blocks(payment_blocks, -1) & self.scores.parts()
            )
            matched_dfs = (
                [self._answered(payments_df, candidate_blocks)]
                if candidate_blocks
                else []
            )
            affected_scores_df = materialize(
                union_all([scores_df, *matched_dfs]).distinct()
            )
            self.scores.append(scores_df, idempotency_key)
            self.payments.append(payments_df.distinct(), idempotency_key)
        affected_blocks = candidate_blocks | {
            block for block, from_score in block_flags if from_score
        }
        self.table.upsert(
            self._outcomes(affected_scores_df, affected_blocks), idempotency_key
        )

    def _answered(self, payments_df: DataFrame, blocks: set[int]) -> DataFrame:
        """Return stored scores in `blocks` that match a given payment in their follow-up period."""
        joined_df = lookup_join(
            self.scores.read_parts(blocks),
            _build_payment_bitmasks(payments_df, blocks),
            _BLOCK_KEYS,
        )
        return joined_df.filter(_days_to_payment() > 0).drop("paid_days")

    def _outcomes(self, scores_df: DataFrame, blocks: set[int]) -> DataFrame:
        """Join each score to its next known payment. All scores must fall within `blocks`."""
        payments_df = self.payments.read_parts(_with_adjacent_blocks(blocks, +1))
        user_payments_df = lookup_join(
            payments_df, scores_df.select("msno").distinct(), ["msno"], "left_semi"
        )
        days_to_payment = _days_to_payment()
        return lookup_join(
            scores_df,
            _build_payment_bitmasks(user_payments_df, blocks),
            _BLOCK_KEYS,
            "left",
        ).select(
            *("score_id", "run_id", "msno", "score"),
            to_day_key(date_add("day", days_to_payment)).alias("paid_on"),
            days_to_payment.alias("days_to_payment"),
        )
