"""Streaming alerts for memberships that expired without renewal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, date_add, inline, size, struct, when
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.features.subscriptions import (
    GRACE_DAYS,
    TRAINING_CUTOFF,
    get_earliest_purchases,
    label_expiries,
    filter_purchases,
)
from lapsewatch.functions.dates import as_date, to_day_key
from lapsewatch.functions.numbers import sum_or_zero
from lapsewatch.sources.tables import KeyedTable, IdempotencyKey
from lapsewatch.streaming.runner import StreamJob, cached

# Each task both aggregates and sorts its purchases, so scale the task count with the batch size.
PURCHASES_PER_TASK = 100_000
_MAX_DATE = 99991231


def classify_expiries(purchases_df: DataFrame) -> DataFrame:
    """Return each expiry and, if it lapsed, the day after its grace period and any return date."""
    is_lapsed = col("is_churn") == 1
    alert_date = to_day_key(date_add(as_date("expire_date"), GRACE_DAYS + 1))
    return label_expiries(get_earliest_purchases(purchases_df), _MAX_DATE).select(
        "msno",
        "expire_date",
        when(is_lapsed, alert_date).alias("alert_date"),
        when(is_lapsed, col("extended_on")).alias("returned_on"),
    )


def _find_lapses(users_df: DataFrame) -> DataFrame:
    """Return the lapsed expiries in each user's `dates`, which always include the last expiry.

    A single shuffle of one row per user serves both the aggregation and the window over expiries.
    """
    (n_purchases,) = users_df.agg(sum_or_zero(size("dates"))).first()
    partitioned_df = users_df.repartition(n_purchases // PURCHASES_PER_TASK + 1, "msno")
    return classify_expiries(partitioned_df.select("msno", inline("dates"))).filter(
        "alert_date IS NOT NULL"
    )


class LapseAlerts(StreamJob):
    """Maintains alerts for expiries up to `cutoff`, updating or retracting them on late payments.

    Streaming state holds each user's distinct (purchase date, expiry date) pairs. A batch
    re-evaluates only the users with a purchase in it and reads no stored table. Lapses after the
    cutoff are kept as pending in `later`.

    All of a user's alerts are replaced together, so a renewed expiry needs no tombstone of its own.
    """

    inputs = ("user_transactions",)
    table: KeyedTable

    def __init__(
        self, spark: SparkSession, location: str, cutoff: int = TRAINING_CUTOFF
    ):
        super().__init__(spark, location)
        self.cutoff = cutoff
        self.table = KeyedTable(spark, f"{location}/alerts", ["msno"], grouped=True)
        self.later = KeyedTable(
            spark, f"{location}/later_alerts", ["msno"], grouped=True
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, first raising any pending alerts due under a later cutoff.

        Lapsed users make no payments, so no stream event would trigger those alerts. Tables still
        keyed by user and expiry are migrated with a one-time rewrite.
        """
        for table in (self.later, self.table):
            if table.exists() and table.head().keys != table.keys:
                table.replace(table.read())
        idempotency_key = IdempotencyKey("cutoff", self.cutoff)
        if self.later.exists() and not self.later.has_applied(idempotency_key):
            self._raise_due(idempotency_key)
        return super().start(*streams, every=every)

    def changes(self, transactions_df: DataFrame) -> DataFrame:
        dates = collect_set(struct("transaction_date", "expire_date"))
        return (
            filter_purchases(transactions_df).groupBy("msno").agg(dates.alias("dates"))
        )

    def store(self, batch: DataFrame, idempotency_key: IdempotencyKey | None) -> None:
        is_due = col("expire_date") <= self.cutoff
        with cached(batch), cached(_find_lapses(batch)) as lapses_df:
            self.later.upsert(lapses_df, idempotency_key, withdrawn=is_due)
            self.table.upsert(lapses_df, idempotency_key, withdrawn=~is_due)

    def _raise_due(self, idempotency_key: IdempotencyKey) -> None:
        """Move pending lapses up to the cutoff into the alerts table, keeping existing alerts."""
        is_due = col("expire_date") <= self.cutoff
        pending_df = self.later.read()
        alerts_df = pending_df.filter(is_due)
        users_df = alerts_df.select("msno")
        if self.table.exists():
            alerts_df = alerts_df.unionByName(
                self.table.read().join(users_df, "msno", "left_semi")
            )
        self.table.upsert(
            alerts_df.dropDuplicates(["msno", "expire_date"]), idempotency_key
        )
        self.later.upsert(
            pending_df.join(users_df, "msno", "left_semi"),
            idempotency_key,
            withdrawn=is_due,
        )
