"""Jobs that merge incoming batches into stored tables with atomic, idempotent writes."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, max_by, struct, when

from lapsewatch.features.history import aggregate_activity, union_activity
from lapsewatch.features.listening import measure_sum_exprs, aggregate_daily_plays
from lapsewatch.features.table import build_features_from_totals
from lapsewatch.functions.csv_fields import OK
from lapsewatch.functions.dates import is_valid_day, to_month_key
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.skew import lookup_join
from lapsewatch.schemas import LOG_COUNTS, TABLES
from lapsewatch.session import run_concurrently, scratch_table
from lapsewatch.sources.raw import RawTables
from lapsewatch.sources.tables import (
    KeyedTable,
    PartitionedTable,
    IdempotencyKey,
    Table,
)
from lapsewatch.versioning.lines import (
    parse_valid_rows,
    judged_lines,
    get_rejected_lines,
)
from lapsewatch.versioning.store import get_latest_version

# `merge_action` records a row's latest change; `KEPT` means unchanged since the initial load.
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class FeatureStore:
    """A feature table updated incrementally from per-user totals, without rereading history."""

    def __init__(self, spark: SparkSession, location: str):
        self.totals = Table(spark, f"{location}/totals")
        self.features = Table(spark, f"{location}/features")

    def apply(self, batch_id: str, raw: RawTables) -> None:
        """Add the new transactions and logs in `raw`. Labels and members must be full snapshots.

        Each table records the batch ID, so neither a replay nor a retry after a failure between
        the two writes double-counts rows.
        """
        idempotency_key = IdempotencyKey(batch_id)
        activity_dfs = [
            union_activity(raw.user_transactions, raw.user_logs).filter(
                "msno IS NOT NULL"
            )
        ]
        if self.totals.exists():
            activity_dfs.append(self.totals.read())
        self.totals.replace(
            aggregate_activity(union_all(activity_dfs)), idempotency_key
        )
        features_df = build_features_from_totals(
            raw.train_labels, raw.members, self.totals.read()
        )
        self.features.replace(features_df, idempotency_key)


class ListeningLog:
    """The daily listening log, partitioned by month so a merge rewrites only affected months."""

    def __init__(self, spark: SparkSession, location: str):
        month = when(is_valid_day("log_date"), to_month_key("log_date")).otherwise(0)
        self.table = PartitionedTable(spark, location, month)

    def load(self, logs_df: DataFrame) -> None:
        """Initialize the table from an existing log."""
        widened_df = logs_df.withColumns(
            {name: col(name).cast("long") for name in LOG_COUNTS}
        )
        self.table.replace(widened_df.withColumn("merge_action", lit(KEPT)))

    def merge_plays(self, batch_id: str, plays_df: DataFrame) -> None:
        """Merge a batch of plays, including late arrivals, unless it was already applied.

        All existing rows for a user and day with new plays are aggregated into a single row.
        """
        idempotency_key = IdempotencyKey(batch_id)
        keys = ["msno", "log_date"]
        if self.table.has_applied(idempotency_key):
            return
        observation = Observation()
        daily_df = aggregate_daily_plays(plays_df).observe(
            observation, collect_set(self.table.part).alias("months")
        )
        changes_df = scratch_table(daily_df, "rolled-up-plays")
        months = set(observation.get["months"])
        # The join key is never null and is enough to detect a match, so both branches get the same
        # join plan and reuse the scans and shuffles of its two inputs.
        user_day = struct(*keys).alias("user_day")
        existing_df = self.table.read_parts(months)
        changed_keys_df = changes_df.select(user_day)
        joined_df = lookup_join(
            existing_df.select("*", user_day), changed_keys_df, ["user_day"], "left"
        )
        has_new_plays = joined_df["user_day"].eqNullSafe(changed_keys_df["user_day"])
        matched_df = joined_df.filter(has_new_plays).drop("user_day")
        unmatched_df = joined_df.filter(~has_new_plays).drop("user_day")
        merge_action = when(count("merge_action") > 0, UPDATED).otherwise(INSERTED)
        merged_df = (
            union_all([changes_df, matched_df])
            .groupBy(keys)
            .agg(*measure_sum_exprs(), merge_action.alias("merge_action"))
        )
        self.table.replace_parts(
            unmatched_df.unionByName(merged_df), months, idempotency_key
        )


class MemberTable:
    """The member table, updated by upserting incoming CSV files."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(spark, f"{location}/members", ["msno"])
        self.quarantine = Table(spark, f"{location}/members_quarantine")

    def load(self, members_df: DataFrame) -> None:
        """Initialize the table from existing members, preserving duplicate keys."""
        self.table.replace(members_df.withColumn("merge_action", lit(KEPT)))

    def upsert_version(self, files_df: DataFrame, version: int | None = None) -> None:
        """Upsert the member files of a version (the latest by default), unless already applied.

        Keeps the last valid record for each user, ordered by file path and line number.
        """
        version = get_latest_version(files_df) if version is None else version
        idempotency_key = IdempotencyKey(f"version-{version}")
        member_files_df = files_df.filter(col("version_no") == version).filter(
            "source_table = 'members'"
        )
        lines_df = judged_lines(member_files_df, ["file_id", "file_path"])
        is_missing_key = (col("status") == OK) & col("line").startswith(",")
        lines_df = lines_df.withColumn(
            "status", when(is_missing_key, "no_user").otherwise(col("status"))
        )
        values = struct(*TABLES["members"].names[1:])
        latest_df = (
            parse_valid_rows(lines_df, "members", ["file_path", "line_no"])
            .groupBy("msno")
            .agg(max_by(values, struct("file_path", "line_no")).alias("values"))
        )
        existing_keys_df = (
            self.table.read()
            .select("msno", lit(UPDATED).alias("merge_action"))
            .distinct()
        )
        changes_df = latest_df.select("msno", "values.*").join(
            existing_keys_df, "msno", "left"
        )
        run_concurrently(
            self.table.spark,
            [
                lambda: self.quarantine.append(
                    get_rejected_lines(lines_df), idempotency_key
                ),
                lambda: self.table.upsert(
                    changes_df.fillna({"merge_action": INSERTED}), idempotency_key
                ),
            ],
        )
