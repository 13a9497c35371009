"""Test that batch jobs account for every row, recover from interruptions and are idempotent."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsewatch.operators.skew import ROWS_PER_SPLIT
from lapsewatch.plans import feature_jobs, ingest_jobs
from lapsewatch.plans.merge_jobs import FeatureStore, ListeningLog, MemberTable
from lapsewatch.schemas import TOTALS
from lapsewatch.sources.raw import RawTables, read_raw, read_table
from lapsewatch.sources.tables import read_current_table
from tests.hostile import START
from tests.support import (
    large_data_session,
    assert_same_rows,
    run_reference_query,
    executed_plan,
    make_table_df,
    stopping_before_commit,
    to_tuples,
)


@pytest.fixture
def hostile(inputs):
    return inputs["hostile"]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path)


@pytest.fixture
def few_users(spark):
    labels = [("a", 1), ("b", 0), ("c", 0), ("d", 1), ("d", 1)]
    members = [("a", 4, "male"), ("b", 5, "female"), ("c", 100, "Male")]
    members += [("d", 101, None), ("d", 30, "male")]
    payments = [
        ("a", 20170101, 30, 149),
        ("a", None, 30, None),
        ("b", 20170102, 410, 1788),
    ]
    payments += [("z", 20170103, 30, 99), (None, 20170103, 30, 99)]
    logs = [("a", 20170101, 1, 10, 8, 2400.5), ("a", 20170102, 0, 5, 5, 1200.25)]
    logs += [("c", 20170102, 0, 5, 5, 1200.25)]
    transactions = [
        (user, plan_days, 0, amount, 0, day, 0, 0)
        for user, day, plan_days, amount in payments
    ]
    return RawTables(
        make_table_df(spark, "train_labels", labels),
        make_table_df(
            spark, "members", [(user, 1, *profile) for user, *profile in members]
        ),
        make_table_df(spark, "user_transactions", transactions),
        make_table_df(
            spark,
            "user_logs",
            [(user, day, 0, 0, 0, *measures) for user, day, *measures in logs],
        ),
    )


def test_feature_job_overwrites_parquet_table_atomically(spark, few_users, output):
    single_user_tables = replace(
        few_users, train_labels=few_users.train_labels.filter("msno = 'a'")
    )
    feature_jobs.run_feature_job(single_user_tables, output)
    with stopping_before_commit("features"):
        feature_jobs.run_feature_job(few_users, output)
    assert pq.read_table(f"{output}/features")["msno"].to_pylist() == ["a"]
    assert list(feature_jobs.run_feature_job(few_users, output).values()) == [
        5,
        4,
        2,
        5,
        5,
        7,
    ]
    features_df = spark.read.parquet(f"{output}/features")
    expected = [
        ("a", 1, 1, 60, 149, 15, 1, 3600.75, 13, 2, None, 1, 0),
        ("b", 0, 1, 410, 1788, *[None] * 5, 5, 0, 1),
        ("c", 0, *[None] * 3, 5, 0, 1200.25, 5, 1, 100, 0, 0),
        *[("d", 1, *[None] * 8, 30, 1, 0), ("d", 1, *[None] * 8, None, 0, 0)] * 2,
    ]
    assert_same_rows(features_df, expected)
    feature_jobs.run_imputation_job(features_df, output)
    fill_values = dict(to_tuples(read_current_table(spark, f"{output}/fill_values")))
    assert fill_values == {**dict.fromkeys(TOTALS, 0), "age_cleaned": 30}


def test_snapshot_rerun_overwrites_only_requested_month(few_users, output):
    transactions_df = few_users.user_transactions
    logs_df = few_users.user_logs
    feature_jobs.run_snapshot_job(
        transactions_df, logs_df, [201612, 201701, 201702], output
    )
    snapshots_df = feature_jobs.run_snapshot_job(
        transactions_df.limit(0), logs_df, [201702], output
    )
    expected = [(201701, user) for user in "abcz"] + [(201702, user) for user in "ac"]
    assert_same_rows(snapshots_df.select("snapshot_month", "msno"), expected)


def test_refresh_interrupted_between_commits_does_not_double_count(
    spark, hostile, output
):
    raw = read_raw(spark, hostile)
    payments_batch = replace(raw, user_logs=raw.user_logs.limit(0))
    listening_batch = replace(raw, user_transactions=raw.user_transactions.limit(0))
    FeatureStore(spark, output).apply("payments", payments_batch)
    rows_before = to_tuples(read_current_table(spark, f"{output}/features"))
    with stopping_before_commit("features"):
        FeatureStore(spark, output).apply("listening", listening_batch)
    assert_same_rows(read_current_table(spark, f"{output}/features"), rows_before)
    FeatureStore(spark, output).apply("listening", listening_batch)
    FeatureStore(spark, output).apply("payments", payments_batch)
    assert_same_rows(
        read_current_table(spark, f"{output}/features"),
        run_reference_query(hostile, "feature_table"),
    )


def test_merge_plays_is_idempotent(spark, hostile, output):
    logs_df, plays_df = (
        read_table(spark, hostile, name) for name in ("user_logs", "play_events")
    )
    listening_log = ListeningLog(spark, f"{output}/log")
    listening_log.load(logs_df)
    with stopping_before_commit("log"):
        listening_log.merge_plays("april", plays_df)
    assert_same_rows(listening_log.table.read().drop("merge_action"), logs_df)
    folders_before = set(listening_log.table.current_folders())
    for _ in range(2):
        ListeningLog(spark, f"{output}/log").merge_plays("april", plays_df)
    assert_same_rows(
        listening_log.table.read(), run_reference_query(hostile, "merged_user_logs")
    )
    folders_after = set(listening_log.table.current_folders())
    assert {folder[-6:] for folder in folders_before - folders_after} == {
        "201703",
        "201704",
    }
    assert {folder[-6:] for folder in folders_after - folders_before} == {
        "197001",
        "201703",
        "201704",
    }


def test_merge_scans_and_shuffles_existing_partitions_once(spark, hostile, output):
    session, plans = large_data_session(spark), []
    listening_log = ListeningLog(session, f"{output}/log")
    listening_log.load(read_table(session, hostile, "user_logs"))
    listening_log.table.replace_parts = lambda df, *_: plans.append(executed_plan(df))
    listening_log.merge_plays("april", read_table(session, hostile, "play_events"))
    assert (
        sum(
            "FileScan" in node and "merge_action" in node
            for node in plans[0].split("\n")
        )
        == 1
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("n_devices", [2, 2 * ROWS_PER_SPLIT])
def test_merge_scans_play_keys_once(spark, tmp_path_factory, n_devices):
    session = large_data_session(spark)
    written_dfs = []
    listening_log = ListeningLog(session, str(tmp_path_factory.mktemp("log")))
    unmatched_rows = [
        (user, 20170101, *[1] * 6, None) for user in (None, None, "", "b", "b")
    ]
    listening_log.load(
        make_table_df(
            session,
            "user_logs",
            [("a", 20170101, *[0] * 6, 1.0)] * n_devices + unmatched_rows,
        )
    )
    listening_log.table.replace_parts = lambda df, *_: written_dfs.append(df)
    plays = [
        (1, "a", 7, START, START, 1000, 1000),
        (2, None, 7, START, START, 1000, 1000),
    ]
    listening_log.merge_plays(
        "january", make_table_df(session, "play_events", plays * 2)
    )
    updated_row = ("a", 20170101, 0, 0, 0, 0, 1, 1, n_devices + 1.0, "updated")
    assert_same_rows(
        written_dfs[0], [updated_row, *((*row, "kept") for row in unmatched_rows)]
    )
    # One scan each for the existing month partitions, the play keys and the play measures.
    assert executed_plan(written_dfs[0]).count("FileScan") == 3


@pytest.mark.side_by_side
@pytest.mark.parametrize("among", ["false", "play_id < -1", "msno IS NULL"])
def test_merge_without_valid_plays_leaves_partitions_unchanged(
    spark, inputs, tmp_path_factory, among
):
    listening_log = ListeningLog(spark, str(tmp_path_factory.mktemp("log")))
    listening_log.load(read_table(spark, inputs["hostile"], "user_logs"))
    folders_before = listening_log.table.current_folders()
    listening_log.merge_plays(
        "april", read_table(spark, inputs["hostile"], "play_events").filter(among)
    )
    assert (
        listening_log.table.current_folders() == folders_before
        and "april" in listening_log.table.head().applied
    )


def test_member_upsert_is_idempotent(spark, hostile, output):
    members_df, files_df = (
        read_table(spark, hostile, name) for name in ("members", "dataset_files")
    )
    member_table = MemberTable(spark, output)
    member_table.load(members_df)
    with stopping_before_commit("members"):
        member_table.upsert_version(files_df)
    assert_same_rows(member_table.table.read().drop("merge_action"), members_df)
    for _ in range(2):
        MemberTable(spark, output).upsert_version(files_df)
    assert_same_rows(
        member_table.table.read(), run_reference_query(hostile, "upserted_members")
    )
    quarantined_keys = to_tuples(
        member_table.quarantine.read().select("file_id", "line_no")
    )
    assert 0 < len(quarantined_keys) == len(set(quarantined_keys))


def test_invalid_csv_lines_are_quarantined_with_raw_text(spark, hostile, output):
    ingest_jobs.run_csv_load(
        read_table(spark, hostile, "dataset_files"), "transactions", output
    )
    expected = [
        (line["file_id"], line["line_no"], line["line"], line["status"])
        for line in run_reference_query(hostile, "judged_lines").to_pylist()
        if line["source_table"] == "transactions" and line["status"] != "ok"
    ]
    quarantine_df = read_current_table(spark, f"{output}/transactions_quarantine")
    assert_same_rows(
        quarantine_df.select("file_id", "line_no", "line", "reason"), expected
    )


def test_every_play_is_counted_or_quarantined(spark, hostile, output):
    plays_df = read_table(spark, hostile, "play_events")
    daily_df = ingest_jobs.run_play_rollup(plays_df, output)
    (n_counted,) = daily_df.selectExpr(
        "sum(num_25 + num_50 + num_75 + num_985 + num_100)"
    ).first()
    n_quarantined = read_current_table(spark, f"{output}/daily_log_quarantine").count()
    assert n_quarantined > 0 and n_counted + n_quarantined == len(
        set(to_tuples(plays_df))
    )


def test_every_log_row_is_compacted_or_quarantined(spark, hostile, output):
    logs_df = read_table(spark, hostile, "user_logs")
    daily_df = ingest_jobs.run_log_compaction(logs_df, output)
    n_quarantined = read_current_table(spark, f"{output}/daily_log_quarantine").count()
    assert (
        n_quarantined > 0
        and daily_df.agg(F.sum("source_rows")).first()[0] + n_quarantined
        == logs_df.count()
    )
    compacted_rows = to_tuples(daily_df.drop("source_rows"))
    recompacted_df = ingest_jobs.run_log_compaction(
        daily_df.drop("source_rows"), output
    )
    assert_same_rows(recompacted_df.drop("source_rows"), compacted_rows)
