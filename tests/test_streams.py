"""Streaming jobs interrupted mid-batch recover without data loss or duplicates."""

import pytest

from lapsewatch.features.queries import feature_table
from lapsewatch.modeling.grids import Setting
from lapsewatch.modeling.requests import score_requests, validate_requests
from lapsewatch.modeling.training import Holdout
from lapsewatch.sources.folders import Folder
from lapsewatch.sources.raw import read_table
from lapsewatch.sources.tables import KeyedTable, Table, read_current_table
from lapsewatch.streaming.csv_arrivals import CsvIngestStream, land_files
from lapsewatch.streaming.lapses import LapseAlerts
from lapsewatch.streaming.requests import RequestHealth, RequestScoring
from lapsewatch.streaming.scores import LatestScores, ScoreOutcomes
from lapsewatch.streaming.usage import DailyUsage, RunningTotals
from tests.hostile import START, generate_edge_case_tables
from tests.support import (
    Stop,
    large_data_session,
    assert_same_rows,
    run_reference_query,
    executed_plan,
    make_table_df,
    make_df,
    stopping_before_commit,
    to_tuples,
    write_files,
    write_rows,
)

QUERY_NAMES_BY_JOB = {
    ScoreOutcomes: "score_outcomes",
    LapseAlerts: "lapse_alerts",
    DailyUsage: "daily_usage_rollup",
    RunningTotals: "user_totals",
    RequestHealth: "request_health",
    LatestScores: "latest_scores",
}


def run_until_injected_failure(job, streams, after_writing):
    """Fail the job at its next write to its main table, before Spark commits the micro-batch."""
    original_append = job.table.append

    def failing_append(df, idempotency_key):
        if after_writing:
            original_append(df, idempotency_key)
        raise Stop("stopped within a batch")

    job.table.append = failing_append
    with pytest.raises(Exception, match="stopped within a batch"):
        job.catch_up(*streams)


def run_with_two_restarts(job_class, spark, base_dir, *job_args):
    """Feed the edge-case tables in two halves, failing once in each, and return the recovered job."""
    tables = generate_edge_case_tables()
    for half, after_writing in enumerate([True, False]):
        for name in job_class.inputs:
            path = base_dir / f"{name}.parquet" / f"{half}.parquet"
            write_rows(path, name, tables[name][half::2])
        job = job_class(spark, str(base_dir / "output"), *job_args)
        run_until_injected_failure(job, job.read_inputs(str(base_dir)), after_writing)
    job = job_class(spark, str(base_dir / "output"), *job_args)
    job.catch_up(*job.read_inputs(str(base_dir)))
    return job


def make_payment_row(user, purchase_date, expiry):
    return user, 30, 149.0, 149.0, 0, purchase_date, expiry, 0


@pytest.fixture
def scanned(monkeypatch):
    """Record the table folders that are scanned during the test."""
    folders, original_scan = [], Table._scan

    def recording_scan(table, commit, names):
        folders.extend(f"{table.location}/{name}" for name in names)
        return original_scan(table, commit, names)

    monkeypatch.setattr(Table, "_scan", recording_scan)
    return folders


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", QUERY_NAMES_BY_JOB)
def test_stream_recovers_after_two_failures(spark, inputs, tmp_path_factory, kind):
    job = run_with_two_restarts(kind, spark, tmp_path_factory.mktemp(kind.__name__))
    assert_same_rows(
        job.read(), run_reference_query(inputs["hostile"], QUERY_NAMES_BY_JOB[kind])
    )
    if kind is DailyUsage:
        total_plays_expr = "sum(num_25 + num_50 + num_75 + num_985 + num_100)"
        (n_plays,) = job.read().selectExpr(total_plays_expr).first()
        n_rejected = job.quarantine.read().where("reason IS NOT NULL").count()
        assert n_rejected > 0 and n_plays + n_rejected == len(
            set(generate_edge_case_tables()["play_events"])
        )


def test_requests_are_scored_and_quarantined_exactly_once_across_restarts(
    spark, inputs, tmp_path
):
    model = Holdout.by_user(feature_table(spark, inputs["hostile"])).fit(
        Setting(2, 1, 0.3, 1.0)
    )
    job = run_with_two_restarts(RequestScoring, spark, tmp_path, model)
    requests_df = read_table(spark, inputs["hostile"], "score_requests").distinct()
    assert_same_rows(job.read(), score_requests(validate_requests(requests_df), model))
    validation_rows = to_tuples(
        run_reference_query(inputs["hostile"], "request_validation")
    )
    invalid_rows = [row[:3] for row in validation_rows if row[1] != "valid"]
    assert_same_rows(
        job.quarantine.read().select("request_id", "reason", "bad_fields"), invalid_rows
    )


def test_csv_batch_accounts_for_every_file_without_listing_folders(
    spark, tmp_path, monkeypatch
):
    paths = [f"1/train/{i}.csv" for i in range(3)]
    contents = dict(zip(paths, [b"", b"msno,is_churn\na,1", b""]))
    skip_reasons = {
        "1/train/march+1 %.csv": "misnamed",
        "1/train/_7.csv": "hidden",
        "x": "misnamed",
    }
    landing = write_files(
        tmp_path / "an inbox+", contents | dict.fromkeys(skip_reasons, b"a\nb,1")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    job = CsvIngestStream(session, str(tmp_path / "output"), Folder(session, landing))
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "listing")
        ledger_df = job.catch_up(job.arrivals(files_per_batch=2))
    assert_same_rows(ledger_df.select("file_id", "ok_lines"), [(0, 0), (1, 1), (2, 0)])
    assert_same_rows(job.passed_over(), skip_reasons.items())


def test_small_batch_scans_only_nearby_partitions(spark, tmp_path, scanned):
    job = ScoreOutcomes(spark, str(tmp_path / "output"))
    payments_dir = tmp_path / "user_transactions.parquet"
    years = range(2013, 2018)
    scores = [(year, "run", "a", START.replace(year=year), 0.5) for year in years]
    write_rows(tmp_path / "score_log.parquet" / "0.parquet", "score_log", scores)
    history = [make_payment_row("a", year * 10000 + 121, 20200101) for year in years]
    write_rows(payments_dir / "0.parquet", "user_transactions", history)
    job.catch_up(*job.read_inputs(str(tmp_path)))
    write_rows(
        payments_dir / "1.parquet",
        "user_transactions",
        [make_payment_row("a", 20170104, 20200101)],
    )
    scanned.clear()
    job.start(*job.read_inputs(str(tmp_path))).awaitTermination()
    assert len({int(folder.rpartition("part=")[2]) for folder in scanned}) == 2
    outcomes_df = job.read().select("score_id", "days_to_payment")
    assert_same_rows(outcomes_df, [(year, 3 if year == 2017 else 20) for year in years])


def test_outcomes_read_each_batch_once_and_prune_payment_partitions(
    spark, tmp_path, scanned
):
    job = ScoreOutcomes(spark, str(tmp_path / "output"))
    scores = [(1, "run", "a", START, 0.5)]
    write_rows(tmp_path / "score_log.parquet" / "0.parquet", "score_log", scores)
    input_row_counts = []
    for month_day in (121, 104):
        payments = [
            make_payment_row("a", year * 10000 + month_day, 20200101)
            for year in range(2013, 2018)
        ]
        path = tmp_path / "user_transactions.parquet" / f"{month_day}.parquet"
        write_rows(path, "user_transactions", payments)
        query = job.start(*job.read_inputs(str(tmp_path)))
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert input_row_counts == [6, 5]
    # Only the score's partition and the next one should be scanned.
    assert len({folder.rpartition("part=")[2] for folder in scanned}) == 2
    assert to_tuples(job.read()) == [(1, "run", "a", 0.5, 20170104, 3)]


def test_outcomes_handle_duplicates_null_keys_and_one_sided_batches(spark, tmp_path):
    job = ScoreOutcomes(spark, str(tmp_path / "output"))
    scores = [
        (score_id, "run", user, START, 0.5)
        for score_id, user in enumerate(["a", "", "c", None])
    ]
    batches = [
        ([], [make_payment_row(user, 20170131, 20200101) for user in ("a", "a", None)]),
        (scores * 2, []),
        ([], []),
        (
            scores[:1],
            [
                make_payment_row("", 20170102, 20200101),
                make_payment_row("c", 20170201, 20200101),
            ],
        ),
    ]
    for batch_id, batch in enumerate(batches):
        for name, rows in zip(job.inputs, batch):
            write_rows(tmp_path / f"{name}.parquet" / f"{batch_id}.parquet", name, rows)
        job.catch_up(*job.read_inputs(str(tmp_path)))
    outcomes_df = job.read().select("score_id", "days_to_payment")
    assert_same_rows(outcomes_df, [(0, 30), (1, 1), (2, None)])


def test_landed_files_are_ingested_exactly_once_across_restart(spark, inputs, tmp_path):
    files_df = read_table(spark, inputs["hostile"], "dataset_files")
    landing = Folder(spark, str(tmp_path / "landing"))
    output_dir = str(tmp_path / "output")
    land_files(files_df.where("version_no = 7"), landing)
    job = CsvIngestStream(spark, output_dir, landing)
    run_until_injected_failure(job, [job.arrivals()], after_writing=False)
    land_files(files_df, landing)
    job = CsvIngestStream(spark, output_dir, landing)
    assert_same_rows(
        job.catch_up(job.arrivals()),
        run_reference_query(inputs["hostile"], "file_ledger"),
    )
    lines = run_reference_query(inputs["hostile"], "judged_lines").to_pandas()
    stored_rows = [
        (name, *line)
        for name, table in {**job.typed, "quarantine": job.quarantine}.items()
        for line in to_tuples(table.read().select("file_id", "line_no"))
    ]
    target_tables = lines.source_table.where(lines.status == "ok", "quarantine")
    assert_same_rows(stored_rows, zip(target_tables, lines.file_id, lines.line_no))


def test_alerts_update_on_late_renewals_and_cutoff_changes(spark, tmp_path, scanned):
    job = LapseAlerts(spark, str(tmp_path / "output"))

    def ingest_and_get_alerts(purchase_date, expiry):
        path = tmp_path / "user_transactions.parquet" / f"{purchase_date}.parquet"
        write_rows(
            path, "user_transactions", [make_payment_row("a", purchase_date, expiry)]
        )
        query = job.start(*job.read_inputs(str(tmp_path)))
        scanned.clear()
        query.awaitTermination()
        assert not scanned
        return to_tuples(job.read())

    assert ingest_and_get_alerts(20161201, 20170101) == [
        ("a", 20170101, 20170201, None)
    ]
    assert ingest_and_get_alerts(20170201, 20170301) == [
        ("a", 20170101, 20170201, 20170201)
    ]
    assert ingest_and_get_alerts(20170131, 20170302) == []
    job = LapseAlerts(spark, job.location, cutoff=20170331)
    alerts_df = job.catch_up(*job.read_inputs(str(tmp_path)))
    assert to_tuples(alerts_df) == [("a", 20170302, 20170402, None)]


def test_alert_batch_shuffles_once_and_skips_renewed_expiries(spark, tmp_path):
    session, writes = large_data_session(spark), []
    job = LapseAlerts(session, str(tmp_path))
    monthly_payments = [
        make_payment_row("a", day, day + 100) for day in range(20160101, 20161201, 100)
    ]
    batch_df = job.changes(
        make_table_df(session, "user_transactions", monthly_payments)
    )
    job.table.append = lambda df, _: writes.append((executed_plan(df), df.count()))
    job.store(session.createDataFrame(batch_df.toArrow()), None)
    assert [(plan.count(" Exchange "), n_rows) for plan, n_rows in writes] == [(1, 1)]


def test_alert_task_count_scales_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lapsewatch.streaming.lapses.PURCHASES_PER_TASK", 10)
    job = LapseAlerts(spark, str(tmp_path))
    task_counts = []
    job.table.append = lambda df, _: task_counts.append(df.rdd.getNumPartitions())
    for n_users in (5, 35):
        payments = [
            make_payment_row(str(user), 20160101, 20160201) for user in range(n_users)
        ]
        job.store(
            job.changes(make_table_df(spark, "user_transactions", payments)), None
        )
    assert task_counts == [1, 4]


def test_alerts_handle_dirty_rows_retraction_and_interrupted_cutoff_change(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")

    def ingest_and_get_expiries(name, payments, cutoff):
        path = tmp_path / "user_transactions.parquet" / f"{name}.parquet"
        write_rows(path, "user_transactions", payments)
        job = LapseAlerts(spark, output_dir, cutoff)
        job.catch_up(*job.read_inputs(str(tmp_path)))
        return sorted(
            expiry
            for _, expiry, *_ in to_tuples(
                read_current_table(spark, f"{output_dir}/alerts")
            )
        )

    days = [year * 10000 + 101 for year in range(2013, 2018)]
    yearly_payments = [
        make_payment_row(user, day, day)
        for user in ("a", "a", None)
        for day in (*days, None)
    ]
    assert ingest_and_get_expiries("yearly", yearly_payments, days[2]) == days[:3]
    with stopping_before_commit("later_alerts"):
        ingest_and_get_expiries("empty", [], days[3])
    assert ingest_and_get_expiries("empty", [], days[3] + 1) == days[:4]
    assert read_current_table(spark, f"{output_dir}/later_alerts").count() == 1
    assert (
        ingest_and_get_expiries(
            "renewal", [make_payment_row("a", days[0], days[1])], days[3]
        )
        == days[1:4]
    )


def test_existing_alerts_keyed_by_expiry_are_preserved(spark, tmp_path):
    job = LapseAlerts(spark, str(tmp_path / "output"))
    expiry_keyed_table = KeyedTable(spark, job.table.location, ["msno", "expire_date"])
    schema = "msno string, expire_date int, alert_date int, returned_on int"
    alerts = [("a", day, day + 100, None) for day in (20150101, 20160101)]
    for alert in alerts:
        expiry_keyed_table.upsert(make_df(spark, schema, [alert]))
    path = tmp_path / "user_transactions.parquet" / "0.parquet"
    write_rows(path, "user_transactions", [make_payment_row("b", 20161201, 20170101)])
    stored_df = job.catch_up(*job.read_inputs(str(tmp_path)))
    assert_same_rows(stored_df, [*alerts, ("b", 20170101, 20170201, None)])
