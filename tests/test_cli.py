"""End-to-end tests for every CLI command."""

import shlex
import shutil
from pathlib import Path

import pytest

from lapsewatch.cli.main import main
from lapsewatch.definitions import build_sql_definition
from lapsewatch.schemas import TABLES
from lapsewatch.sources.tables import read_current_table
from tests.support import (
    assert_same_rows,
    contents_of,
    run_reference_query,
    run_sql,
    stopping_before_commit,
    to_tuples,
)

STUMP_ARGS = "--setting 2,1,0.3,1.0"


def run(command):
    main(shlex.split(command))


@pytest.fixture(scope="module")
def source(inputs, tmp_path_factory):
    """Copy each tiny table into its own directory so batch and streaming jobs can both read it."""
    source_dir = tmp_path_factory.mktemp("source")
    for name in TABLES:
        (source_dir / f"{name}.parquet").mkdir()
        shutil.copy(
            Path(inputs["tiny"], f"{name}.parquet"), source_dir / f"{name}.parquet"
        )
    return source_dir


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("command", "table", "definition"),
    [
        ("features --cutoff 20170228", "features", "features_at_cutoff"),
        ("refresh-features --delivery first", "features", "feature_table"),
        ("audit", "audit", "row_count_audit"),
        ("labels", "labels", "churn_labels"),
        (
            "snapshots --months 201610 201611 201612 201701 201702 201703",
            "snapshots",
            "monthly_feature_snapshots",
        ),
        ("roll-up-plays", "daily_log", "daily_usage_rollup"),
        ("compact-log", "daily_log", "user_day_compaction"),
        ("merge-plays --delivery april", "user_logs", "merged_user_logs"),
        ("upsert-members", "members", "upserted_members"),
        ("stream --job latest-scores", "latest_scores", "latest_scores"),
        ("stream-alerts --cutoff 20170228", "alerts", "lapse_alerts"),
        ("report --name best_run", "best_run", "best_run"),
    ],
)
def test_command_output_matches_reference_query(
    spark, inputs, source, tmp_path_factory, command, table, definition
):
    output = tmp_path_factory.mktemp(definition)
    run(f"{command} --source {source} --output {output}")
    assert_same_rows(
        read_current_table(spark, f"{output}/{table}"),
        run_reference_query(inputs["tiny"], definition),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("command", "table", "counted"),
    [
        (f"score-members {STUMP_ARGS}", "member_scores", "members"),
        ("validate-requests", "records", "request_validation WHERE status = 'valid'"),
        (
            "load-csv --source-table user_logs",
            "user_logs",
            "typed_log_lines WHERE status = 'ok'",
        ),
    ],
)
def test_command_writes_expected_row_count(
    spark, inputs, tmp_path_factory, command, table, counted
):
    output = tmp_path_factory.mktemp(table)
    cte_names = ("request_validation", "typed_log_lines")
    run(f"{command} --source {inputs['hostile']} --output {output}")
    ctes = ", ".join(f"{name} AS ({build_sql_definition(name)})" for name in cte_names)
    expected = run_sql(inputs["hostile"], f"WITH {ctes} FROM {counted}")
    assert read_current_table(spark, f"{output}/{table}").count() == expected.num_rows


def test_ingests_and_shows_file_from_landing_dir(spark, tmp_path, capsys):
    (tmp_path / "landing/4/train").mkdir(parents=True)
    (tmp_path / "landing/4/train/9.csv").write_text("msno,is_churn\nsomeone,1\n")
    run(f"stream-csv --source {tmp_path}/landing --output {tmp_path}/tables")
    run(f"show --table {tmp_path}/tables/train")
    assert "|someone|" in capsys.readouterr().out
    run(f"folders --table {tmp_path}/tables/train")
    kind, folder = capsys.readouterr().out.split()
    assert kind == "current" and to_tuples(spark.read.parquet(folder)) == [
        (4, 9, 2, "someone", 1)
    ]


def test_versioned_csv_to_parquet_workflow(spark, inputs, tmp_path):
    latest_files_sql = (
        "SELECT file_path, csv_text FROM dataset_files WHERE version_no = 7"
    )
    for path, text in to_tuples(run_sql(inputs["hostile"], latest_files_sql)):
        (tmp_path / "delivery" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "delivery" / path).write_bytes(text.encode())
    store_arg = f"--store {tmp_path}/store"
    run(f"add-version --source {tmp_path}/delivery {store_arg} --version 1")
    run(f"check-out {store_arg} --output {tmp_path}/copy")
    assert contents_of(tmp_path / "copy") == contents_of(tmp_path / "delivery")
    run(f"versioned-features {store_arg} --output {tmp_path}")
    run(f"export --table {tmp_path}/features --output {tmp_path}/plain")
    expected = run_reference_query(inputs["hostile"], "versioned_feature_table")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/plain"), expected)
    run(f"impute --table {tmp_path}/plain --output {tmp_path}")
    assert (
        read_current_table(spark, f"{tmp_path}/imputed_features").count()
        == expected.num_rows
    )
    with pytest.raises(LookupError, match="no version 2"):
        run(f"versioned-features {store_arg} --version 2 --output {tmp_path}")
    run(f"add-version --source {tmp_path}/copy {store_arg} --version 2")
    run(f"retire-versions {store_arg} --keep 1 --output {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/unused_objects").isEmpty()
    with pytest.raises(LookupError, match="no version 1"):
        run(f"check-out {store_arg} --version 1 --output {tmp_path}/retired")


def test_resumes_interrupted_run_then_trains_and_serves_model(
    spark, inputs, source, tmp_path, capsys
):
    source_arg = f"--source {inputs['hostile']}"
    run_log_arg = f"--run-log {tmp_path}/run_log"
    committed_dirs = [tmp_path / name for name in ("features", "run_log/runs")]
    with stopping_before_commit("scores"):
        run(f"raw-to-scores {source_arg} --output {tmp_path} {STUMP_ARGS}")
    contents_before = list(map(contents_of, committed_dirs))
    run(f"raw-to-scores {source_arg} --output {tmp_path} {STUMP_ARGS}")
    assert (
        all(contents_before)
        and list(map(contents_of, committed_dirs)) == contents_before
    )
    scores_df = read_current_table(spark, f"{tmp_path}/scores")
    assert (
        scores_df.count()
        == run_reference_query(inputs["hostile"], "feature_table").num_rows
    )

    grid_args = (
        "--n-estimators 1 --max-depth 2 --learning-rate 0.1 --subsample 1 --folds 2"
    )
    run(
        f"train --features {tmp_path}/features {run_log_arg} --experiment tuned --run-id mine {grid_args}"
    )
    assert "|mine " in capsys.readouterr().out
    run(
        f"score-requests {source_arg} {run_log_arg} --experiment tuned --output {tmp_path}"
    )
    expected = run_sql(
        inputs["hostile"], "SELECT DISTINCT request_id, 'mine' FROM score_requests"
    )
    responses_df = read_current_table(spark, f"{tmp_path}/answers")
    assert_same_rows(responses_df.select("request_id", "run_id"), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/answers_quarantine").select(
        "request_id"
    )
    assert_same_rows(
        quarantine_df, responses_df.filter("status = 'rejected'").select("request_id")
    )
    run(
        f"stream-scores --source {source} {run_log_arg} --run-id mine --output {tmp_path}/live"
    )
    expected = run_sql(inputs["tiny"], "SELECT DISTINCT request_id FROM score_requests")
    assert_same_rows(
        read_current_table(spark, f"{tmp_path}/live/answers").select("request_id"),
        expected,
    )
