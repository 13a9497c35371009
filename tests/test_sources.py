"""Tests for raw table loading, folder I/O and checkpoint directory resolution."""

import hashlib
from types import SimpleNamespace

import pytest

from lapsewatch.plans.feature_jobs import run_feature_job
from lapsewatch.plans.raw_inputs import load_by_digest, load_raw
from lapsewatch.schemas import SOURCE_TABLES
from lapsewatch.session import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from lapsewatch.sources import folders
from lapsewatch.sources.csv_files import CsvLoad, source_table_from_path
from lapsewatch.sources.folders import Folder
from lapsewatch.sources.raw import read_table
from tests.support import (
    InputFolders,
    assert_same_rows,
    bytes_by_writing_task,
    contents_of,
    make_df,
    run_sql,
    to_tuples,
    write_files,
)

# Synthetic test files with intentionally malformed lines.
MALFORMED_SOURCE_FILES = {
    "train/a.csv": b'msno,is_churn\n"a,1",1\n\njunk line\nmsno,is_churn\n,0',
    "train/b.csv": b'\xef\xbb\xbfIS_CHURN,Batch,"MSNO"\r\n0,not judged,b\r\n',
    "train/_draft.csv": b"msno,is_churn\nhidden,1\n",
    "members.csv": b"gender,msno,bd\rmale,b,30\r,c,30.0\r,d,old\r",
    "transactions/a.csv": (
        b"msno,actual_amount_paid,transaction_date,payment_plan_days\n"
        b'b,149.5,20170102,30\nb,"",,7\nb,1,2017-01-02,30\nb,1,20170102,3000000000\n'
    ),
    "user_logs/empty.csv": b"",
    "notes.txt": b"no table",
}


def csv_text(data_dir, table_name):
    table = run_sql(data_dir, f"FROM {table_name}")
    header = [
        "date" if column == "log_date" else column for column in table.column_names
    ]
    lines = (
        ["" if value is None else str(value) for value in row]
        for row in to_tuples(table)
    )
    return "".join(",".join(line) + "\n" for line in [header, *lines])


def assert_raw_matches_tables(raw, data_dir):
    """Compare raw and source tables, treating empty strings as nulls since CSV conflates them."""
    for name in SOURCE_TABLES.values():
        df = getattr(raw, name)
        actual, expected = (
            [
                [None if value == "" else value for value in row]
                for row in to_tuples(table)
            ]
            for table in (df, run_sql(data_dir, f"FROM {name}").select(df.columns))
        )
        assert_same_rows(actual, expected)


def mock_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
        chosen=checkpoint_dirs,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_source_tables_round_trip_through_csv(spark, inputs, tmp_path):
    for source_name, table_name in SOURCE_TABLES.items():
        (tmp_path / f"{source_name}.csv").write_text(
            csv_text(inputs["tiny"], table_name), "utf-8"
        )
    raw = load_raw(spark, str(tmp_path), "csv", f"{tmp_path}/output")
    assert_raw_matches_tables(raw, inputs["tiny"])


def test_loads_csv_files_by_digest(spark, inputs, tmp_path):
    digests = {}
    for source_name, table_name in SOURCE_TABLES.items():
        content = csv_text(inputs["tiny"], table_name).encode()
        digest = digests[source_name] = hashlib.md5(content).hexdigest()
        (tmp_path / digest[:2]).mkdir(exist_ok=True)
        (tmp_path / digest[:2] / digest[2:]).write_bytes(content)
    raw = load_by_digest(spark, str(tmp_path), digests, f"{tmp_path}/output")
    assert_raw_matches_tables(raw, inputs["tiny"])
    with pytest.raises(ValueError, match="one digest for each"):
        load_by_digest(
            spark, str(tmp_path), {"train": digests["train"]}, f"{tmp_path}/output"
        )


def test_catalog_load_resolves_columns_by_name(spark, inputs, tmp_path):
    spark.sql("CREATE DATABASE delivered")
    for name in SOURCE_TABLES.values():
        df = read_table(spark, inputs["tiny"], name)
        df.selectExpr("1 AS extra", *df.columns[::-1]).write.saveAsTable(
            f"delivered.{name}"
        )
    assert_raw_matches_tables(
        load_raw(spark, "delivered", "catalog", str(tmp_path)), inputs["tiny"]
    )


def test_csv_load_reports_every_file_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = write_files(tmp_path / "delivery", MALFORMED_SOURCE_FILES)
    output_dir = str(tmp_path)
    run_feature_job(load_raw(spark, input_dir, "csv", output_dir), output_dir)
    features_df, report_df, quarantine_df = (
        spark.read.parquet(f"{output_dir}/{name}")
        for name in ("features", "csv_report", "csv_quarantine")
    )
    default_features = [*[None] * 9, 0, 0]
    matched_row = ("b", 0, 1, 37, 149.5, *[None] * 5, 30, 1, 0)
    assert_same_rows(
        features_df,
        [("a,1", 1, *default_features), (None, 0, *default_features), matched_row],
    )
    assert sorted(to_tuples(report_df)) == [
        ("members.csv", "members", 1, 2),
        ("notes.txt", None, 0, 0),
        ("train/_draft.csv", None, 0, 0),
        ("train/a.csv", "train", 2, 2),
        ("train/b.csv", "train", 1, 0),
        ("transactions/a.csv", "transactions", 2, 2),
        ("user_logs/empty.csv", "user_logs", 0, 0),
    ]
    assert sorted(to_tuples(quarantine_df.select("line", "reason"))) == [
        (",c,30.0", "bad_value"),
        (",d,old", "bad_value"),
        ("b,1,2017-01-02,30", "bad_value"),
        ("b,1,20170102,3000000000", "bad_value"),
        ("junk line", "field_count"),
        ("msno,is_churn", "bad_value"),
    ]


def test_schema_inference_widens_numeric_types(spark, tmp_path):
    input_dir = write_files(tmp_path / "delivery", MALFORMED_SOURCE_FILES)
    raw = load_raw(spark, input_dir, "csv-inferred", str(tmp_path))
    dtypes = dict(raw.members.dtypes + raw.user_transactions.dtypes)
    inferred_types = [
        dtypes[name] for name in ("bd", "transaction_date", "payment_plan_days")
    ]
    assert inferred_types == ["double", "int", "bigint"]
    assert (raw.members.count(), raw.user_transactions.count()) == (2, 3)


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_bytes", [1, 7, 6000])
def test_each_line_is_read_exactly_once_for_any_block_size(
    spark, tmp_path_factory, block_bytes
):
    users = ["é" * length for length in (1, 2, 3, 2500, 5)]
    text = "msno,is_churn" + "".join(
        f"{eol}{user},1" for user in users for eol in ("\n", "\r\n")
    )
    input_dir = write_files(
        tmp_path_factory.mktemp("blocks"), {"train.csv": text.encode()}
    )
    folder = Folder(spark, input_dir)
    listing_df = folder.listing().withColumn(
        "source_table", source_table_from_path("file_path")
    )
    csv_load = CsvLoad.by_name(listing_df, block_bytes=block_bytes)
    assert_same_rows(csv_load.tables().train_labels, [(user, 1) for user in users] * 2)
    assert csv_load.rejected().isEmpty()


@pytest.mark.parametrize("header", [b"msno,churned", b"msno,is_churn,IS_CHURN"])
def test_rejects_header_with_missing_or_duplicate_required_column(
    spark, tmp_path, header
):
    input_dir = write_files(tmp_path / "delivery", {"train.csv": header + b"\na,1\n"})
    with pytest.raises(
        Exception, match="header of train.csv must name 'is_churn' exactly once"
    ):
        load_raw(spark, input_dir, "csv", str(tmp_path))


def test_write_concatenates_parts_and_rejects_path_traversal(spark, tmp_path):
    schema = "file_path string, n int, text string"
    folder = Folder(spark, str(tmp_path / "a b"))
    parts = [("x/.y", 2, "é\r\n"), ("empty", 1, ""), ("x/.y", 1, "\ufeff")]
    assert folder.write(make_df(spark, schema, parts), "text", ["n"]) == 2
    with pytest.raises(Exception, match="no path within a folder"):
        folder.write(make_df(spark, schema, [("x/../../outside", 1, "")]), "text")
    assert contents_of(tmp_path) == {
        "a b/x/.y": "\ufeffé\r\n".encode(),
        "a b/empty": b"",
    }
    assert_same_rows(
        folder.listing().select("file_path", "n_bytes"), [("x/.y", 7), ("empty", 0)]
    )


def make_numbered_lines(spark, n_lines):
    """Return a DataFrame of one file's lines in reverse order, and the expected file content."""
    exprs = ("'x/long' AS file_path", "id AS n", "concat(id, 'é\\n') AS text")
    content = "".join(f"{n}é\n" for n in range(n_lines)).encode()
    return spark.range(n_lines - 1, -1, -1).selectExpr(*exprs), content


def test_large_file_write_is_split_across_tasks(spark, tmp_path, monkeypatch):
    lines_df, content = make_numbered_lines(spark, 4_000)
    monkeypatch.setattr(folders, "SLICE_BYTES", len(content) // 40, raising=False)
    with bytes_by_writing_task() as task_bytes:
        assert Folder(spark, str(tmp_path)).write(lines_df, "text", ["n"]) == 1
    assert contents_of(tmp_path) == {"x/long": content}
    assert sum(task_bytes) == len(content) and max(task_bytes) < len(content) / 16


@pytest.mark.parametrize("at_offsets", [True, False])
def test_write_orders_parts_and_does_not_overwrite_files(
    spark, tmp_path, monkeypatch, at_offsets
):
    monkeypatch.setattr(folders, "_writes_at_offsets", lambda location: at_offsets)
    lines_df, content = make_numbered_lines(spark, 500)
    edge_cases = [
        ("tied", 2, "b"),
        ("tied", None, "a"),
        ("tied", 2, "b"),
        ("old", 1, "new"),
        ("e", 1, ""),
    ]
    df = lines_df.union(
        make_df(spark, "file_path string, n long, text string", edge_cases)
    )
    assert (
        Folder(spark, write_files(tmp_path, {"old": b"kept"})).write(df, "text", ["n"])
        == 4
    )
    assert contents_of(tmp_path) == {
        "x/long": content,
        "tied": b"abb",
        "old": b"kept",
        "e": b"",
    }


def test_failed_write_leaves_no_partial_files(spark, tmp_path, monkeypatch):
    def fail_publish(drafts):
        raise RuntimeError("stopped")

    monkeypatch.setattr(folders, "_publish_drafts", fail_publish)
    with pytest.raises(Exception, match="stopped"):
        Folder(spark, str(tmp_path)).write(
            make_numbered_lines(spark, 500)[0], "text", ["n"]
        )
    assert list(tmp_path.iterdir()) == []


def test_only_external_datasets_require_test_data_dir(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR", raising=False)
    input_folders = InputFolders(empty="somewhere")
    assert input_folders["empty"] == "somewhere"
    with pytest.raises(LookupError, match="set TEST_DATA_DIR"):
        input_folders["tiny"]


def test_cluster_session_requires_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    assert session.sparkContext.chosen == ["hdfs:///shared/"]
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_cluster_session({}))
