"""Test that the dataset store preserves files byte for byte and reads only what a version needs."""

import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import md5

from lapsewatch.plans.feature_jobs import run_versioned_feature_job
from lapsewatch.plans.queries import large_file_version_job
from lapsewatch.sources import csv_files, folders
from lapsewatch.sources.folders import CHUNK_BYTES, Folder
from lapsewatch.sources.raw import read_table
from lapsewatch.versioning.digests import LINES_PER_PAGE, summarize_versions
from lapsewatch.versioning.store import DatasetStore
from tests.support import (
    large_data_session,
    assert_same_rows,
    bytes_by_writing_task,
    contents_of,
    run_reference_query,
    executed_plan,
    run_sql,
    stopping_before_commit,
    to_tuples,
    write_files,
    write_tables,
)

SOURCE_FILES = {
    "user_logs/large.csv": bytes(range(256)) * (2 * CHUNK_BYTES // 256 + 1),
    "user logs/100% new+é.csv": "\ufeffa\r\n".encode(),
    "empty": b"",
    "_notes.txt": b"the same",
    "old/.notes.txt": b"the same",
}


def object_path(content):
    digest = hashlib.md5(content).hexdigest()
    return f"{digest[:2]}/{digest[2:]}"


@pytest.fixture
def datasets(spark, tmp_path):
    return DatasetStore(spark, str(tmp_path / "a store"))


@pytest.fixture
def objects(tmp_path):
    return tmp_path / "a store" / "objects"


def test_add_folder_is_idempotent_and_checkout_round_trips(
    spark, datasets, objects, tmp_path
):
    source_folder = Folder(spark, write_files(tmp_path / "delivery", SOURCE_FILES))
    with stopping_before_commit("manifest"):
        datasets.add_folder(source_folder, 1)
    for _ in range(2):
        datasets.add_folder(source_folder, 1)
    assert contents_of(objects) == {
        object_path(content): content for content in SOURCE_FILES.values()
    }
    summary_df = summarize_versions(datasets.manifest.read()).select(
        "n_files", "total_bytes"
    )
    assert to_tuples(summary_df) == [
        (len(SOURCE_FILES), sum(map(len, SOURCE_FILES.values())))
    ]
    datasets.check_out(1, Folder(spark, str(tmp_path / "copy")))
    assert contents_of(tmp_path / "copy") == SOURCE_FILES
    with pytest.raises(FileExistsError):
        datasets.check_out(1, source_folder)


def test_file_written_by_multiple_tasks_has_correct_digest(
    spark, tmp_path, monkeypatch
):
    blocks = [(n, "_large", -(n // 2), f"{n},é\r") for n in range(1_000)]
    sorted_blocks = sorted(blocks, key=lambda block: (block[2], block[0]))
    content = "".join(f"{text}\n" for *_, text in sorted_blocks).encode()
    monkeypatch.setattr(folders, "SLICE_BYTES", len(content) // 10, raising=False)
    with bytes_by_writing_task() as task_bytes:
        stored_df = large_file_version_job(
            spark, write_tables(tmp_path, raw_csv_blocks=blocks)
        )
    digest = hashlib.md5(content).hexdigest()
    assert to_tuples(stored_df) == [
        ("_large", len(content), digest, object_path(content))
    ]
    assert sum(task_bytes) == len(content) and max(task_bytes) < len(content) / 4


@pytest.mark.parametrize("path_of_short", ["large", "other"])
def test_skewed_block_sizes_are_balanced_across_tasks(
    spark, tmp_path, monkeypatch, path_of_short
):
    blocks = [(n, "large", n, f"{n:02}é" * 2_500) for n in range(40)]
    blocks += [(n, path_of_short, n, str(n)) for n in range(40, 3_000)]
    contents = {
        path: "".join(
            f"{text}\n" for _, block_path, _, text in blocks if block_path == path
        ).encode()
        for path in ("large", path_of_short)
    }
    monkeypatch.setattr(folders, "SLICE_BYTES", 30_000)
    with bytes_by_writing_task() as task_bytes:
        stored_df = large_file_version_job(
            spark, write_tables(tmp_path, raw_csv_blocks=blocks[::-1])
        )
    expected = [
        (path, len(content), object_path(content)) for path, content in contents.items()
    ]
    assert_same_rows(stored_df.drop("digest"), expected)
    assert (
        sum(task_bytes) == sum(map(len, contents.values()))
        and max(task_bytes) <= 30_000 + 10_001
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (Path.unlink, "is missing"),
        (lambda path: path.write_text("x"), "does not match its digest"),
    ],
)
def test_checkout_rejects_missing_or_corrupt_object(
    spark, datasets, objects, tmp_path, damage, message
):
    datasets.add_folder(
        Folder(spark, write_files(tmp_path / "delivery", {"a": b"text"})), 1
    )
    damage(objects / object_path(b"text"))
    with pytest.raises(Exception, match=message):
        datasets.check_out(1, Folder(spark, str(tmp_path / "copy")))
    assert contents_of(tmp_path / "copy") == {}


def test_add_texts_is_idempotent_and_versions_are_self_contained(
    spark, inputs, datasets, objects, tmp_path
):
    files_df = read_table(spark, inputs["hostile"], "dataset_files")
    datasets.add_texts(files_df.where("version_no = 2"))
    with stopping_before_commit("manifest"):
        datasets.add_texts(files_df)
    datasets.add_texts(files_df)
    commit = datasets.manifest.head()
    datasets.add_texts(files_df)
    assert datasets.manifest.head() == commit
    query = "SELECT encode(csv_text), max(version_no) FROM dataset_files GROUP BY 1"
    latest_versions = dict(to_tuples(run_sql(inputs["hostile"], query)))
    assert contents_of(objects) == {
        object_path(content): content for content in latest_versions
    }
    for content, version in latest_versions.items():
        if version < 7:
            (objects / object_path(content)).unlink()
    run_versioned_feature_job(datasets, 7, str(tmp_path))
    expected = run_reference_query(inputs["hostile"], "versioned_feature_table")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/features"), expected)
    lines = run_reference_query(inputs["hostile"], "judged_lines").to_pandas()
    invalid = lines.query("version_no == 7 and status != 'ok'")
    expected_quarantine = zip(
        invalid.file_path, invalid.source_table, invalid.line, invalid.status
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/csv_quarantine"), expected_quarantine
    )


def test_retiring_versions_marks_only_unreferenced_objects_as_freeable(
    spark, datasets, objects, tmp_path
):
    versions = {
        1: {"a": b"old", "b": b"moved"},
        5: {"a": b"new!", "c": b"moved", "d": b"moved"},
    }
    for version, contents in versions.items():
        datasets.add_folder(
            Folder(spark, write_files(tmp_path / str(version), contents)), version
        )
    objects_before = contents_of(objects)
    datasets.retire_all_but(2)
    with stopping_before_commit("manifest"):
        datasets.retire_all_but(1)
    assert datasets.object_use().where("can_be_freed").isEmpty()
    for _ in range(2):
        datasets.retire_all_but(1)
    usage_df = datasets.object_use().drop("digest", "location")
    assert_same_rows(usage_df, [(3, 1, 0, True), (5, 5, 2, False), (4, 5, 1, False)])
    assert_same_rows(datasets.retired.read().select("file_path"), [("a",), ("b",)])
    assert datasets.files_of(1).isEmpty() and contents_of(objects) == objects_before
    datasets.check_out(5, Folder(spark, str(tmp_path / "copy")))
    assert contents_of(tmp_path / "copy") == versions[5]
    with pytest.raises(ValueError):
        datasets.retire_all_but(0)


def test_version_load_does_not_shuffle_or_broadcast_file_content(
    spark, datasets, tmp_path, monkeypatch
):
    input_dir = write_files(tmp_path / "delivery", {"train.csv": b"msno,is_churn\na,1"})
    datasets.add_folder(Folder(spark, input_dir), 1)
    monkeypatch.setattr(csv_files, "scratch_table", lambda df, purpose: df)
    plan = executed_plan(csv_files.CsvLoad.by_position(datasets.files_of(1)).lines)
    downstream_plan, read_node, _ = plan.partition("MapInArrow")
    assert read_node and "Exchange" not in downstream_plan


def test_multi_page_manifest_is_hashed_in_path_order(spark):
    manifest_df = (
        large_data_session(spark)
        .range(20 * LINES_PER_PAGE)
        .selectExpr("1 AS version_no", "string(id) AS file_path", "0 AS n_bytes")
        .withColumn("digest", md5("file_path"))
    )
    listing = "".join(
        f"{digest} {path}\n" for _, path, _, digest in sorted(to_tuples(manifest_df))
    )
    (version,) = summarize_versions(manifest_df).collect()
    assert version.version_md5 == hashlib.md5(listing.encode()).hexdigest()
