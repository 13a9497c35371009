"""Tables commit atomically, apply each batch exactly once and never delete data files."""

import pytest
from pyspark.sql.functions import col, input_file_name, isnull, regexp_extract

from lapsewatch.sources import files
from lapsewatch.sources.tables import (
    KeyedTable,
    PartitionedTable,
    IdempotencyKey,
    Table,
    read_current_table,
)
from tests.support import assert_same_rows, make_df, stopping_before_commit, to_tuples


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "stored")


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key int, value string", rows).coalesce(1)


def test_interrupted_replace_preserves_existing_rows(spark, location, pairs):
    table = Table(spark, location)
    table.replace(pairs((1, "old")))
    snapshot_df = table.read()
    with stopping_before_commit("stored"):
        table.replace(pairs((1, "lost")))
    assert_same_rows(read_current_table(spark, location), [(1, "old")])
    Table(spark, location).replace(pairs((1, "new")))
    assert_same_rows(spark.read.parquet(*table.current_folders()), [(1, "new")])
    assert_same_rows(snapshot_df, [(1, "old")])
    assert len(table.unused_folders()) == 2


def test_appends_are_idempotent_and_compacted(spark, location, pairs):
    for batch_id in (0, 1, 1, 2, 0, 3):
        Table(spark, location, max_writes=2).append(
            pairs((batch_id, "x")), IdempotencyKey("feed", batch_id)
        )
    assert_same_rows(
        read_current_table(spark, location), [(batch_id, "x") for batch_id in range(4)]
    )
    assert len(Table(spark, location).current_folders()) == 2


def test_partition_overwrite_preserves_other_partitions(spark, location, pairs):
    table = PartitionedTable(spark, location, col("key"))
    table.replace(pairs((1, "a"), (2, "b"), (3, "c")))
    table.replace_parts(pairs((2, "B")), {2, 3})
    assert_same_rows(read_current_table(spark, location), [(1, "a"), (2, "B")])
    assert_same_rows(table.read_parts({1, 3}), [(1, "a")])


@pytest.mark.parametrize("n_parts", [1, 6])
def test_partitioned_write_spreads_input_split_across_tasks(spark, location, n_parts):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    input_df = session.range(20_000, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS value"
    )
    table = PartitionedTable(session, location, col("id") % n_parts)
    table.replace(input_df)
    assert_same_rows(table.read(), input_df)
    writer_task_id = regexp_extract(input_file_name(), r"/part-(\d+)-", 1)
    assert (
        max(
            n_rows
            for _, n_rows in to_tuples(table.read().groupBy(writer_task_id).count())
        )
        < 5_000
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("n_others", "n_folders"), [(0, 2), (5000, 3)])
def test_compaction_preserves_upserts(spark, tmp_path_factory, n_others, n_folders):
    location = str(tmp_path_factory.mktemp("keyed"))
    table = KeyedTable(spark, location, ["key"], max_writes=3)
    other_rows = [
        (None, "keyless"),
        *((key, f"value {key}") for key in range(10, 10 + n_others)),
    ]
    base_rows, *change_batches = (
        [(1, "a"), (1, "copy"), (2, "b"), (3, "c"), *other_rows],
        [(1, "A"), (4, "d")],
        [(2, None), (4, "D")],
        [(3, None)],
        [(3, "back")],
    )
    table.replace(make_df(spark, "key int, value string", base_rows).coalesce(1))
    for rows in change_batches:
        changes_df = make_df(spark, "key int, value string", rows).coalesce(1)
        table.upsert(changes_df, withdrawn=isnull("value"))
    assert_same_rows(
        read_current_table(spark, location),
        [(1, "A"), (3, "back"), (4, "D"), *other_rows],
    )
    assert len(table.current_folders()) == n_folders


@pytest.mark.side_by_side
@pytest.mark.parametrize("n_others", [0, 5000])
@pytest.mark.parametrize(("grouped", "n_kept"), [(True, 2), (False, 1)])
def test_upsert_keeps_duplicate_keys_only_when_grouped(
    spark, tmp_path_factory, grouped, n_kept, n_others
):
    location = str(tmp_path_factory.mktemp("grouped"))
    table = KeyedTable(spark, location, ["key"], max_writes=2, grouped=grouped)
    other_rows = [
        (None, "keyless"),
        *((key, f"value {key}") for key in range(10, 10 + n_others)),
    ]
    for rows in ([(1, "a"), *other_rows], [(1, "b"), (1, "c")], [(1, "d")] * 2):
        table.upsert(make_df(spark, "key int, value string", rows).coalesce(1))
    assert_same_rows(
        read_current_table(spark, location), [(1, "d")] * n_kept + other_rows
    )


def test_reading_unwritten_table_raises(spark, location):
    with pytest.raises(FileNotFoundError):
        Table(spark, location).read()


def test_commit_file_is_never_overwritten(spark, location):
    files.create_json(spark, f"{location}/one.json", 1)
    with pytest.raises(FileExistsError):
        files.create_json(spark, f"{location}/one.json", 2)
    assert files.read_json(spark, f"{location}/one.json") == 1
