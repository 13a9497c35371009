"""Test helpers for building small tables and comparing results."""

import math
import os
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.definitions import build_sql_definition
from lapsewatch.schemas import TABLES
from lapsewatch.sources import files, folders

SCALE_FACTORS = {"tiny": "sf0.001", "sample": "sf0.01", "large": "sf0.1"}


class InputFolders(dict):
    """Generated input folders by kind; external datasets resolve lazily from TEST_DATA_DIR."""

    def __missing__(self, kind):
        if "TEST_DATA_DIR" not in os.environ:
            raise LookupError(
                f"set TEST_DATA_DIR to the folder that holds {SCALE_FACTORS[kind]}"
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], SCALE_FACTORS[kind])


def large_data_session(spark):
    """Return a session that mimics large-data plans: no auto broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema such as `name string, n int`."""
    return spark.createDataFrame(_arrow_table(StructType.fromDDL(schema_ddl), rows))


def make_table_df(spark, table_name, rows):
    """Create a DataFrame from tuples using the schema of the given input table."""
    return spark.createDataFrame(
        _arrow_table(TABLES[table_name], rows), TABLES[table_name]
    )


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of the given input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(TABLES[table_name], rows), path)


def write_tables(folder, **tables):
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in TABLES:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_files(folder, contents):
    """Write a mapping of relative paths to bytes under `folder` and return its path."""
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def contents_of(folder):
    """Read all files under `folder` as bytes keyed by relative path; the inverse of `write_files`."""
    file_paths = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}


def executed_plan(df):
    """Collect the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def bytes_by_writing_task():
    """Yield a list that records the total content bytes assigned to each folder write task."""
    original_map_records = folders.map_records
    task_sizes = []

    def measure_and_run(df, *args):
        if "content" in df.columns:
            sizes_df = df.selectExpr(
                "spark_partition_id() AS task", "length(content) AS n_bytes"
            )
            task_sizes.extend(
                size for _, size in to_tuples(sizes_df.groupBy("task").sum("n_bytes"))
            )
        return original_map_records(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "map_records", measure_and_run)
        yield task_sizes


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            # Use tables rather than views: Parquet statistics omit NaN, which breaks filter pushdown.
            connection.sql(
                f"CREATE TABLE {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir, query_name):
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(data_dir, build_sql_definition(query_name))


def to_tuples(rows):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _flatten_row(row):
    return [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]


def _sort_key(row):
    numbers = [value for value in row if isinstance(value, int | float)]
    non_numeric = [
        repr(value) if not isinstance(value, int | float) else "" for value in row
    ]
    return non_numeric, [f"{value + 0.0:.7e}" for value in numbers], repr(numbers)


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating float error from summation order."""
    got, want = (
        sorted(map(_flatten_row, to_tuples(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(got) == len(want), f"{len(got)} rows instead of {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(map(_values_equal, a, b)), f"{a} instead of {b}"


def brute_force_auc(scores, labels):
    """Compute AUC as the fraction of correctly ranked churned/retained pairs; ties count as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def brute_force_isotonic(trials, successes):
    """Fit isotonic regression using the max-min formula over the ranges containing each point."""
    trials, successes = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (trials, successes)
    )
    fitted = np.zeros(len(trials) - 1)
    for start in range(len(fitted)):
        rates = (successes[start + 1 :] - successes[start]) / (
            trials[start + 1 :] - trials[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted.tolist()


class Stop(Exception):
    """Raised to simulate an interrupted job."""


@contextmanager
def stopping_before_commit(table_name):
    """Interrupt a job after it writes rows for a table but before it commits them."""
    original_create_json = files.create_json

    def create_or_interrupt(spark, location, value):
        if (
            f"/{table_name}/commits/" in location
            or f"/_drafts/{table_name}-" in location
        ):
            raise Stop(f"stopped before {location}")
        original_create_json(spark, location, value)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(files, "create_json", create_or_interrupt)
        yield
