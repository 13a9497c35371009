"""Readers that load the input tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.schemas import SOURCE_TABLES, TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The four input tables of the feature job."""

    train_labels: DataFrame
    members: DataFrame
    user_transactions: DataFrame
    user_logs: DataFrame


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """The four raw tables from `<data_dir>/train_labels.parquet` and so on."""
    return RawTables(
        **{n: read_table(spark, data_dir, n) for n in SOURCE_TABLES.values()}
    )


def read_raw_catalog(spark: SparkSession, database: str) -> RawTables:
    """Read the four raw tables from the catalog tables `<database>.<table>`."""
    table_names = SOURCE_TABLES.values()
    return RawTables(
        **{n: spark.table(f"{database}.{n}").to(TABLES[n]) for n in table_names}
    )
