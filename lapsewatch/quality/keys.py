"""User key checks across the raw tables: overlap, duplicates and hot keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, try_divide

from lapsewatch.functions.numbers import sum_or_zero
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.skew import count_duplicates, key_bucket
from lapsewatch.sources.raw import RawTables

HOT_KEY_SHARE = 0.005
# Average hash bucket size as a fraction of the hot key threshold.
BUCKET_LOAD_FACTOR = 0.05


def compute_key_overlap(raw: RawTables) -> DataFrame:
    """Count users and their transaction and log rows by the set of tables they appear in."""
    tables = {
        "labels": raw.train_labels,
        "members": raw.members,
        "transactions": raw.user_transactions,
        "logs": raw.user_logs,
    }
    keys = union_all(
        df.select("msno", lit(i).alias("source"))
        for i, df in enumerate(tables.values())
    )
    return (
        keys.filter("msno IS NOT NULL")
        .groupBy("msno")
        .agg(
            *(count_if(col("source") == i).alias(name) for i, name in enumerate(tables))
        )
        .groupBy(*((col(name) > 0).alias(f"in_{name}") for name in tables))
        .agg(
            count("*").alias("n_users"),
            F.sum("transactions").alias("transaction_rows"),
            F.sum("logs").alias("log_rows"),
        )
    )


def find_duplicate_keys(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Find users with multiple label or member rows; more than one variant means they conflict."""
    variants = union_all(
        count_duplicates(df).selectExpr(
            "msno", f"copies AS {prefix}_rows", f"1 AS {prefix}_variants"
        )
        for prefix, df in (("label", labels), ("member", members))
    )
    count_cols = ("label_rows", "member_rows", "label_variants", "member_variants")
    return (
        variants.groupBy("msno")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
        .filter("label_rows > 1 OR member_rows > 1")
        .withColumn("feature_rows", col("label_rows") * greatest("member_rows", lit(1)))
    )


def heavy_accounts(
    tables: Mapping[str, DataFrame], min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find keys that account for at least `min_share` of a table's rows with a non-null key.

    Two passes avoid shuffling every key. The first counts rows in a fixed number of hash buckets.
    A hot key pushes its bucket over the threshold, so the second pass computes exact counts only
    for the keys in those few buckets.
    """
    keys_by_table = {
        name: df.filter("msno IS NOT NULL").select(
            lit(name).alias("source_table"), "msno"
        )
        for name, df in tables.items()
    }
    bucket = key_bucket(["msno"], round(1 / (min_share * BUCKET_LOAD_FACTOR)))
    bucket_counts = (
        union_all(keys_by_table.values())
        .groupBy("source_table", bucket)
        .count()
        .collect()
    )

    def find_table_hot_keys(name: str) -> DataFrame:
        rows_per_bucket = {
            bucket_id: n for table, bucket_id, n in bucket_counts if table == name
        }
        table_rows = sum(rows_per_bucket.values())
        hot_buckets = [
            bucket_id
            for bucket_id, n in rows_per_bucket.items()
            if n / table_rows >= min_share
        ]
        return (
            keys_by_table[name]
            .filter(bucket.isin(hot_buckets))
            .groupBy(
                "source_table", "msno", lit(table_rows).cast("long").alias("table_rows")
            )
            .agg(count("*").alias("estimated_rows"))
            .filter(try_divide("estimated_rows", "table_rows") >= min_share)
        )

    return union_all(map(find_table_hot_keys, keys_by_table))
