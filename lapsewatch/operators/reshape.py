"""Wide-to-long reshaping, so that one query plan can process many measures."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct

from lapsewatch.functions.numbers import to_column, finite_or_null


def stack(label_col: str, cases: Mapping[str, Mapping[str, Column | str]]) -> Column:
    """Generate one row per case, with its name in `label_col` followed by its named values."""
    structs = (
        struct(
            lit(case).alias(label_col),
            *(to_column(v).alias(name) for name, v in values.items()),
        )
        for case, values in cases.items()
    )
    return inline(array(*structs))


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and `feature`; `value` is a finite double or null."""
    cast_df = df.selectExpr(
        *id_cols, *(f"double(`{name}`) AS `{name}`" for name in feature_cols)
    )
    unpivoted_df = cast_df.unpivot(
        list(id_cols), list(feature_cols), "feature", "value"
    )
    return unpivoted_df.withColumn("value", finite_or_null("value"))


def names_to_df(spark: SparkSession, label_col: str, names: Sequence[str]) -> DataFrame:
    """Return one row per name, so that reports can include names that have no data."""
    names_array = lit(list(names)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(names_array).alias(label_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
