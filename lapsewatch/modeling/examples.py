"""Prepare training examples from the feature table: class balance, missing values, imputation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from lapsewatch.functions.cleaning import is_complete, is_labelled, is_missing
from lapsewatch.functions.numbers import count_true, safe_divide
from lapsewatch.operators.reshape import stack
from lapsewatch.schemas import FEATURES, TOTALS


class MissingClassError(ValueError):
    """Raised when the training data has no positive or no negative examples."""


@dataclass(frozen=True)
class ClassCounts:
    """Counts of all rows, negatives (retained users) and positives (churners)."""

    n_rows: int
    negatives: int
    positives: int

    @property
    def pos_weight(self) -> float | None:
        """The positive class weight that balances the classes, or None without positives."""
        return self.negatives / self.positives if self.positives else None

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.negatives > 0 and self.positives > 0

    def require_both(self, description: str) -> None:
        """Raise `MissingClassError` unless both classes are present."""
        if not self.has_both:
            raise MissingClassError(
                f"cannot train: {description} hold {self.positives} churners and "
                f"{self.negatives} stayers, but both classes are needed"
            )


def _class_counts(condition: Column) -> Column:
    label = col("is_churn")
    return struct(
        count_if(condition).alias("n_rows"),
        count_if(condition & (label == 0)).alias("negatives"),
        count_if(condition & (label == 1)).alias("positives"),
    )


def count_classes(df: DataFrame, *conditions: Column | bool) -> list[ClassCounts]:
    """Count the classes among the rows matching each condition, in a single pass."""
    counts_row = df.agg(
        *(_class_counts(lit(condition)) for condition in conditions)
    ).first()
    return [ClassCounts(*counts) for counts in counts_row]


def is_trainable_row() -> Column:
    """Return whether a row is labelled and has no missing features."""
    return is_labelled() & is_complete()


def class_weight(pos_weight: float | None) -> Column:
    """Return 1 for negatives, `pos_weight` for positives and null for any other row."""
    label = col("is_churn")
    return when(label == 0, 1.0).when(label == 1, pos_weight)


def build_class_balance_report(features: DataFrame) -> DataFrame:
    """Report the class counts and `pos_weight` for `all` rows and for `complete` rows."""
    scopes = {"all": lit(True), "complete": is_complete()}
    return (
        features.agg(
            *(
                _class_counts(condition).alias(name)
                for name, condition in scopes.items()
            )
        )
        .select(stack("scope", {name: {"counts": name} for name in scopes}))
        .select("scope", "counts.*")
        .selectExpr("*", "n_rows - negatives - positives AS unlabelled")
        .withColumn("pos_weight", safe_divide("negatives", "positives"))
    )


def build_weighted_vectors(features: DataFrame, pos_weight: float | None) -> DataFrame:
    """Return the label, ordered feature array and class weight of each complete row."""
    return features.filter(is_complete()).select(
        "msno",
        col("is_churn").alias("label"),
        array(*FEATURES).cast("array<double>").alias("features"),
        class_weight(pos_weight).alias("weight"),
    )


def summarize_missing_patterns(features: DataFrame) -> DataFrame:
    """Report row counts, user counts and churn rate for each combination of missing features."""
    missing = concat_ws(
        ",", *(when(is_missing(name), name) for name in sorted(FEATURES))
    )
    return (
        features.groupBy(missing.alias("missing_features"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("msno").alias("n_users"),
            count_if(is_labelled()).alias("labelled"),
            count_if(col("is_churn") == 1).alias("churners"),
        )
        .withColumn("churn_rate", safe_divide("churners", "labelled"))
    )


def compute_fill_values(features: DataFrame) -> dict[str, int]:
    """Compute imputation values: 0 for totals and, if available, the lower median for age.

    The exact median is cheap because age has fewer than a hundred distinct values.
    """
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY age_cleaned)").cast(
        "int"
    )
    median_age = features.agg(median).first()[0]
    return dict.fromkeys(TOTALS, 0) | (
        {} if median_age is None else {"age_cleaned": median_age}
    )


def impute_missing_values(features: DataFrame, fills: Mapping[str, int]) -> DataFrame:
    """Replace null and NaN with the fill values, and count the replacements in `n_imputed`."""
    imputed = {
        name: when(is_missing(name), v).otherwise(col(name))
        for name, v in fills.items()
    }
    return features.withColumn(
        "n_imputed", count_true(map(is_missing, fills))
    ).withColumns(imputed)
