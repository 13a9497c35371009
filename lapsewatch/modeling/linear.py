"""An interpretable logistic regression baseline for the boosted model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, forall, lit

from lapsewatch.functions.cleaning import is_labelled
from lapsewatch.functions.numbers import is_finite
from lapsewatch.modeling.examples import class_weight, count_classes
from lapsewatch.schemas import DOUBLE, FEATURES, LONG, TEXT, schema_of
from lapsewatch.session import materialize, create_small_df

# L2 penalty: the objective is mean weighted log loss + RIDGE_PENALTY * sum(coefficient ** 2).
RIDGE_PENALTY = 0.005
COEFFICIENT_SCHEMA = schema_of(term=TEXT, coefficient=DOUBLE, n_rows=LONG)


def _fit_logistic_regression(train_df: DataFrame, pos_weight: float) -> list[float]:
    feature_stats = train_df.selectExpr(
        *(
            f"struct(avg({name}), stddev({name}), min({name}) < max({name}))"
            for name in FEATURES
        )
    ).first()
    standardised = (
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
    )
    vectors = train_df.select(
        array_to_vector(array(*standardised)).alias("features"),
        col("is_churn").alias("label"),
        class_weight(pos_weight).alias("weight"),
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=2 * RIDGE_PENALTY,
        standardization=False,
        tol=0.0,
        maxIter=1000,
    ).fit(vectors)
    return [*model.coefficients.toArray().tolist(), model.intercept]


def logistic_coefficients(features: DataFrame) -> DataFrame:
    """Fit a class-weighted ridge logistic regression to convergence and return its coefficients.

    Features are standardised, and only labelled rows whose features are all finite are used. A
    constant feature gets a coefficient of 0. All coefficients are null if either class is absent.
    """
    train_df = materialize(
        features.filter(is_labelled() & forall(array(*FEATURES), is_finite))
    )
    (counts,) = count_classes(train_df, True)
    terms = [*FEATURES, "intercept"]
    coefficients = (
        _fit_logistic_regression(train_df, counts.pos_weight)
        if counts.has_both
        else [None] * len(terms)
    )
    records = [
        {"term": term, "coefficient": coefficient, "n_rows": counts.n_rows}
        for term, coefficient in zip(terms, coefficients)
    ]
    return create_small_df(features.sparkSession, records, COEFFICIENT_SCHEMA)
