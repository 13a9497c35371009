"""Model explainability: global feature importance and per-user reason codes."""

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lapsewatch.modeling.model import VECTOR, ChurnModel
from lapsewatch.modeling.splits import SEED, add_user_row_number
from lapsewatch.modeling.trees import feature_contributions
from lapsewatch.operators.ordering import add_row_positions
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.roc import exact_auc, outcome_columns
from lapsewatch.schemas import DOUBLE, LONG, TEXT, schema_of
from lapsewatch.session import materialize, create_small_df

IMPORTANCE_SCHEMA = schema_of(
    feature=TEXT,
    test_rows=LONG,
    base_auc=DOUBLE,
    shuffled_auc=DOUBLE,
    importance=DOUBLE,
)
_BASELINE_FEATURE = ""


def permute_features(
    df: DataFrame, features: list[str], n_shuffles: int, seed: int = SEED
) -> DataFrame:
    """Replicate each row per `shuffle` and `feature`, taking that feature from another row.

    Each permutation orders all rows randomly and circularly shifts the values by one position, so
    values are permuted across the whole table rather than only within partitions.
    """
    hashed_df = (
        add_user_row_number(df)
        .withColumn("shuffle", explode(sequence(lit(1), lit(n_shuffles))))
        .withColumn("draw", xxhash64(lit(seed), "shuffle", "msno", "row_no"))
    )
    indexed_df = materialize(
        add_row_positions(hashed_df, ["shuffle"], ["draw", "msno", "row_no"])
    )
    shifted_df = indexed_df.select(
        "shuffle",
        ((col("position") + 1) % col("group_size")).alias("position"),
        struct(*features).alias("donor"),
    )
    permuted_columns = {
        name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
        for name in features
    }
    return (
        indexed_df.join(shifted_df, ["shuffle", "position"])
        .withColumn("feature", explode(lit(features)))
        .withColumns(permuted_columns)
        .select("shuffle", "feature", *df.columns)
    )


def permutation_importance(
    model: ChurnModel, examples: DataFrame, n_shuffles: int = 2
) -> DataFrame:
    """Compute the drop in AUC on `examples` when each feature is permuted."""
    variants = union_all(
        [
            examples.withColumns(
                {"shuffle": lit(0), "feature": lit(_BASELINE_FEATURE)}
            ),
            permute_features(examples, model.features, n_shuffles),
        ]
    )
    outcomes = model.score(variants).select(
        "feature", "shuffle", *outcome_columns("probability")
    )
    auc_rows = exact_auc(outcomes, ["feature", "shuffle"]).collect()
    n_rows, base_auc = next(
        (
            (r.positives + r.negatives, r.auc)
            for r in auc_rows
            if r.feature == _BASELINE_FEATURE
        ),
        (0, None),
    )

    def build_record(name: str) -> dict[str, object]:
        record = {"feature": name, "test_rows": n_rows}
        if base_auc is not None:
            shuffled_auc = fmean(row.auc for row in auc_rows if row.feature == name)
            record |= {
                "base_auc": base_auc,
                "shuffled_auc": shuffled_auc,
                "importance": base_auc - shuffled_auc,
            }
        return record

    return create_small_df(
        examples.sparkSession,
        list(map(build_record, model.features)),
        IMPORTANCE_SCHEMA,
    )


def get_top_reason_codes(
    model: ChurnModel, features: DataFrame, n_reasons: int = 3
) -> DataFrame:
    """Return one row per scorable user with the features that increase their score the most.

    `reason_1` is the top feature and `effect_1` is its contribution to the log odds of churn. Only
    positive contributions are reported, so a low-risk user may have none. For a user with multiple
    feature rows, the highest-scoring row is explained.
    """
    highest_risk_df = (
        model.score(features, VECTOR)
        .groupBy("msno")
        .agg(F.max(struct("probability", "prediction", VECTOR)).alias("row"))
        .select("msno", "row.*")
        .filter("probability IS NOT NULL")
    )
    effects = zip_with(
        "effects",
        lit(model.features),
        lambda effect, name: struct(effect.alias("effect"), name.alias("reason")),
    )
    positive_effects = sort_array(
        F.filter(effects, lambda x: x["effect"] > 0), asc=False
    )
    return (
        highest_risk_df.withColumn(
            "effects", feature_contributions(features.sparkSession, model, VECTOR)
        )
        .withColumn("raising", positive_effects)
        .select(
            "msno",
            "probability",
            "prediction",
            *(
                get("raising", i)[field].alias(f"{field}_{i + 1}")
                for i in range(n_reasons)
                for field in ("reason", "effect")
            ),
        )
    )
