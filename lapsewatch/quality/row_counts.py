"""Row counts at the six stages of the feature job, to detect dropped users and join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from lapsewatch.operators.reshape import stack, union_all

# SQL expression for a user's row count at each stage, given their row count in each input.
STAGE_ROWS = {
    "train": "labels",
    "transaction_features": "payments",
    "usage_features": "listening",
    "joined_transactions": "labels * greatest(payments, 1)",
    "joined_usage": "labels * greatest(payments, 1) * greatest(listening, 1)",
    "joined_members": (
        "labels * greatest(payments, 1) * greatest(listening, 1) * greatest(members, 1)"
    ),
}


def audit_stages(labels: DataFrame, members: DataFrame, totals: DataFrame) -> DataFrame:
    """Count the rows and distinct users at each stage with a single group-by on the user key.

    Unlike counters attached to the job itself, these counts stay exact when tasks are retried.
    """
    inputs = union_all(
        [
            labels.selectExpr("msno", "1 AS labels"),
            members.selectExpr("msno", "1 AS members"),
            totals.selectExpr(
                "msno",
                "transaction_count AS payments",
                "listening_day_count AS listening",
            ),
        ]
    )
    user_counts = inputs.groupBy("msno").agg(
        *(count(name).alias(name) for name in inputs.columns[1:])
    )
    stage_counts = user_counts.selectExpr(
        *(
            f"struct(zeroifnull(sum({count_expr})) AS n_rows,"
            f" count_if(msno IS NOT NULL AND {count_expr} > 0) AS n_users) AS {stage}"
            for stage, count_expr in STAGE_ROWS.items()
        )
    )
    unpivot_expr = stack("stage", {stage: {"counts": stage} for stage in STAGE_ROWS})
    return stage_counts.select(unpivot_expr).select("stage", "counts.*")
