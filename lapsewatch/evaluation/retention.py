"""Select users to target with retention offers based on logged churn scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, row_number, struct, to_date

from lapsewatch.evaluation.scores import latest_scores
from lapsewatch.features.subscriptions import filter_purchases
from lapsewatch.functions.dates import as_date, date_literal
from lapsewatch.functions.numbers import finite_or_null

# Number of days before expiry during which a retention offer can be made.
NOTICE_DAYS = 30


def rank_at_risk_users_by_city(
    score_log: DataFrame, members: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return the `top_n` users in each city, ranked by their latest churn score.

    Spark applies the limit within each task before the shuffle, so large cities do not cause skew.
    """
    user_cities = members.filter("city IS NOT NULL").select("msno", "city").distinct()
    rank_window = Window.partitionBy("city").orderBy(desc("score"), "msno")
    return (
        user_cities.join(latest_scores(score_log, ["msno"]), "msno")
        .select("city", row_number().over(rank_window).alias("place"), "msno", "score")
        .filter(col("place") <= top_n)
    )


def get_upcoming_renewals(
    transactions: DataFrame, score_log: DataFrame, today: int
) -> DataFrame:
    """Return memberships expiring within `NOTICE_DAYS` after `today`, using data as of that day.

    Each row has the highest amount paid for that expiry date, the user's latest score, and their
    product as `amount_at_risk`. Unscored users are included with a null score and amount at risk.
    """
    as_of_date = date_literal(today)
    latest_expiry = F.max(
        struct("expire_date", finite_or_null("actual_amount_paid").alias("amount_paid"))
    )
    expiring = (
        filter_purchases(transactions)
        .filter((col("transaction_date") <= today) & (col("expire_date") > today))
        .groupBy("msno")
        .agg(latest_expiry.alias("membership"))
        .select("msno", "membership.*")
        .filter(datediff(as_date("expire_date"), as_of_date) <= NOTICE_DAYS)
    )
    scores = latest_scores(
        score_log.filter(to_date("scored_at") <= as_of_date), ["msno"]
    )
    scored = expiring.join(scores.select("msno", "score"), "msno", "left")
    return scored.withColumn("amount_at_risk", col("score") * col("amount_paid"))
