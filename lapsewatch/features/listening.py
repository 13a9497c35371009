"""Build the daily listening log from play events, compact it, and compute recent engagement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    col,
    concat,
    count_distinct,
    count_if,
    datediff,
    isnull,
    length,
    lit,
    lpad,
    replace,
    reverse,
    split,
    substring,
    transform,
    when,
    zeroifnull,
)

from lapsewatch.functions.dates import (
    as_date,
    date_literal,
    to_day_key,
    is_valid_day,
    is_valid_day_until,
)
from lapsewatch.functions.numbers import bit_mask, count_true, finite_or_null
from lapsewatch.operators.skew import count_duplicates
from lapsewatch.schemas import LOG_MEASURES

# Exclusive upper bound of each completion band, in thousandths of the song's duration.
BAND_LIMITS = {"num_25": 250, "num_50": 500, "num_75": 750, "num_985": 985}
BANDS = (*BAND_LIMITS, "num_100")
RECENT_WINDOWS = (7, 30, 90)


def play_rejection_reason() -> Column:
    """Return the rejection reason for a play event, or null if it is valid."""
    return (
        when(isnull("msno"), "no_user")
        .when(isnull("played_at"), "no_time")
        .when(isnull("played_ms") | (col("played_ms") < 0), "bad_played_ms")
        .when(isnull("song_ms") | (col("song_ms") <= 0), "bad_song_ms")
    )


def log_rejection_reason() -> Column:
    """Return the rejection reason for a log row, or null if it has a user ID and a valid date."""
    return when(isnull("msno"), "no_user").when(~is_valid_day("log_date"), "bad_date")


def get_rejected_rows(df: DataFrame, rejection_reason: Column) -> DataFrame:
    """Return rows with a non-null `rejection_reason`, added as the `reason` column."""
    return df.withColumn("reason", rejection_reason).filter("reason IS NOT NULL")


def play_band() -> Column:
    """Return a play's index in `BANDS`, using integer arithmetic to keep the boundaries exact."""
    played_ms = col("played_ms").cast("long")
    song_ms = col("song_ms").cast("long")
    return count_true(
        played_ms * 1000 >= song_ms * limit for limit in BAND_LIMITS.values()
    )


def band_count_exprs() -> list[Column]:
    """Return aggregate expressions that count the plays in each `band`."""
    return [count_if(col("band") == i).alias(name) for i, name in enumerate(BANDS)]


def aggregate_daily_plays(plays: DataFrame) -> DataFrame:
    """Aggregate valid plays to one row per user and day, deduplicating redelivered events."""
    return (
        plays.filter(play_rejection_reason().isNull())
        .withColumns({"log_date": to_day_key("played_at"), "band": play_band()})
        .select("play_id", "msno", "log_date", "song_id", "band", "played_ms")
        .distinct()
        .groupBy("msno", "log_date")
        .agg(
            *band_count_exprs(),
            count_distinct("song_id").alias("num_unq"),
            (F.sum("played_ms") / 1000).alias("total_secs"),
        )
    )


def measure_sum_exprs() -> list[Column]:
    """Return a sum expression for each column in `LOG_MEASURES`."""
    return [F.sum(name).alias(name) for name in LOG_MEASURES]


def compact_log(logs: DataFrame) -> DataFrame:
    """Compact the log to one row per user and day, dropping exact duplicates and summing devices."""
    valid_logs = logs.filter(log_rejection_reason().isNull()).select(
        "msno", "log_date", *LOG_MEASURES
    )
    return (
        count_duplicates(valid_logs)
        .groupBy("msno", "log_date")
        .agg(*measure_sum_exprs(), F.sum("copies").alias("source_rows"))
    )


def compute_recent_engagement(
    labels: DataFrame, logs: DataFrame, cutoff: int
) -> DataFrame:
    """Compute active days, seconds played and inactivity per labelled user in windows ending at `cutoff`.

    Active days are stored in a bitmap with one bit per day of the longest window. Distinct day
    counts and idle streaks can then be derived from a single aggregation, without sorting the log.
    """
    lookback_days = max(RECENT_WINDOWS)
    days_ago = col("age")
    seconds = finite_or_null("total_secs")
    bitmap_offsets = {
        f"days_from_{offset}": offset for offset in range(0, lookback_days, 64)
    }
    usage = (
        logs.filter(is_valid_day_until("log_date", cutoff))
        .withColumn("age", datediff(date_literal(cutoff), as_date("log_date")))
        .groupBy("msno")
        .agg(
            F.min(days_ago).alias("days_since_last"),
            *(
                F.sum(when(days_ago < n, seconds)).alias(f"secs_{n}")
                for n in RECENT_WINDOWS
            ),
            *(
                bit_or(
                    when(days_ago.between(offset, offset + 63), bit_mask(days_ago))
                ).alias(name)
                for name, offset in bitmap_offsets.items()
            ),
        )
    )
    # Bit string with one character per day, counting back from the cutoff; 1 marks an active day.
    activity_bits = concat(
        *(reverse(lpad(F.bin(zeroifnull(name)), 64, "0")) for name in bitmap_offsets)
    )
    idle_streaks = transform(
        split(substring("calendar", 1, lookback_days), "1"), length
    )

    def count_active_days(n_days: int) -> Column:
        return length(replace(substring("calendar", 1, n_days), lit("0")))

    return (
        labels.select("msno")
        .distinct()
        .join(usage, "msno", "left")
        .withColumn("calendar", activity_bits)
        .select(
            "msno",
            *(count_active_days(n).alias(f"active_days_{n}") for n in RECENT_WINDOWS),
            *(zeroifnull(f"secs_{n}").alias(f"secs_{n}") for n in RECENT_WINDOWS),
            "days_since_last",
            array_max(idle_streaks).alias(f"longest_idle_{lookback_days}"),
        )
    )
