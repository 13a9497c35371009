"""Input table schemas and model feature names."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INSTANT = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# `msno` is the opaque user key, dates are yyyyMMdd integers and timestamps are in UTC.
TABLES = {
    "train_labels": schema_of(msno=TEXT, is_churn=INT),
    "members": schema_of(msno=TEXT, city=INT, bd=INT, gender=TEXT),
    "user_transactions": schema_of(
        msno=TEXT,
        payment_plan_days=INT,
        plan_list_price=DOUBLE,
        actual_amount_paid=DOUBLE,
        is_auto_renew=INT,
        transaction_date=INT,
        membership_expire_date=INT,
        is_cancel=INT,
    ),
    "user_logs": schema_of(
        msno=TEXT,
        log_date=INT,
        num_25=INT,
        num_50=INT,
        num_75=INT,
        num_985=INT,
        num_100=INT,
        num_unq=INT,
        total_secs=DOUBLE,
    ),
    "play_events": schema_of(
        play_id=LONG,
        msno=TEXT,
        song_id=LONG,
        played_at=INSTANT,
        received_at=INSTANT,
        played_ms=INT,
        song_ms=INT,
    ),
    "score_requests": schema_of(request_id=LONG, received_at=INSTANT, body=TEXT),
    "score_log": schema_of(
        score_id=LONG, run_id=TEXT, msno=TEXT, scored_at=INSTANT, score=DOUBLE
    ),
    "dataset_files": schema_of(
        file_id=LONG, version_no=INT, source_table=TEXT, file_path=TEXT, csv_text=TEXT
    ),
    "raw_csv_blocks": schema_of(
        block_id=LONG, file_path=TEXT, block_no=LONG, block_text=TEXT
    ),
    "model_runs": schema_of(
        run_id=TEXT,
        experiment=TEXT,
        grid_name=TEXT,
        run_status=TEXT,
        started_at=INSTANT,
        auc_on_test_set=DOUBLE,
        model_path=TEXT,
    ),
    "cv_trials": schema_of(
        trial_id=LONG,
        run_id=TEXT,
        n_estimators=INT,
        max_depth=INT,
        learning_rate=DOUBLE,
        subsample=DOUBLE,
        fold=INT,
        auc=DOUBLE,
        finished_at=INSTANT,
    ),
}

# Maps each CSV source name to its raw table name.
SOURCE_TABLES = {
    "train": "train_labels",
    "members": "members",
    "transactions": "user_transactions",
    "user_logs": "user_logs",
}

PAYMENT_TOTALS = ("transaction_count", "total_plan_days", "total_amount_paid")
LISTENING_TOTALS = (
    "total_songs_completed",
    "total_songs_985_completed",
    "total_secs_played",
    "total_unique_songs",
    "listening_day_count",
)
TOTALS = PAYMENT_TOTALS + LISTENING_TOTALS
MEMBER_FEATURES = ("age_cleaned", "is_male", "is_female")
FEATURE_TABLE_COLUMNS = ("msno", "is_churn", *TOTALS, *MEMBER_FEATURES)

# Model inputs in feature vector order. Unlike in the feature table, `total_unique_songs` comes
# before `total_secs_played`.
FEATURES = (
    "transaction_count",
    "total_plan_days",
    "total_amount_paid",
    "total_songs_completed",
    "total_songs_985_completed",
    "total_unique_songs",
    "total_secs_played",
    "listening_day_count",
    "age_cleaned",
    "is_male",
    "is_female",
)
FLOAT_FEATURES = ("total_amount_paid", "total_secs_played")
REQUIRED_FEATURES = ("is_male", "is_female")

LOG_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")
LOG_MEASURES = (*LOG_COUNTS, "total_secs")
