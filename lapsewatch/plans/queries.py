"""Entry points that run each batch job on `data_dir` and write to a new shared scratch path."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from lapsewatch.features.queries import feature_table
from lapsewatch.features.table import filter_history_between
from lapsewatch.modeling.grids import Grid, Setting
from lapsewatch.modeling.runs import DEFAULT_EXPERIMENT, RunLog
from lapsewatch.modeling.search import GridSearch
from lapsewatch.modeling.splits import TEST, TRAIN
from lapsewatch.modeling.training import Holdout, train_fixed
from lapsewatch.operators.reshape import union_all
from lapsewatch.plans import feature_jobs, ingest_jobs, scoring_jobs
from lapsewatch.plans.merge_jobs import FeatureStore, ListeningLog, MemberTable
from lapsewatch.plans.promotion import CANDIDATE_HYPERPARAMS, ModelPromoter
from lapsewatch.plans.raw_inputs import load_raw
from lapsewatch.plans.raw_to_scores import ScoringPipeline
from lapsewatch.plans.run_import import import_runs, logged_runs
from lapsewatch.plans.training_job import run_training_job
from lapsewatch.session import new_scratch_dir
from lapsewatch.sources.folders import Folder
from lapsewatch.sources.raw import read_raw, read_table
from lapsewatch.versioning.digests import summarize_versions
from lapsewatch.versioning.store import (
    DatasetStore,
    hash_files,
    get_latest_version,
    object_path,
)

SNAPSHOT_MONTHS = (201610, 201611, 201612, 201701, 201702, 201703)
# Inclusive end date of each history batch except the last, which is open-ended.
DELIVERY_END_DATES = (20170131, 20170228)
TRAINING_GRID = Grid((100,), (5,), (0.1, 0.05), (0.8,), n_folds=3)
SEARCH_GRID = Grid((100,), (5,), (0.1, 0.01), (1.0,), n_folds=4)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, audit and write the feature table, and return the written data."""
    output_dir = new_scratch_dir(spark, "features")
    feature_jobs.run_feature_job(read_raw(spark, data_dir), output_dir)
    return spark.read.parquet(f"{output_dir}/features")


def versioned_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest dataset version to a content-addressed store and build features from it."""
    files_df = read_table(spark, data_dir, "dataset_files")
    output_dir = new_scratch_dir(spark, "features")
    version = get_latest_version(files_df)
    dataset_store = DatasetStore(spark, f"{output_dir}/store")
    dataset_store.add_texts(files_df.filter(col("version_no") == version))
    feature_jobs.run_versioned_feature_job(dataset_store, version, output_dir)
    return spark.read.parquet(f"{output_dir}/features")


def dataset_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all dataset versions to a store and return each version's size and digest."""
    dataset_store = DatasetStore(spark, new_scratch_dir(spark, "store"))
    dataset_store.add_texts(read_table(spark, data_dir, "dataset_files"))
    return summarize_versions(dataset_store.manifest.read())


def dataset_retirement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire all but the two latest dataset versions and report which objects are still in use."""
    dataset_store = DatasetStore(spark, new_scratch_dir(spark, "store"))
    dataset_store.add_texts(read_table(spark, data_dir, "dataset_files"))
    dataset_store.retire_all_but(2)
    return dataset_store.object_use().drop("location")


def _reassemble_csv_files(spark: SparkSession, data_dir: str) -> Folder:
    """Reassemble the blocks in `raw_csv_blocks` into complete CSV files in a new directory."""
    folder = Folder(spark, new_scratch_dir(spark, "delivery"))
    text = concat("block_text", lit("\n"))
    folder.write(
        read_table(spark, data_dir, "raw_csv_blocks"), text, ["block_no", "block_id"]
    )
    return folder


def csv_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on a directory of large CSV files, resolving columns by header name."""
    csv_folder = _reassemble_csv_files(spark, data_dir)
    output_dir = new_scratch_dir(spark, "features")
    feature_jobs.run_feature_job(
        load_raw(spark, csv_folder.location, "csv", output_dir), output_dir
    )
    return spark.read.parquet(f"{output_dir}/features")


def large_file_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version a directory of large files, check it out and return the copied files' metadata."""
    dataset_store = DatasetStore(spark, new_scratch_dir(spark, "store"))
    dataset_store.add_folder(_reassemble_csv_files(spark, data_dir), version=1)
    checkout = Folder(spark, new_scratch_dir(spark, "checkout")).create()
    dataset_store.check_out(1, checkout)
    return (
        hash_files(checkout.listing())
        .drop("location")
        .withColumn("object_path", object_path())
    )


def shared_run_log_job(
    spark: SparkSession, data_dir: str, writers: int = 4
) -> DataFrame:
    """Import historical runs with concurrent writers, replay the import and summarize the log."""
    runs_df, trials_df = (
        read_table(spark, data_dir, name) for name in ("model_runs", "cv_trials")
    )
    location = new_scratch_dir(spark, "run-log")
    import_runs(runs_df, trials_df, location, writers)
    import_runs(runs_df, trials_df, location, writers=1)
    return logged_runs(RunLog(spark, location))


def retrain_and_promote_job(
    spark: SparkSession, data_dir: str, setting: Setting = CANDIDATE_HYPERPARAMS
) -> DataFrame:
    """Retrain on each dataset version and return the AUC comparisons and promotion decisions."""
    output_dir = new_scratch_dir(spark, "promotion")
    dataset_store = DatasetStore(spark, f"{output_dir}/store")
    dataset_store.add_texts(read_table(spark, data_dir, "dataset_files"))
    promoter = ModelPromoter(RunLog(spark, f"{output_dir}/run_log"))
    return promoter.catch_up(dataset_store, setting).drop("served_run")


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the row and user counts at each stage of the feature job."""
    return feature_jobs.run_audit_job(
        read_raw(spark, data_dir), new_scratch_dir(spark, "audit")
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the churn labels derived from transactions."""
    transactions_df = read_table(spark, data_dir, "user_transactions")
    return feature_jobs.run_label_job(transactions_df, new_scratch_dir(spark, "labels"))


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-user month-end totals for each of `SNAPSHOT_MONTHS`."""
    history_dfs = [
        read_table(spark, data_dir, name) for name in ("user_transactions", "user_logs")
    ]
    return feature_jobs.run_snapshot_job(
        *history_dfs, SNAPSHOT_MONTHS, new_scratch_dir(spark, "months")
    )


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with missing values imputed, and save the fill values."""
    features_df = feature_table(spark, data_dir)
    return feature_jobs.run_imputation_job(features_df, new_scratch_dir(spark, "fills"))


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listening log CSV files and return every data line with its status."""
    files_df = read_table(spark, data_dir, "dataset_files")
    return ingest_jobs.run_csv_load(
        files_df, "user_logs", new_scratch_dir(spark, "csv-load")
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scoring requests, quarantine invalid ones and return each request's status."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return ingest_jobs.run_request_validation(
        requests_df, new_scratch_dir(spark, "requests")
    )


def daily_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily listening log aggregated from play events."""
    plays_df = read_table(spark, data_dir, "play_events")
    return ingest_jobs.run_play_rollup(plays_df, new_scratch_dir(spark, "rollup"))


def user_day_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the listening log compacted to one row per user and day."""
    logs_df = read_table(spark, data_dir, "user_logs")
    return ingest_jobs.run_log_compaction(logs_df, new_scratch_dir(spark, "compaction"))


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature store in batches and return a snapshot after each batch."""
    raw = read_raw(spark, data_dir)
    feature_store = FeatureStore(spark, new_scratch_dir(spark, "refresh"))
    snapshots = []
    for batch_no, (after, until) in enumerate(
        pairwise([None, *DELIVERY_END_DATES, None]), start=1
    ):
        feature_store.apply(
            f"delivery-{batch_no}", filter_history_between(raw, after, until)
        )
        snapshots.append(
            feature_store.features.read().select(
                lit(batch_no).alias("delivery_no"), "*"
            )
        )
    return union_all(snapshots)


def user_logs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new play events into the listening log and return the updated table."""
    listening_log = ListeningLog(spark, new_scratch_dir(spark, "listening-log"))
    listening_log.load(read_table(spark, data_dir, "user_logs"))
    listening_log.merge_plays("play_events", read_table(spark, data_dir, "play_events"))
    return listening_log.table.read()


def members_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest member files into the member table and return the updated table."""
    member_table = MemberTable(spark, new_scratch_dir(spark, "members"))
    member_table.load(read_table(spark, data_dir, "members"))
    member_table.upsert_version(read_table(spark, data_dir, "dataset_files"))
    return member_table.table.read()


def model_training_job(
    spark: SparkSession, data_dir: str, grid: Grid = TRAINING_GRID
) -> DataFrame:
    """Write the features, then tune, evaluate, save and log a model. Return the run record."""
    output_dir = new_scratch_dir(spark, "training")
    feature_jobs.run_feature_job(read_raw(spark, data_dir), output_dir)
    run_log = RunLog(spark, f"{output_dir}/run_log")
    return run_training_job(run_log, f"{output_dir}/features", DEFAULT_EXPERIMENT, grid)


def resumable_grid_search(
    spark: SparkSession, data_dir: str, grid: Grid = SEARCH_GRID
) -> DataFrame:
    """Run and log a cross-validated grid search on the training set, and return all trials."""
    holdout = Holdout.by_user(feature_table(spark, data_dir))
    trial_log = RunLog(spark, new_scratch_dir(spark, "run-log")).trials
    search = GridSearch(
        holdout.examples(TRAIN), holdout.pos_weight, grid, trial_log, "search"
    )
    return search.run().to_frame(spark)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training set and return predictions for the held-out test users."""
    holdout = Holdout.by_user(feature_table(spark, data_dir))
    scored_df = (
        holdout.fit()
        .publish(new_scratch_dir(spark, "model"))
        .score(holdout.examples(TEST))
    )
    return scored_df.select("msno", "is_churn", "probability", "prediction")


def request_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and log the default model, then return a response for every scoring request."""
    output_dir = new_scratch_dir(spark, "scoring")
    run_log = RunLog(spark, f"{output_dir}/run_log")
    holdout = Holdout.by_user(feature_table(spark, data_dir))
    run_id = train_fixed(holdout, run_log, DEFAULT_EXPERIMENT)
    requests_df = read_table(spark, data_dir, "score_requests")
    responses_df = scoring_jobs.run_request_scoring(
        run_log, run_id, requests_df, output_dir
    )
    return responses_df.drop("received_at", "run_id")


def score_all_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return scores for all members, including those missing labels or features."""
    raw = read_raw(spark, data_dir)
    output_dir = new_scratch_dir(spark, "member-scores")
    return scoring_jobs.run_member_scoring(raw, output_dir).drop("run_id")


def raw_to_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature, training and scoring stages from scratch and return the scores."""
    pipeline = ScoringPipeline(spark, data_dir, new_scratch_dir(spark, "work"))
    pipeline.run()
    return spark.read.parquet(pipeline.scores).drop("run_id")
