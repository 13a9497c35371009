"""Queries for training inputs, grid search reports and model analysis over an input directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features.queries import feature_table, point_in_time_training_set
from lapsewatch.features.table import (
    build_numbered_features,
    build_materialized_features,
)
from lapsewatch.functions.cleaning import is_complete
from lapsewatch.modeling.examples import (
    build_class_balance_report,
    count_classes,
    summarize_missing_patterns,
    build_weighted_vectors,
)
from lapsewatch.modeling.explain import permutation_importance, get_top_reason_codes
from lapsewatch.modeling.grids import (
    Setting,
    find_missing_trials,
    rank_hyperparams,
    select_best_hyperparams,
)
from lapsewatch.modeling.linear import logistic_coefficients
from lapsewatch.modeling.runs import get_best_runs
from lapsewatch.modeling.splits import (
    TEST,
    TRAIN,
    assign_splits_by_key,
    assign_stratified_folds,
    split_by_key,
    split_numbered_rows,
)
from lapsewatch.modeling.training import Holdout
from lapsewatch.modeling.validation import (
    backtest,
    compute_out_of_fold_scores,
    compute_learning_curve,
)
from lapsewatch.sources.raw import read_raw, read_table

log = logging.getLogger(__name__)

LEARNING_CURVE_HYPERPARAMS = Setting(
    n_estimators=100, max_depth=5, learning_rate=0.1, subsample=0.8
)
BACKTEST_MONTHS = (201612, 201701, 201702)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance before and after dropping incomplete rows."""
    return build_class_balance_report(feature_table(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for each complete feature row and log how many rows are dropped."""
    features = build_materialized_features(read_raw(spark, data_dir))
    total_counts, dropped_counts = count_classes(features, True, ~is_complete())
    log.info(
        "dropped %d of %d feature rows for gaps",
        dropped_counts.n_rows,
        total_counts.n_rows,
    )
    return build_weighted_vectors(features, total_counts.pos_weight)


def skipped_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the users excluded from the model for missing features, and their churn rates."""
    return summarize_missing_patterns(feature_table(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with a reproducible random 80/20 train/test split."""
    return split_numbered_rows(build_numbered_features(read_raw(spark, data_dir)))


def key_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a train/test split and folds based only on the user key."""
    return assign_splits_by_key(read_table(spark, data_dir, "train_labels"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to four folds, stratified by churn label."""
    return assign_stratified_folds(read_table(spark, data_dir, "train_labels"))


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hyperparameter combinations of each logged grid search by mean AUC."""
    return rank_hyperparams(read_table(spark, data_dir, "cv_trials"))


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters of each logged grid search with the run's test AUC."""
    runs = read_table(spark, data_dir, "model_runs")
    return select_best_hyperparams(runs, read_table(spark, data_dir, "cv_trials"))


def pending_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining trials of each unfinished grid search."""
    runs = read_table(spark, data_dir, "model_runs")
    return find_missing_trials(runs, read_table(spark, data_dir, "cv_trials"))


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run whose model should be served for each experiment."""
    return get_best_runs(read_table(spark, data_dir, "model_runs"))


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each example with a model that was not trained on that user."""
    return compute_out_of_fold_scores(feature_table(spark, data_dir))


def boosting_rounds_curve(
    spark: SparkSession, data_dir: str, setting: Setting = LEARNING_CURVE_HYPERPARAMS
) -> DataFrame:
    """Compute training and validation metrics per boosting round, to tune the number of trees."""
    return compute_learning_curve(
        Holdout.by_user(feature_table(spark, data_dir)), setting
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression fitted on the training split."""
    return logistic_coefficients(
        feature_table(spark, data_dir).filter(split_by_key() == TRAIN)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance as the drop in test AUC."""
    holdout = Holdout.by_user(feature_table(spark, data_dir))
    return permutation_importance(holdout.fit(), holdout.examples(TEST))


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored user with the three features that increase their churn score the most."""
    holdout = Holdout.by_user(feature_table(spark, data_dir))
    return get_top_reason_codes(holdout.fit(), holdout.rows)


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well a model trained on earlier data ranks each backtest month's expiries."""
    return backtest(point_in_time_training_set(spark, data_dir), BACKTEST_MONTHS)
