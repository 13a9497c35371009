"""Training job: tune, evaluate and log a model from the stored feature table."""

from pyspark.sql import DataFrame

from lapsewatch.modeling.grids import Grid
from lapsewatch.modeling.runs import RUN_METRICS_SCHEMA, RunLog
from lapsewatch.modeling.search import PARALLEL_FITS
from lapsewatch.modeling.training import Holdout, train_tuned
from lapsewatch.sources.tables import read_current_table


def run_training_job(
    run_log: RunLog,
    features_path: str,
    experiment: str,
    grid: Grid,
    by_user: bool = False,
    run_id: str | None = None,
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Run a grid search on the feature table at `features_path` and return the run's metrics.

    20% of the rows are held out as the test set. With `by_user`, 20% of the users are held out
    instead, so a user with duplicate rows cannot leak across the train/test split.
    """
    features_df = read_current_table(run_log.spark, features_path)
    holdout = Holdout.by_user(features_df) if by_user else Holdout.by_row(features_df)
    run_id = train_tuned(holdout, run_log, experiment, grid, run_id, parallel_fits)
    return run_log.record_of(run_id).select(
        "run_id", *RUN_METRICS_SCHEMA.names, "auc_on_test_set"
    )
