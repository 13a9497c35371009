"""Import historical runs into a run log using concurrent writers."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from lapsewatch.modeling.grids import HYPERPARAM_COLUMNS, rank_hyperparams
from lapsewatch.modeling.runs import RunLog
from lapsewatch.session import materialize, run_concurrently


def join_best_hyperparams(runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Join each run to the best hyperparameters from its search, or nulls if there are none."""
    best_df = (
        rank_hyperparams(trials)
        .filter("place = 1")
        .select("run_id", *HYPERPARAM_COLUMNS)
    )
    return runs.join(best_df, "run_id", "left")


def log_runs(
    location: str, records: DataFrame, trials: DataFrame, run_ids: Iterable[str]
) -> None:
    """Append each of `run_ids` to the run log at `location`, skipping runs already logged.

    Trials are written before the run record, so a reader that sees a run also sees all its trials.
    """
    run_log = RunLog(records.sparkSession, location)
    logged_ids, ids_with_trials = (
        {row.run_id for row in df.select("run_id").distinct().collect()}
        for df in (run_log.records.read(), trials)
    )
    for run_id in sorted(set(run_ids) - logged_ids):
        if run_id in ids_with_trials:
            run_log.trials.append(trials.filter(col("run_id") == run_id))
        run_log.records.append(records.filter(col("run_id") == run_id))


def import_runs(
    runs: DataFrame, trials: DataFrame, location: str, writers: int = 4
) -> None:
    """Distribute runs round-robin to concurrent writers that share only the log's location."""
    records = materialize(join_best_hyperparams(runs, trials))
    run_ids = [row.run_id for row in records.select("run_id").collect()]
    shards = [run_ids[offset::writers] for offset in range(writers)]
    jobs = [partial(log_runs, location, records, trials, shard) for shard in shards]
    run_concurrently(runs.sparkSession, jobs, writers)


def logged_runs(run_log: RunLog) -> DataFrame:
    """Return every logged run with its hyperparameters and trial count."""
    # Count distinct IDs: a writer interrupted before the run record logs the trials again on retry.
    counts_df = (
        run_log.trials.read()
        .groupBy("run_id")
        .agg(count_distinct("trial_id").alias("n"))
    )
    return (
        run_log.runs()
        .join(counts_df, "run_id", "left")
        .select(
            *(
                "run_id",
                "experiment",
                "run_status",
                "started_at",
                "auc_on_test_set",
                "model_path",
            ),
            *HYPERPARAM_COLUMNS,
            coalesce("n", lit(0)).alias("n_trials"),
        )
    )
