"""Commands for model training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.modeling.grids import PRESET_GRIDS, Setting
from lapsewatch.modeling.model import DEFAULT_HYPERPARAMS
from lapsewatch.modeling.runs import DEFAULT_EXPERIMENT, RunLog
from lapsewatch.modeling.search import PARALLEL_FITS
from lapsewatch.plans import run_import, scoring_jobs
from lapsewatch.plans.promotion import CANDIDATE_HYPERPARAMS, ModelPromoter
from lapsewatch.plans.raw_inputs import load_raw
from lapsewatch.plans.raw_to_scores import ScoringPipeline
from lapsewatch.plans.training_job import run_training_job
from lapsewatch.sources.raw import read_table
from lapsewatch.versioning.store import DatasetStore


def train(
    spark: SparkSession,
    features: str,
    run_log: str,
    experiment: str = DEFAULT_EXPERIMENT,
    grid: str = "local",
    n_estimators: Sequence[int] | None = None,
    max_depth: Sequence[int] | None = None,
    learning_rate: Sequence[float] | None = None,
    subsample: Sequence[float] | None = None,
    folds: int | None = None,
    hold_out: str = "rows",
    parallel_fits: int = PARALLEL_FITS,
    run_id: str | None = None,
) -> DataFrame:
    """Tune, evaluate, save and log a model trained on the feature table.

    Pass the id of an interrupted run to resume it and run only the remaining trials.
    """
    param_grid = PRESET_GRIDS[grid].changed(
        n_estimators=n_estimators,
        max_depth=max_depth,
        learning_rate=learning_rate,
        subsample=subsample,
        n_folds=folds,
    )
    return run_training_job(
        RunLog(spark, run_log),
        features,
        experiment,
        param_grid,
        by_user=hold_out == "users",
        run_id=run_id,
        parallel_fits=parallel_fits,
    )


def score_requests(
    spark: SparkSession,
    source: str,
    run_log: str,
    output: str,
    run_id: str | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Score all requests into OUTPUT/answers using the given run or the experiment's best model."""
    runs = RunLog(spark, run_log)
    requests_df = read_table(spark, source, "score_requests")
    serving_run_id = run_id or ModelPromoter(runs, experiment).run_to_serve()
    responses_df = scoring_jobs.run_request_scoring(
        runs, serving_run_id, requests_df, output
    )
    return responses_df.groupBy("run_id", "status").count()


def score_members(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "parquet",
    setting: Setting = DEFAULT_HYPERPARAMS,
) -> None:
    """Train a model with missing-value imputation and score all members into OUTPUT/member_scores."""
    scoring_jobs.run_member_scoring(
        load_raw(spark, source, input_format, output), output, setting
    )


def raw_to_scores(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "parquet",
    experiment: str = DEFAULT_EXPERIMENT,
    setting: Setting = DEFAULT_HYPERPARAMS,
    stage: str | None = None,
) -> None:
    """Build features, train and score in a single resumable pipeline."""
    pipeline = ScoringPipeline(spark, source, output, input_format, experiment, setting)
    if stage:
        pipeline.run_stage(stage)
    else:
        pipeline.run()


def retrain(
    spark: SparkSession,
    store: str,
    run_log: str,
    experiment: str = DEFAULT_EXPERIMENT,
    setting: Setting = CANDIDATE_HYPERPARAMS,
) -> DataFrame:
    """Train a candidate on each new dataset version and promote it if it beats the serving model."""
    promoter = ModelPromoter(RunLog(spark, run_log), experiment)
    return promoter.catch_up(DatasetStore(spark, store), setting).orderBy("version_no")


def import_runs(spark: SparkSession, source: str, run_log: str) -> DataFrame:
    """Import historical runs and trials into a run log, then show all logged runs."""
    runs_df, trials_df = (
        read_table(spark, source, name) for name in ("model_runs", "cv_trials")
    )
    run_import.import_runs(runs_df, trials_df, run_log)
    return run_import.logged_runs(RunLog(spark, run_log))


COMMANDS = (train, retrain, import_runs, score_requests, score_members, raw_to_scores)
