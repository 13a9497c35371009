"""A restartable pipeline that builds features from raw tables, trains a model and scores them."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from lapsewatch.modeling.grids import Setting
from lapsewatch.modeling.model import DEFAULT_HYPERPARAMS
from lapsewatch.modeling.requests import score_status
from lapsewatch.modeling.runs import DEFAULT_EXPERIMENT, RunLog
from lapsewatch.modeling.splits import split_by_key
from lapsewatch.modeling.training import Holdout, train_fixed
from lapsewatch.plans.feature_jobs import run_feature_job
from lapsewatch.plans.outputs import read_write_marker, store
from lapsewatch.plans.raw_inputs import load_raw

log = logging.getLogger(__name__)

STAGES = ("features", "train", "score")


class ScoringPipeline:
    """Run the feature, training and scoring stages in a single working directory.

    Completion is determined from each stage's output, so there is no separate checkpoint that
    could get out of sync with the tables. Outputs record the write ID of the feature table they
    were built from, so rebuilding the features invalidates the downstream stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        work_dir: str,
        input_format: str = "parquet",
        experiment: str = DEFAULT_EXPERIMENT,
        setting: Setting = DEFAULT_HYPERPARAMS,
    ):
        self._spark = spark
        self._source = source
        self._input_format = input_format
        self._work = work_dir
        self._experiment = experiment
        self._setting = setting
        self.features = f"{work_dir}/features"
        self.scores = f"{work_dir}/scores"
        self.run_log = RunLog(spark, f"{work_dir}/run_log")

    def run(self) -> list[str]:
        """Run all pending stages and return their names."""
        executed_stages = []
        for stage in STAGES:
            if self._is_done(stage):
                log.info("stage %s is already done", stage)
            else:
                self.run_stage(stage)
                executed_stages.append(stage)
        return executed_stages

    def run_stage(self, stage: str) -> None:
        """Run a single stage using the outputs of its upstream stages."""
        {"features": self._build, "train": self._train, "score": self._score}[stage]()

    def _is_done(self, stage: str) -> bool:
        if stage == "features":
            return read_write_marker(self._spark, self.features) is not None
        if stage == "train":
            return self.run_log.is_finished(self._run_id())
        scores_marker = read_write_marker(self._spark, self.scores)
        return (
            scores_marker is not None
            and scores_marker.made_from == self._scoring_inputs()
        )

    def _run_id(self) -> str:
        features_marker = read_write_marker(self._spark, self.features)
        if features_marker is None:
            raise FileNotFoundError(
                f"no feature table has been written to {self.features}"
            )
        return f"{self._experiment}-features-{features_marker.write_id}"

    def _scoring_inputs(self) -> str:
        return (
            f"{self._run_id()} scored by {self.run_log.run_to_serve(self._experiment)}"
        )

    def _build(self) -> None:
        raw = load_raw(self._spark, self._source, self._input_format, self._work)
        run_feature_job(raw, self._work)

    def _train(self) -> None:
        if not self._is_done("train"):
            holdout = Holdout.by_user(self._spark.read.parquet(self.features))
            train_fixed(
                holdout, self.run_log, self._experiment, self._setting, self._run_id()
            )

    def _score(self) -> None:
        run_id = self.run_log.run_to_serve(self._experiment)
        scored_df = self.run_log.load_model(run_id).score(
            self._spark.read.parquet(self.features)
        )
        output_df = scored_df.select(
            "msno",
            "is_churn",
            split_by_key().alias("side"),
            score_status().alias("status"),
            "probability",
            "prediction",
            lit(run_id).alias("run_id"),
        )
        store(output_df, self.scores, self._scoring_inputs())
