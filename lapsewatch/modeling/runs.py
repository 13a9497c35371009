"""Training run tracking, model persistence and model selection for serving."""

import datetime
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, row_number
from pyspark.sql.types import MapType, StructType

from lapsewatch.functions.numbers import is_probability
from lapsewatch.modeling.model import ChurnModel
from lapsewatch.schemas import DOUBLE, INT, LONG, TABLES, TEXT, schema_of
from lapsewatch.session import create_small_df
from lapsewatch.sources import files
from lapsewatch.sources.journal import Journal

log = logging.getLogger(__name__)

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
DEFAULT_EXPERIMENT = "churn"

RUN_METRICS_SCHEMA = schema_of(
    input_rows=LONG,
    example_rows=LONG,
    train_rows=LONG,
    test_rows=LONG,
    pos_weight=DOUBLE,
    n_estimators=INT,
    max_depth=INT,
    learning_rate=DOUBLE,
    subsample=DOUBLE,
)
RUN_SCHEMA = StructType(
    [
        *TABLES["model_runs"],
        *RUN_METRICS_SCHEMA,
        *schema_of(parameters=MapType(TEXT, TEXT), version_no=INT, version_md5=TEXT),
    ]
)
TRIAL_SCHEMA = StructType(
    [*TABLES["cv_trials"], *schema_of(fit_rows=LONG, held_rows=LONG, fingerprint=TEXT)]
)


def utc_now() -> datetime.datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def _filter_runs_with_models(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(
        (col("run_status") == FINISHED) & col("model_path").isNotNull()
    )


def get_best_runs(runs_df: DataFrame) -> DataFrame:
    """Return the finished run with the highest test AUC per experiment; ties go to the latest."""
    candidates_df = _filter_runs_with_models(runs_df).filter(
        is_probability("auc_on_test_set")
    )
    experiment_window = Window.partitionBy("experiment")
    rank_window = experiment_window.orderBy(
        desc("auc_on_test_set"), desc("started_at"), "run_id"
    )
    return (
        candidates_df.withColumn("place", row_number().over(rank_window))
        .withColumn("n_candidates", count("*").over(experiment_window))
        .filter("place = 1")
        .select("experiment", "run_id", "auc_on_test_set", "model_path", "n_candidates")
    )


@dataclass
class Run:
    """An active run. The training code sets `model` and adds metrics to `figures`."""

    run_id: str
    model: ChurnModel | None = None
    figures: dict[str, object] = field(default_factory=dict)


class RunLog:
    """A directory of run records, trials and saved models that multiple jobs can share."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.records = Journal(spark, f"{location}/runs", RUN_SCHEMA)
        self.trials = Journal(spark, f"{location}/trials", TRIAL_SCHEMA)

    def runs(self) -> DataFrame:
        """Return each run's finished record, or else the last record of its latest attempt."""
        status = col("run_status")
        sort_keys = (status == FINISHED, col("started_at"), status != RUNNING)
        dedup_window = Window.partitionBy("run_id").orderBy(*map(desc, sort_keys))
        ranked_df = self.records.read().withColumn(
            "age", row_number().over(dedup_window)
        )
        return ranked_df.filter("age = 1").drop("age")

    @contextmanager
    def recording(
        self, experiment: str, grid_name: str | None = None, run_id: str | None = None
    ) -> Iterator[Run]:
        """Track a run, marking it `FINISHED` only after the block exits and the model is saved.

        An exception marks it `FAILED`, and a killed process leaves it `RUNNING`. Pass the ID of
        such a run to resume it.
        """
        run = Run(run_id or uuid.uuid4().hex)
        metadata = {
            "experiment": experiment,
            "grid_name": grid_name,
            "started_at": utc_now(),
        }

        def log_status(status: str, **details: object) -> None:
            row = {"run_id": run.run_id, "run_status": status, **metadata, **details}
            self.records.append(create_small_df(self.spark, [row], RUN_SCHEMA))

        if run_id and self.is_finished(run_id):
            raise ValueError(f"run {run_id} has already finished")
        log_status(RUNNING)
        log.info("run %s of experiment %s has started", run.run_id, experiment)
        model_path = f"{self.location}/models/{uuid.uuid4().hex}"
        try:
            yield run
            run.model.save(model_path)
        except Exception:
            log_status(FAILED)
            raise
        log_status(
            FINISHED,
            model_path=model_path,
            parameters=run.model.parameters(),
            **run.figures,
        )

    def record_of(self, run_id: str) -> DataFrame:
        """Return the current record for a run."""
        return self.runs().filter(col("run_id") == run_id)

    def is_finished(self, run_id: str) -> bool:
        """Return whether the run has finished with a saved model."""
        return self._model_path(run_id) is not None

    def load_model(self, run_id: str) -> ChurnModel:
        """Load the model saved by a finished run."""
        model_path = self._model_path(run_id)
        if model_path is None:
            raise LookupError(f"{self.location} has no finished run {run_id}")
        return ChurnModel.load(model_path)

    def run_to_serve(self, experiment: str) -> str:
        """Return the ID of the experiment's best run, or its latest if none has a test AUC."""
        runs_df = self.runs().filter(col("experiment") == experiment)
        selected_run = (
            get_best_runs(runs_df).first()
            or _filter_runs_with_models(runs_df).orderBy(desc("started_at")).first()
        )
        if selected_run is None:
            raise LookupError(
                f"{self.location} has no finished run of experiment {experiment!r}"
            )
        return selected_run.run_id

    def _model_path(self, run_id: str) -> str | None:
        records = _filter_runs_with_models(self.record_of(run_id)).collect()
        return records[0].model_path if records else None
