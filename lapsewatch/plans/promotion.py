"""Retrain on each new dataset version and promote the model only if it beats the incumbent."""

from functools import partial

from pyspark.sql import DataFrame, Row

from lapsewatch.features.table import build_features
from lapsewatch.modeling.grids import Setting
from lapsewatch.modeling.model import tasks_per_fit
from lapsewatch.modeling.runs import DEFAULT_EXPERIMENT, RunLog
from lapsewatch.modeling.search import PARALLEL_FITS
from lapsewatch.modeling.splits import TEST
from lapsewatch.modeling.training import Holdout, fit_and_evaluate
from lapsewatch.operators.roc import overall_auc
from lapsewatch.plans.raw_inputs import write_load_reports
from lapsewatch.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, schema_of
from lapsewatch.session import run_concurrently, create_small_df
from lapsewatch.sources.csv_files import CsvLoad
from lapsewatch.sources.journal import Journal
from lapsewatch.versioning.digests import summarize_versions
from lapsewatch.versioning.store import DatasetStore

CANDIDATE_HYPERPARAMS = Setting(
    n_estimators=100, max_depth=5, learning_rate=0.1, subsample=0.8
)
DECISION_SCHEMA = schema_of(
    version_no=INT,
    train_rows=LONG,
    test_rows=LONG,
    candidate_auc=DOUBLE,
    incumbent_auc=DOUBLE,
    promoted=BOOLEAN,
    served_version=INT,
    served_run=TEXT,
)


class ModelPromoter:
    """Make promotion decisions for one experiment and record them in its run log.

    The latest decision identifies the served run. Each decision is a single atomic append, so an
    interruption leaves either the previous or the new decision in effect.
    """

    def __init__(self, run_log: RunLog, experiment: str = DEFAULT_EXPERIMENT):
        self._spark = run_log.spark
        self._run_log = run_log
        self._experiment = experiment
        self._location = f"{run_log.location}/promotions/{experiment}"
        self.decisions = Journal(
            self._spark, f"{self._location}/decisions", DECISION_SCHEMA
        )

    def latest_decision(self) -> Row | None:
        """Return the decision for the highest evaluated version, or None if there is none."""
        return self.decisions.read().orderBy("version_no", ascending=False).first()

    def run_to_serve(self) -> str:
        """Return the promoted run's ID, falling back to the experiment's best run."""
        latest = self.latest_decision()
        return (latest and latest.served_run) or self._run_log.run_to_serve(
            self._experiment
        )

    def catch_up(
        self, dataset_store: DatasetStore, hyperparams: Setting = CANDIDATE_HYPERPARAMS
    ) -> DataFrame:
        """Evaluate every version newer than the latest decision and return all decisions.

        Candidates are independent and train concurrently. Decisions are made in version order.
        """
        latest = self.latest_decision()
        manifest_df = dataset_store.manifest.read()
        pending_df = (
            manifest_df
            if latest is None
            else manifest_df.filter(manifest_df.version_no > latest.version_no)
        )
        versions = sorted(
            summarize_versions(pending_df).select("version_no", "version_md5").collect()
        )
        n_tasks = tasks_per_fit(self._spark, min(len(versions), PARALLEL_FITS) or 1)
        fits = [
            partial(self._train, dataset_store, version, hyperparams, n_tasks)
            for version in versions
        ]
        for version, holdout in zip(
            versions, run_concurrently(self._spark, fits, PARALLEL_FITS)
        ):
            self._decide(version.version_no, holdout)
        return self.decisions.read()

    def _run_id(self, version_no: int) -> str:
        return f"{self._experiment}-version-{version_no}"

    def _train(
        self,
        dataset_store: DatasetStore,
        version: Row,
        hyperparams: Setting,
        n_tasks: int,
    ) -> Holdout:
        csv_load = CsvLoad.by_position(dataset_store.files_of(version.version_no))
        raw = write_load_reports(
            csv_load, f"{self._location}/loads/{version.version_no}"
        )
        holdout = Holdout.by_user(build_features(raw))
        run_id = self._run_id(version.version_no)
        if holdout.train.has_both and not self._run_log.is_finished(run_id):
            with self._run_log.recording(self._experiment, run_id=run_id) as run:
                run.figures.update(version.asDict())
                fit_and_evaluate(run, holdout, hyperparams, n_tasks)
        return holdout

    def _test_auc(self, run_id: str, holdout: Holdout) -> float | None:
        return overall_auc(
            self._run_log.load_model(run_id).score(holdout.examples(TEST))
        )

    def _decide(self, version_no: int, holdout: Holdout) -> None:
        latest = self.latest_decision()
        candidate_run = self._run_id(version_no)
        served_version = latest and latest.served_version
        served_run = latest and latest.served_run
        record = self._run_log.record_of(candidate_run).first()
        candidate_auc = record.auc_on_test_set if record else None
        incumbent_auc = self._test_auc(served_run, holdout) if served_run else None
        beats_incumbent = (
            None not in (candidate_auc, incumbent_auc) and candidate_auc > incumbent_auc
        )
        promoted = record is not None and (served_run is None or beats_incumbent)
        if promoted:
            served_version = version_no
            served_run = candidate_run
        row_counts = (holdout.train.n_rows, holdout.test.n_rows)
        values = (
            version_no,
            *row_counts,
            candidate_auc,
            incumbent_auc,
            promoted,
            served_version,
            served_run,
        )
        decision = dict(zip(DECISION_SCHEMA.names, values))
        self.decisions.append(create_small_df(self._spark, [decision], DECISION_SCHEMA))
