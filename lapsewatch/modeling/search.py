"""Resumable, cross-validated grid search that logs every trial."""

import logging
import secrets
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StructType

from lapsewatch.modeling.examples import ClassCounts, count_classes
from lapsewatch.modeling.grids import HYPERPARAM_COLUMNS, Grid, Setting
from lapsewatch.modeling.model import TrainingSet, tasks_per_fit
from lapsewatch.modeling.runs import TRIAL_SCHEMA, utc_now
from lapsewatch.modeling.splits import fold_by_key
from lapsewatch.modeling.trees import staged_log_odds
from lapsewatch.operators.roc import exact_auc, outcome_columns, overall_auc
from lapsewatch.schemas import BOOLEAN, DOUBLE, FEATURES, schema_of
from lapsewatch.session import run_concurrently, create_small_df
from lapsewatch.sources.journal import Journal

log = logging.getLogger(__name__)

PARALLEL_FITS = 8
REPORT_SCHEMA = StructType(
    [
        TRIAL_SCHEMA[name]
        for name in (*HYPERPARAM_COLUMNS, "fold", "fit_rows", "held_rows", "auc")
    ]
    + schema_of(mean_auc=DOUBLE, is_best=BOOLEAN).fields
)


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold with the class counts of its training and validation sets."""

    number: int
    fitted: ClassCounts
    held: ClassCounts

    def trial(self, params: Setting, auc: float | None) -> dict[str, object]:
        """Build the trial record for one hyperparameter combination on this fold."""
        row_counts = {"fit_rows": self.fitted.n_rows, "held_rows": self.held.n_rows}
        return {**asdict(params), "fold": self.number, **row_counts, "auc": auc}


@dataclass(frozen=True)
class SearchResult:
    """Per-fold AUCs for each hyperparameter combination; None where a fold is missing a class."""

    folds: list[Fold]
    aucs: dict[Setting, list[float | None]]

    def mean_auc(self, params: Setting) -> float | None:
        """Return the mean AUC over the folds where it is defined."""
        valid_aucs = [auc for auc in self.aucs[params] if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None

    @property
    def best(self) -> Setting:
        """The hyperparameters with the highest mean AUC; ties go to the first in sort order."""
        mean_aucs = {params: self.mean_auc(params) for params in sorted(self.aucs)}
        return max(
            mean_aucs,
            key=lambda params: -1.0 if mean_aucs[params] is None else mean_aucs[params],
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial, with `mean_auc` and `is_best` for its hyperparameters."""
        best_params = self.best
        summaries = {
            p: {"mean_auc": self.mean_auc(p), "is_best": p == best_params}
            for p in self.aucs
        }
        records = [
            fold.trial(params, auc) | summaries[params]
            for params, aucs in self.aucs.items()
            for fold, auc in zip(self.folds, aucs)
        ]
        return create_small_df(spark, records, REPORT_SCHEMA)


class GridSearch:
    """Search `grid` on a materialized `examples_df`, logging to `trial_log` under `run_id`.

    Folds are grouped by user. Combinations that differ only in tree count share one fit, and the
    smaller ones are evaluated on its first trees, which saves about half the trees of a preset
    grid. A logged trial is reused only if its examples, folds and class weight are unchanged.
    """

    def __init__(
        self,
        examples_df: DataFrame,
        pos_weight: float | None,
        grid: Grid,
        trial_log: Journal,
        run_id: str,
    ):
        self._examples = examples_df
        self._pos_weight = pos_weight
        self._grid = grid
        self._trials, self._run_id = trial_log, run_id
        self._fold = fold_by_key(grid.n_folds)

    def run(self, parallel_fits: int = PARALLEL_FITS) -> SearchResult:
        """Run the trials that are not yet logged, up to `parallel_fits` fits at a time."""
        spark = self._examples.sparkSession
        folds = self._folds()
        param_grid = self._grid.settings()
        aucs = self._logged_aucs(folds)
        pending_fits = defaultdict(list)
        for params in param_grid:
            for fold in folds:
                if (params, fold) not in aucs:
                    pending_fits[fold, replace(params, n_estimators=0)].append(params)
        log.info(
            "run %s: %d trials logged, %d fits to go",
            self._run_id,
            len(aucs),
            len(pending_fits),
        )
        pending_folds = list({fold for fold, _ in pending_fits})
        n_fits = len(folds) * len(
            {replace(params, n_estimators=0) for params in param_grid}
        )
        n_tasks = tasks_per_fit(spark, min(parallel_fits, n_fits))
        prepare_jobs = [
            partial(self._training_set, fold, n_tasks) for fold in pending_folds
        ]
        training_sets = dict(zip(pending_folds, run_concurrently(spark, prepare_jobs)))
        fit_jobs = [
            partial(self._try, training_sets[fold], fold, param_group)
            for (fold, _), param_group in pending_fits.items()
        ]
        for trial_aucs in run_concurrently(spark, fit_jobs, parallel_fits):
            aucs |= trial_aucs
        return SearchResult(
            folds, {p: [aucs[p, fold] for fold in folds] for p in param_grid}
        )

    def _folds(self) -> list[Fold]:
        fold_ids = range(self._grid.n_folds)
        conditions = [
            condition
            for n in fold_ids
            for condition in (self._fold != n, self._fold == n)
        ]
        counts = count_classes(self._examples, *conditions)
        return list(map(Fold, fold_ids, counts[::2], counts[1::2]))

    @cached_property
    def _fingerprint(self) -> str:
        """A fingerprint of all trial inputs other than the hyperparameters.

        Features are hashed as floats, the precision at which the trees see them.
        """
        feature_cols = (col(name).cast("float") for name in FEATURES)
        row_hash = xxhash64("msno", "is_churn", *feature_cols).cast("decimal(28,0)")
        n_rows, checksum = self._examples.agg(count("*"), F.sum(row_hash)).first()
        return f"{n_rows}/{checksum}/{self._grid.n_folds}/{self._pos_weight}"

    def _logged_aucs(
        self, folds: Sequence[Fold]
    ) -> dict[tuple[Setting, Fold], float | None]:
        is_reusable = (col("run_id") == self._run_id) & (
            col("fingerprint") == self._fingerprint
        )
        return {
            (
                Setting(*(row[name] for name in HYPERPARAM_COLUMNS)),
                folds[row.fold],
            ): row.auc
            for row in self._trials.read().filter(is_reusable).collect()
        }

    def _training_set(self, fold: Fold, n_tasks: int) -> TrainingSet | None:
        if not (fold.fitted.has_both and fold.held.has_both):
            return None
        train_df = self._examples.filter(self._fold != fold.number)
        return TrainingSet(train_df, fold.fitted, self._pos_weight, n_tasks=n_tasks)

    def _try(
        self,
        training_set: TrainingSet | None,
        fold: Fold,
        param_group: Sequence[Setting],
    ) -> dict[tuple[Setting, Fold], float | None]:
        aucs = (
            self._held_aucs(training_set, fold, param_group)
            if training_set
            else [None] * len(param_group)
        )
        metadata = {
            "run_id": self._run_id,
            "fingerprint": self._fingerprint,
            "finished_at": utc_now(),
        }
        records = [
            {"trial_id": secrets.randbits(63), **metadata, **fold.trial(params, auc)}
            for params, auc in zip(param_group, aucs)
        ]
        self._trials.append(create_small_df(self._trials.spark, records, TRIAL_SCHEMA))
        return {(params, fold): auc for params, auc in zip(param_group, aucs)}

    def _held_aucs(
        self, training_set: TrainingSet, fold: Fold, param_group: Sequence[Setting]
    ) -> list[float | None]:
        model = training_set.fit(max(param_group))
        validation_df = self._examples.filter(self._fold == fold.number)
        if len(param_group) == 1:
            return [overall_auc(model.score(validation_df))]
        tree_counts = [params.n_estimators for params in param_group]
        staged_df = staged_log_odds(model, validation_df, tree_counts)
        outcomes_df = staged_df.select("n_trees", *outcome_columns("log_odds"))
        aucs = dict(
            exact_auc(outcomes_df, ["n_trees"]).select("n_trees", "auc").collect()
        )
        return [aucs[n_trees] for n_trees in tree_counts]
