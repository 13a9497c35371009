"""Model training on the feature table, with fixed or tuned hyperparameters."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.modeling.examples import ClassCounts, count_classes, is_trainable_row
from lapsewatch.modeling.grids import Grid, Setting
from lapsewatch.modeling.model import DEFAULT_HYPERPARAMS, ChurnModel, TrainingSet
from lapsewatch.modeling.runs import Run, RunLog
from lapsewatch.modeling.search import PARALLEL_FITS, GridSearch
from lapsewatch.modeling.splits import TEST, TRAIN, split_by_key, split_rows
from lapsewatch.operators.roc import overall_auc
from lapsewatch.session import materialize


@dataclass(frozen=True)
class Holdout:
    """A materialized feature table with a train/test `side`, plus total and split class counts."""

    rows: DataFrame
    everything: ClassCounts
    train: ClassCounts
    test: ClassCounts

    @classmethod
    def by_user(cls, features_df: DataFrame) -> "Holdout":
        """Split by user key, keeping all of a user's rows in the same split."""
        return cls._of(features_df.withColumn("side", split_by_key()))

    @classmethod
    def by_row(cls, features_df: DataFrame) -> "Holdout":
        """Split individual rows pseudo-randomly."""
        return cls._of(split_rows(features_df))

    @classmethod
    def _of(cls, split_df: DataFrame) -> "Holdout":
        df = materialize(split_df)
        split_conditions = (
            is_trainable_row() & (col("side") == split) for split in (TRAIN, TEST)
        )
        return cls(df, *count_classes(df, True, *split_conditions))

    @property
    def pos_weight(self) -> float | None:
        """The positive class weight, computed over all rows before filtering or splitting."""
        return self.everything.pos_weight

    def examples(self, split: str) -> DataFrame:
        """Return the labelled, complete rows of the given split."""
        return self.rows.filter(is_trainable_row() & (col("side") == split))

    def fit(
        self, params: Setting = DEFAULT_HYPERPARAMS, n_tasks: int | None = None
    ) -> ChurnModel:
        """Fit a class-weighted model on the full training split."""
        training_set = TrainingSet(
            self.examples(TRAIN), self.train, self.pos_weight, n_tasks=n_tasks
        )
        return training_set.fit(params)


def fit_and_evaluate(
    run: Run, holdout: Holdout, params: Setting, n_tasks: int | None = None
) -> None:
    """Fit on the training split and store the model, row counts and test AUC on `run`."""
    run.model = holdout.fit(params, n_tasks)
    run.figures.update(
        asdict(params),
        input_rows=holdout.everything.n_rows,
        example_rows=holdout.train.n_rows + holdout.test.n_rows,
        train_rows=holdout.train.n_rows,
        test_rows=holdout.test.n_rows,
        pos_weight=holdout.pos_weight,
        auc_on_test_set=overall_auc(run.model.score(holdout.examples(TEST))),
    )


def train_fixed(
    holdout: Holdout,
    run_log: RunLog,
    experiment: str,
    params: Setting = DEFAULT_HYPERPARAMS,
    run_id: str | None = None,
) -> str:
    """Fit, evaluate and save a model with fixed hyperparameters. Log the run and return its ID."""
    with run_log.recording(experiment, run_id=run_id) as run:
        fit_and_evaluate(run, holdout, params)
    return run.run_id


def train_tuned(
    holdout: Holdout,
    run_log: RunLog,
    experiment: str,
    grid: Grid,
    run_id: str | None = None,
    parallel_fits: int = PARALLEL_FITS,
) -> str:
    """Cross-validate `grid` on the training split, then refit the best model as in `train_fixed`.

    Pass the ID of an interrupted run to resume it without repeating its logged trials.
    """
    with run_log.recording(experiment, grid.name, run_id) as run:
        holdout.train.require_both("the complete rows of the train side")
        train_df = holdout.examples(TRAIN)
        search = GridSearch(
            train_df, holdout.pos_weight, grid, run_log.trials, run.run_id
        )
        fit_and_evaluate(run, holdout, search.run(parallel_fits).best)
    return run.run_id
