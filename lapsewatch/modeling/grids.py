"""Boosted-tree hyperparameters, search grids and reports on logged grid searches."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product, starmap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from lapsewatch.functions.numbers import is_probability

HYPERPARAM_COLUMNS = ("n_estimators", "max_depth", "learning_rate", "subsample")
# Mean AUCs that are equal when rounded to this many decimals are treated as tied.
TIE_DECIMALS = 9


@dataclass(frozen=True, order=True)
class Setting:
    """One hyperparameter combination. Ties in score go to the combination that sorts first."""

    n_estimators: int
    max_depth: int
    learning_rate: float
    subsample: float


@dataclass(frozen=True)
class Grid:
    """Candidate values for each hyperparameter, and the number of cross-validation folds."""

    n_estimators: Sequence[int]
    max_depth: Sequence[int]
    learning_rate: Sequence[float]
    subsample: Sequence[float]
    n_folds: int
    name: str = "custom"

    def __post_init__(self) -> None:
        if self.n_folds < 2 or not self.settings():
            raise ValueError("a grid needs at least one setting and two folds")

    def changed(self, **overrides: object) -> "Grid":
        """Return the grid with non-None overrides applied; any override resets the name."""
        provided = {
            name: value for name, value in overrides.items() if value is not None
        }
        return replace(self, **provided, name=Grid.name) if provided else self

    def settings(self) -> list[Setting]:
        """Return all distinct hyperparameter combinations in tie-breaking order."""
        axes = (getattr(self, name) for name in HYPERPARAM_COLUMNS)
        return sorted(set(starmap(Setting, product(*axes))))


# Full search grids for a single machine and for a cluster; each runs 216 trials.
PRESET_GRIDS = {
    "local": Grid(
        (100, 300, 500), (5, 10, 15), (0.1, 0.05, 0.01), (0.8, 1.0), 4, "local"
    ),
    "cluster": Grid(
        (100, 300, 500, 700), (5, 7, 10), (0.1, 0.05, 0.01), (0.8, 1.0), 3, "cluster"
    ),
}


def rank_hyperparams(trials: DataFrame) -> DataFrame:
    """Rank each run's hyperparameter combinations by mean AUC.

    Only combinations with a valid AUC on all of the run's folds get a rank (`place`). Only the
    latest attempt per fold is used, even if it failed.
    """
    latest_trials = trials.groupBy("run_id", *HYPERPARAM_COLUMNS, "fold").agg(
        max_by("auc", struct("finished_at", "trial_id")).alias("auc")
    )
    valid_auc = when(is_probability("auc"), col("auc"))
    cv_scores = latest_trials.groupBy("run_id", *HYPERPARAM_COLUMNS).agg(
        count(valid_auc).alias("n_folds"), avg(valid_auc).alias("mean_auc")
    )
    fold_counts = trials.groupBy("run_id").agg(
        count_distinct("fold").alias("run_folds")
    )
    has_all_folds = col("n_folds") == col("run_folds")
    rank_window = Window.partitionBy("run_id", has_all_folds).orderBy(
        F.round("mean_auc", TIE_DECIMALS).desc(), *HYPERPARAM_COLUMNS
    )
    rank = when(has_all_folds, row_number().over(rank_window))
    return (
        cv_scores.join(fold_counts, "run_id")
        .withColumn("place", rank)
        .drop("run_folds")
    )


def select_best_hyperparams(runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Return each tuned run's best hyperparameters and its `optimism` (CV AUC minus test AUC)."""
    best_df = rank_hyperparams(trials).filter("place = 1")
    return best_df.join(runs, "run_id").select(
        "run_id",
        "experiment",
        *HYPERPARAM_COLUMNS,
        "mean_auc",
        "auc_on_test_set",
        (col("mean_auc") - col("auc_on_test_set")).alias("optimism"),
    )


def find_missing_trials(runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Return the trials in each unfinished run's preset grid that have not yet succeeded."""
    planned_trials = runs.filter("run_status != 'FINISHED'").select(
        "run_id", "grid_name"
    )
    for axis in (*HYPERPARAM_COLUMNS, "fold"):
        values_by_grid = (
            when(
                col("grid_name") == name,
                lit(
                    list(range(grid.n_folds) if axis == "fold" else getattr(grid, axis))
                ),
            )
            for name, grid in PRESET_GRIDS.items()
        )
        planned_trials = planned_trials.withColumn(
            axis, explode(coalesce(*values_by_grid))
        )
    successful_trials = trials.filter(is_probability("auc"))
    missing_trials = planned_trials.join(
        successful_trials, ["run_id", *HYPERPARAM_COLUMNS, "fold"], "left_anti"
    )
    return missing_trials.select(planned_trials.columns)
