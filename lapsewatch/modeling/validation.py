"""Out-of-sample model evaluation: out-of-fold scores, learning curves and backtests."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit

from lapsewatch.features.subscriptions import GRACE_DAYS
from lapsewatch.functions.dates import as_date, date_literal, to_month_key
from lapsewatch.modeling.examples import ClassCounts, count_classes, is_trainable_row
from lapsewatch.modeling.grids import Setting
from lapsewatch.modeling.model import DEFAULT_HYPERPARAMS, TrainingSet, tasks_per_fit
from lapsewatch.modeling.splits import TRAIN, fold_by_key
from lapsewatch.modeling.training import Holdout
from lapsewatch.modeling.trees import staged_log_odds
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.roc import exact_auc, outcome_columns, overall_auc
from lapsewatch.schemas import BOOLEAN, DOUBLE, INT, LONG, TOTALS, schema_of
from lapsewatch.session import materialize, run_concurrently, create_small_df

LEARNING_CURVE_SCHEMA = schema_of(
    n_trees=INT,
    fit_rows=LONG,
    held_rows=LONG,
    fit_loss=DOUBLE,
    held_auc=DOUBLE,
    is_best=BOOLEAN,
)
BACKTEST_SCHEMA = schema_of(
    test_month=INT,
    fit_rows=LONG,
    fit_churners=LONG,
    test_rows=LONG,
    test_churners=LONG,
    auc=DOUBLE,
)


def compute_out_of_fold_scores(
    features_df: DataFrame, n_folds: int = 3, setting: Setting = DEFAULT_HYPERPARAMS
) -> DataFrame:
    """Score each example with a model trained on the other folds; null if those lack a class."""
    examples_df = materialize(
        features_df.filter(is_trainable_row()).withColumn("fold", fold_by_key(n_folds))
    )
    fold_col = col("fold")
    n_tasks = tasks_per_fit(features_df.sparkSession, n_folds)

    def score_fold(fold_id: int, train_counts: ClassCounts) -> DataFrame:
        validation_df = examples_df.filter(fold_col == fold_id)
        if not train_counts.has_both:
            return validation_df.withColumn("probability", lit(None).cast("double"))
        training_set = TrainingSet(
            examples_df.filter(fold_col != fold_id), train_counts, n_tasks=n_tasks
        )
        return training_set.fit(setting).score(validation_df)

    counts = count_classes(
        examples_df, *(fold_col != fold_id for fold_id in range(n_folds))
    )
    fit_jobs = [
        partial(score_fold, fold_id, train_counts)
        for fold_id, train_counts in enumerate(counts)
    ]
    scored_df = union_all(run_concurrently(features_df.sparkSession, fit_jobs))
    return scored_df.select("msno", "is_churn", "fold", "probability")


def compute_learning_curve(
    holdout: Holdout, setting: Setting, n_folds: int = 4
) -> DataFrame:
    """Compute training loss and validation-fold AUC after each tree of a single model."""
    spark = holdout.rows.sparkSession
    examples_df = holdout.examples(TRAIN)
    is_validation = fold_by_key(n_folds) == 0
    train_counts, validation_counts = count_classes(
        examples_df, ~is_validation, is_validation
    )
    training_set = TrainingSet(
        examples_df.filter(~is_validation), train_counts, holdout.pos_weight
    )
    model = training_set.fit(setting)
    tree_counts = range(1, setting.n_estimators + 1)
    losses = dict(zip(tree_counts, training_set.losses(model)))
    staged_df = staged_log_odds(model, examples_df.filter(is_validation), tree_counts)
    outcomes_df = staged_df.select("n_trees", *outcome_columns("log_odds"))
    aucs = dict(exact_auc(outcomes_df, ["n_trees"]).select("n_trees", "auc").collect())
    best_n_trees = max(tree_counts, key=lambda n: aucs.get(n) or 0.0)
    points = (
        (
            n,
            train_counts.n_rows,
            validation_counts.n_rows,
            losses[n],
            aucs.get(n),
            n == best_n_trees,
        )
        for n in tree_counts
    )
    records = [dict(zip(LEARNING_CURVE_SCHEMA.names, point)) for point in points]
    return create_small_df(spark, records, LEARNING_CURVE_SCHEMA)


def backtest(
    expiries_df: DataFrame,
    months: Sequence[int],
    setting: Setting = DEFAULT_HYPERPARAMS,
) -> DataFrame:
    """Evaluate each month's (yyyyMM) expiries with a model trained on labels known before it began.

    `expiries_df` contains labelled rows with totals computed before their `expire_date`.
    """
    df = materialize(expiries_df)
    fill_values = dict.fromkeys(TOTALS, 0)
    n_tasks = tasks_per_fit(df.sparkSession, len(months) or 1)

    def evaluate_month(month: int) -> dict[str, object]:
        is_label_known = date_add(as_date("expire_date"), GRACE_DAYS) < date_literal(
            month * 100 + 1
        )
        is_test_month = to_month_key("expire_date") == month
        train_counts, test_counts = count_classes(df, is_label_known, is_test_month)
        auc = None
        if train_counts.has_both and test_counts.has_both:
            training_set = TrainingSet(
                df.filter(is_label_known),
                train_counts,
                None,
                TOTALS,
                fill_values,
                n_tasks,
            )
            auc = overall_auc(training_set.fit(setting).score(df.filter(is_test_month)))
        metrics = (
            month,
            train_counts.n_rows,
            train_counts.positives,
            test_counts.n_rows,
            test_counts.positives,
            auc,
        )
        return dict(zip(BACKTEST_SCHEMA.names, metrics))

    records = run_concurrently(
        df.sparkSession, [partial(evaluate_month, month) for month in months]
    )
    return create_small_df(df.sparkSession, records, BACKTEST_SCHEMA)
