"""Tests for model training, persistence, tuning and explanation on small data with edge cases."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from lapsewatch.modeling.examples import MissingClassError, count_classes
from lapsewatch.modeling.explain import permute_features
from lapsewatch.modeling.grids import PRESET_GRIDS, Grid, Setting
from lapsewatch.modeling.model import VECTOR, TrainingSet
from lapsewatch.modeling.runs import FAILED, FINISHED, RUNNING, RunLog
from lapsewatch.modeling.search import GridSearch, SearchResult
from lapsewatch.modeling.splits import TEST, TRAIN, fold_by_key, split_by_key
from lapsewatch.modeling.training import Holdout, train_fixed
from lapsewatch.modeling.trees import (
    feature_contributions,
    iter_leaves_by_tree,
    staged_log_odds,
)
from lapsewatch.modeling.validation import compute_out_of_fold_scores
from lapsewatch.schemas import FEATURES
from lapsewatch.session import run_concurrently
from tests.support import (
    Stop,
    large_data_session,
    assert_same_rows,
    brute_force_auc,
    make_df,
    to_tuples,
)

SMALL_SETTING = Setting(n_estimators=3, max_depth=3, learning_rate=0.3, subsample=1.0)
STUMP_SETTING = Setting(n_estimators=2, max_depth=1, learning_rate=0.3, subsample=1.0)


@pytest.fixture(scope="module")
def features(spark):
    """Users churn when their first three features are low; the other features are constant."""
    rng, rows = random.Random(7), []
    for n in range(600):
        predictors = [float(rng.randrange(20)) for _ in range(3)]
        rows.append(
            (f"user{n}", int(sum(predictors) + rng.gauss(0, 2) < 21), *predictors)
        )
    rows += [
        ("null", 1, None, 1, 1),
        ("nan", 0, 1, math.nan, 1),
        ("unlabelled", None, 1, 1, 1),
    ]
    rows += [("endless", 0, math.inf, 1e300, 9), *[("repeated", 0, 15, 15, 15)] * 300]
    schema = ", ".join(
        ["msno string", "is_churn int", *(f"{name} double" for name in FEATURES)]
    )
    return make_df(spark, schema, [(*row, *[1] * (len(FEATURES) - 3)) for row in rows])


@pytest.fixture(scope="module")
def holdout(features):
    return Holdout.by_user(features)


@pytest.fixture(scope="module")
def model(holdout):
    return holdout.fit(SMALL_SETTING)


def predict_probabilities(model, df):
    return dict(to_tuples(model.score(df).select("msno", "probability")))


def compute_holdout_auc(model, df):
    return brute_force_auc(
        *zip(*to_tuples(model.score(df).select("probability", "is_churn")))
    )


def log_odds(probability):
    return math.log(probability / (1 - probability))


def test_model_generalizes_to_holdout_users(model, holdout):
    assert compute_holdout_auc(model, holdout.examples(TEST)) > 0.85


def make_training_set(df, **options):
    return TrainingSet(df, *count_classes(df, True), features=["a", "b"], **options)


@pytest.mark.side_by_side
@pytest.mark.parametrize("n_rows", [2_000, 20_000])
def test_model_fits_separable_data_regardless_of_duplicates(spark, n_rows):
    exprs = ("id % 15 AS a", "id div 15 % 10 AS b", "int(a + b > 16) AS is_churn")
    df = spark.range(n_rows).selectExpr(*exprs)
    fitted = make_training_set(df, n_tasks=2).fit(replace(SMALL_SETTING, subsample=0.8))
    assert compute_holdout_auc(fitted, df.distinct()) > 0.95


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(1_000, 2), (1_200_000, 4)])
def test_training_partition_count_scales_to_cap_partition_size(spark, n_rows, n_tasks):
    df = spark.range(n_rows).selectExpr(
        "id % 7 AS a", "1 AS b", "int(id % 2) AS is_churn"
    )
    partitioned_df = make_training_set(df, n_tasks=2)._rows
    sizes = [
        size
        for _, size in to_tuples(partitioned_df.groupBy(spark_partition_id()).count())
    ]
    assert (len(sizes), sum(sizes)) == (n_tasks, n_rows) and max(sizes) <= 500_000


def test_max_depth_15_grows_larger_tree_than_max_depth_10(spark):
    noise_exprs = (
        "hash(id) AS a",
        "hash(id, 1) AS b",
        "pmod(hash(id, 2), 2) AS is_churn",
    )
    training_set = make_training_set(
        spark.range(3_000).selectExpr(*noise_exprs), n_tasks=2
    )
    shallow, deep = (
        training_set.fit(Setting(1, depth, 0.1, 1.0)).trees.trees[0]
        for depth in (10, 15)
    )
    assert (shallow.depth, deep.depth) == (
        10,
        15,
    ) and deep.numNodes > 1.5 * shallow.numNodes


def test_class_weight_balances_imbalanced_labels(spark):
    df = spark.range(1_000).selectExpr("1 AS a", "1 AS b", "int(id < 100) AS is_churn")
    weighted = make_training_set(df)
    unweighted = make_training_set(df, pos_weight=1.0)
    fitted = weighted.fit(STUMP_SETTING)
    assert fitted.score(df).first().probability == pytest.approx(0.5)
    assert weighted.losses(fitted) == pytest.approx([math.log(2)] * 2)
    assert unweighted.fit(STUMP_SETTING).score(df).first().probability < 0.2


def test_final_training_loss_matches_weighted_log_loss(model, holdout):
    train_df = holdout.examples(TRAIN)
    probs, labels = np.array(
        to_tuples(model.score(train_df).select("probability", "is_churn"))
    ).T
    losses = -np.log(np.where(labels, probs, 1 - probs))
    weights = holdout.pos_weight**labels
    training_set = TrainingSet(train_df, holdout.train, holdout.pos_weight)
    assert training_set.losses(model)[-1] == pytest.approx(
        np.average(losses, weights=weights)
    )


def test_only_rows_with_missing_features_get_null_scores(model, features):
    scores = predict_probabilities(model, features)
    assert len(scores) == 605
    assert {user for user, probability in scores.items() if probability is None} == {
        "null",
        "nan",
    }


def test_reloaded_model_gives_same_scores_in_any_column_order(
    model, features, tmp_path
):
    loaded = model.publish(str(tmp_path / "model"))
    assert loaded.features == list(FEATURES)
    assert predict_probabilities(
        loaded, features.select(features.columns[::-1])
    ) == predict_probabilities(model, features)


def test_model_is_independent_of_partitioning_and_test_rows(model, features):
    zeroed = {
        name: when(split_by_key() == TEST, 0.0).otherwise(col(name))
        for name in FEATURES
    }
    retrained = Holdout.by_user(features.withColumns(zeroed).repartition(5)).fit(
        SMALL_SETTING
    )
    assert predict_probabilities(retrained, features) == pytest.approx(
        predict_probabilities(model, features)
    )


def test_staged_scores_match_models_with_fewer_trees(model, holdout):
    test_df = holdout.examples(TEST)
    staged = to_tuples(
        staged_log_odds(model, test_df, [1, 3]).select("n_trees", "msno", "log_odds")
    )
    models = {1: holdout.fit(replace(SMALL_SETTING, n_estimators=1)), 3: model}
    expected = {
        n_trees: predict_probabilities(fitted, test_df)
        for n_trees, fitted in models.items()
    }
    assert len(staged) == 2 * holdout.test.n_rows
    assert_same_rows(
        staged, [(n, user, log_odds(expected[n][user])) for n, user, _ in staged]
    )


def test_contributions_are_shapley_values(spark, model, holdout):
    leaves = [leaf for tree in iter_leaves_by_tree(spark, model) for leaf in tree]

    def expected_log_odds(vector, coalition):
        return sum(
            leaf.log_odds
            * math.prod(
                low < vector[index] <= high if index in coalition else fraction
                for index, (low, high, fraction) in leaf.path.items()
            )
            for leaf in leaves
        )

    scored_df = model.score(holdout.examples(TEST).distinct(), VECTOR)
    explained_df = scored_df.select(
        VECTOR, "probability", feature_contributions(spark, model, VECTOR)
    )
    for vector, probability, contributions in to_tuples(explained_df):
        assert expected_log_odds(vector, range(3)) == pytest.approx(
            log_odds(probability)
        )
        expected = np.zeros(len(FEATURES))
        for order in permutations(range(3)):
            expected[list(order)] += (
                np.diff([expected_log_odds(vector, order[:n]) for n in range(4)]) / 6
            )
        assert contributions == pytest.approx(expected.tolist())


def test_permute_features_permutes_one_column_across_partitions(spark):
    df = large_data_session(spark).range(400, numPartitions=8)
    df = df.selectExpr(
        "string(id div 2) AS msno", "0 AS is_churn", "id AS a", "id AS b"
    )
    permuted_df = permute_features(df, ["a", "b"], 1).filter("feature = 'a'")
    users, permuted, unchanged = zip(*to_tuples(permuted_df.select("msno", "a", "b")))
    assert sorted(permuted) == sorted(unchanged) == list(range(400))
    assert users == tuple(str(b // 2) for b in unchanged)
    assert abs(np.corrcoef(permuted, unchanged)[0, 1]) < 0.2


def test_out_of_fold_scores_have_no_label_leakage(features):
    label = col("is_churn")
    flipped_df = features.withColumn(
        "is_churn", when(fold_by_key(3) == 0, 1 - label).otherwise(label)
    )
    before_df, after_df = (
        compute_out_of_fold_scores(df, setting=STUMP_SETTING)
        .filter("fold = 0")
        .select("msno", "probability")
        for df in (features, flipped_df)
    )
    assert_same_rows(after_df, before_df)


def test_resumed_search_fits_only_missing_trials(spark, holdout, tmp_path, monkeypatch):
    grid = Grid((1, 2), (1,), (0.3,), (1.0,), n_folds=2)
    train_df = holdout.examples(TRAIN)
    trials = RunLog(spark, str(tmp_path)).trials
    original_fit = TrainingSet.fit
    models = []

    def fit_or_interrupt(training_set, setting):
        if len(models) == max_fits:
            raise Stop
        models.append(original_fit(training_set, setting))
        return models[-1]

    monkeypatch.setattr(TrainingSet, "fit", fit_or_interrupt)
    max_fits = 1
    with pytest.raises(Stop):
        GridSearch(train_df, holdout.pos_weight, grid, trials, "search").run(
            parallel_fits=1
        )
    max_fits = 2
    result = GridSearch(train_df, holdout.pos_weight, grid, trials, "search").run()
    logged_df = trials.read().select("n_estimators", "fold")
    assert_same_rows(logged_df, [(1, 0), (1, 1), (2, 0), (2, 1)])
    expected_aucs = [
        compute_holdout_auc(models[n], train_df.filter(fold_by_key(2) == n))
        for n in range(2)
    ]
    assert result.aucs[STUMP_SETTING] == pytest.approx(expected_aucs)


def test_changed_data_or_class_weight_invalidates_cached_trials(
    spark, holdout, tmp_path
):
    grid = Grid((1,), (1,), (0.3,), (1.0,), n_folds=2)
    train_df = holdout.examples(TRAIN)
    trials = RunLog(spark, str(tmp_path)).trials
    zeroed = dict.fromkeys(FEATURES, lit(0.0))

    def run_search(df, pos_weight):
        result = GridSearch(df, pos_weight, grid, trials, "search").run()
        return result.mean_auc(result.best) > 0.5, trials.read().count()

    assert (
        run_search(train_df, 2.0)
        == run_search(train_df.repartition(3), 2.0)
        == (True, 2)
    )
    assert run_search(train_df.withColumns(zeroed), 2.0) == (False, 4)
    assert run_search(train_df, 3.0) == (True, 6)


def test_run_log_supports_concurrent_writers(spark, model, tmp_path):
    def log_run(run_id):
        with RunLog(spark, str(tmp_path)).recording("churn", run_id=run_id) as run:
            run.model = model

    run_concurrently(spark, [partial(log_run, run_id) for run_id in "abcd"])
    logged_df = RunLog(spark, str(tmp_path)).runs().select("run_id", "run_status")
    assert_same_rows(logged_df, [(run_id, FINISHED) for run_id in "abcd"])


def test_best_params_maximize_mean_auc_and_break_ties_by_smallest_values():
    slow, fast, unscored = (
        replace(SMALL_SETTING, learning_rate=rate) for rate in (0.05, 0.1, 0.01)
    )
    assert (
        SearchResult([], {fast: [0.5, 1.0], slow: [0.75, None], unscored: [None]}).best
        == slow
    )
    assert SearchResult([], {fast: [0.0], unscored: [None]}).best == fast


def test_each_preset_grid_has_216_trials():
    assert [len(grid.settings()) * grid.n_folds for grid in PRESET_GRIDS.values()] == [
        216,
        216,
    ]
    assert PRESET_GRIDS["local"].changed(n_folds=None).name == "local"
    assert PRESET_GRIDS["local"].changed(n_folds=2).name == "custom"


def test_only_runs_with_saved_model_are_served(spark, model, features, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    with pytest.raises(MissingClassError, match="0 churners"):
        train_fixed(Holdout.by_user(features.filter("is_churn = 0")), run_log, "churn")
    with pytest.raises(KeyboardInterrupt), run_log.recording("churn", run_id="killed"):
        raise KeyboardInterrupt
    with pytest.raises(LookupError):
        run_log.load_model("killed")
    for run_id, auc in {"better": 0.9, "newer": 0.8}.items():
        with run_log.recording("churn", run_id=run_id) as run:
            run.model, run.figures["auc_on_test_set"] = model, auc
    assert run_log.run_to_serve("churn") == "better"
    status_counts = Counter(row.run_status for row in run_log.runs().collect())
    assert status_counts == {FAILED: 1, RUNNING: 1, FINISHED: 2}
