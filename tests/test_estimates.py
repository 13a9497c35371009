"""Check reports with no exact SQL equivalent against brute force, within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import numpy as np
import pytest

from lapsewatch.evaluation import queries as evaluation
from lapsewatch.evaluation.bootstrap import MIN_USERS_PER_CLASS, compute_auc_intervals
from lapsewatch.insights import queries as insights
from lapsewatch.modeling import queries as modeling
from lapsewatch.modeling.splits import assign_stratified_folds, split_rows
from lapsewatch.operators.roc import outcome_columns
from lapsewatch.sources.raw import read_table
from tests.support import (
    large_data_session,
    assert_same_rows,
    brute_force_auc,
    brute_force_isotonic,
    run_reference_query,
    make_df,
    run_sql,
    to_tuples,
)


def bootstrap_interval(pairs, n_replicates=2000):
    """Return the 95% percentile bootstrap interval of the AUC, resampling by user."""
    user_idx, users = pairs.msno.factorize()
    score_ranks, scores = pairs.score.factorize(sort=True)
    labels = pairs.is_churn.to_numpy()
    rng = np.random.default_rng(5)
    aucs = []
    for _ in range(n_replicates):
        weights = np.bincount(
            rng.integers(len(users), size=len(users)), minlength=len(users)
        )[user_idx]
        positives = np.bincount(score_ranks, weights * labels, len(scores))
        negatives = np.bincount(score_ranks, weights * (1 - labels), len(scores))
        u_statistic = positives @ (negatives.cumsum() - negatives / 2)
        aucs.append(u_statistic / positives.sum() / negatives.sum())
    return np.percentile(aucs, [2.5, 97.5])


def assert_intervals_match(intervals_df, all_pairs):
    actual = {run_id: metrics for run_id, *metrics in to_tuples(intervals_df)}
    assert set(actual) == set(all_pairs.run_id)
    for run_id, pairs in all_pairs.groupby("run_id"):
        n_users, auc, *bounds = actual[run_id]
        assert n_users == pairs.msno.nunique()
        assert auc == pytest.approx(brute_force_auc(pairs.score, pairs.is_churn))
        if (
            min(pairs.msno[pairs.is_churn == c].nunique() for c in (0, 1))
            < MIN_USERS_PER_CLASS
        ):
            assert bounds == [None, None]
        else:
            low, high = bootstrap_interval(pairs)
            assert bounds == pytest.approx([low, high], abs=(high - low) / 4)


def check_auc_confidence_interval(spark, data_dir):
    pairs = run_reference_query(data_dir, "score_pairs").to_pandas()
    assert_intervals_match(evaluation.auc_confidence_interval(spark, data_dir), pairs)


def check_daily_auc(spark, data_dir):
    pairs = run_reference_query(data_dir, "score_pairs").to_pandas()
    daily_groups = pairs.groupby(
        ["run_id", pairs.scored_at.dt.strftime("%Y%m%d").astype(int)]
    )
    actual = to_tuples(evaluation.daily_auc_approx(spark, data_dir))
    assert len(actual) == len(daily_groups)
    for run_id, day, positives, negatives, auc in actual:
        group = daily_groups.get_group((run_id, day))
        assert (positives, positives + negatives) == (group.is_churn.sum(), len(group))
        assert auc == pytest.approx(
            brute_force_auc(group.score, group.is_churn), abs=0.005
        )


def check_recalibration(spark, data_dir):
    expected = []
    for run_id, pairs in (
        run_reference_query(data_dir, "score_pairs").to_pandas().groupby("run_id")
    ):
        points = pairs.groupby("score").is_churn.agg(["size", "sum"])
        rates = brute_force_isotonic(points["size"], points["sum"])
        expected += [
            (run_id, *point, rate) for point, rate in zip(points.itertuples(), rates)
        ]
    assert_same_rows(evaluation.score_recalibration(spark, data_dir), expected)


def check_active_users(spark, data_dir):
    logs = run_reference_query(data_dir, "dated_logs").to_pandas().dropna(subset="msno")
    ordinals = logs.logged.map(lambda day: day.toordinal())
    actual = to_tuples(insights.active_users_approx(spark, data_dir))
    assert {day: n_rows for day, n_rows, *_ in actual} == Counter(logs.log_date)
    for day, _, *estimates in actual:
        window_end = ordinals[logs.log_date == day].max()
        exact = [
            logs.msno[ordinals.between(window_end - n + 1, window_end)].nunique()
            for n in (1, 7, 30)
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def check_unique_songs(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT msno, count(DISTINCT play_id), count(DISTINCT song_id) FROM play_events
           WHERE msno IS NOT NULL AND song_id IS NOT NULL GROUP BY msno""",
    )
    actual = sorted(to_tuples(insights.unique_songs_approx(spark, data_dir)))
    assert actual == [
        (user, n_plays, pytest.approx(n_songs, rel=0.05, abs=1))
        for user, n_plays, n_songs in sorted(to_tuples(exact))
    ]


def check_usage_quantiles(spark, data_dir):
    logs = run_reference_query(data_dir, "dated_logs").to_pandas()
    sorted_values = {
        (month, measure): values
        for month, rows in logs.groupby(logs.log_date // 100)
        for measure in ("num_100", "num_unq", "total_secs")
        if (values := sorted(filter(np.isfinite, rows[measure])))
    }
    actual = to_tuples(insights.usage_quantiles_approx(spark, data_dir))
    assert len(actual) == 5 * len(sorted_values)
    for month, measure, pct, n_values, estimate in actual:
        values, tolerance = sorted_values[month, measure], 0.001 * n_values + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert n_values == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= pct * n_values / 100 <= max_rank + tolerance


def check_random_split(spark, data_dir):
    split_table = modeling.random_split(spark, data_dir).toArrow()
    features = split_table.drop_columns("side")
    assert_same_rows(features, run_reference_query(data_dir, "feature_table"))
    split_counts = Counter(to_tuples(split_table.select(["is_churn", "side"])))
    for label in (0, 1):
        n_rows = split_counts[label, "train"] + split_counts[label, "test"]
        assert split_counts[label, "train"] == pytest.approx(
            0.8 * n_rows, abs=2 * sqrt(n_rows) + 2
        )
    assert_same_rows(
        split_rows(spark.createDataFrame(features).repartition(3)), split_table
    )


def check_stratified_folds(spark, data_dir):
    folds = modeling.stratified_folds(spark, data_dir).toArrow()
    users_sql = "SELECT msno, max(is_churn) FROM train_labels WHERE is_churn IN (0, 1) GROUP BY msno"
    assert_same_rows(folds.drop_columns("fold"), run_sql(data_dir, users_sql))
    fold_sizes = Counter(to_tuples(folds.drop_columns("msno")))
    for label in (0, 1):
        assert np.ptp([fold_sizes[label, fold] for fold in range(4)]) <= 1
    labels_df = read_table(spark, data_dir, "train_labels")
    assert_same_rows(
        assign_stratified_folds(labels_df.union(labels_df).repartition(3)), folds
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["sample", "hostile", "empty"])
@pytest.mark.parametrize(
    "check",
    [
        check_auc_confidence_interval,
        check_daily_auc,
        check_recalibration,
        check_active_users,
        check_unique_songs,
        check_usage_quantiles,
        check_random_split,
        check_stratified_folds,
    ],
)
def test_report_is_within_error_bounds(spark, inputs, check, kind):
    check(large_data_session(spark) if kind == "hostile" else spark, inputs[kind])


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "check", [check_active_users, check_unique_songs, check_usage_quantiles]
)
def test_sketch_is_within_error_bounds_in_estimation_mode(spark, inputs, check):
    check(spark, inputs["large"])


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("n_users", "separation", "heavy_users"),
    [
        pytest.param(6000, 1, [("venue", 1, 2)], id="one heavy churner"),
        pytest.param(
            600, 1, [("venue", 1, -4), ("venue", 0, -4)], id="one with both labels"
        ),
        pytest.param(600, 1, [("venue", 1, -3), ("gym", 0, 3)], id="one in each class"),
        pytest.param(7 * MIN_USERS_PER_CLASS, 2, [], id="just enough churners"),
        pytest.param(600, 15, [], id="a perfect model"),
    ],
)
def test_auc_interval_matches_bootstrap_in_edge_cases(
    spark, n_users, separation, heavy_users
):
    users = [
        (str(n), int(n % 7 == 0), separation * (n % 7 == 0)) for n in range(n_users)
    ]
    rng = np.random.default_rng(6)
    rows = [
        ("run", user, label, rng.normal(mean))
        for user, label, mean in users + heavy_users * 3000
    ]
    pairs_df = make_df(
        spark, "run_id string, msno string, is_churn int, score double", rows
    )
    intervals_df = compute_auc_intervals(
        pairs_df.select("run_id", "msno", *outcome_columns("score"))
    )
    assert_intervals_match(intervals_df, pairs_df.toArrow().to_pandas())
