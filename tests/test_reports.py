"""Test reports on small datasets against hand-computed results."""

import datetime
import math

import pytest

from lapsewatch.evaluation import queries as evaluation
from lapsewatch.evaluation.drift import compute_daily_drift
from lapsewatch.insights import queries as insights
from lapsewatch.insights.feature_stats import correlate_columns, profile_features
from lapsewatch.modeling import queries as modeling
from lapsewatch.schemas import FEATURES
from lapsewatch.versioning import queries as versioning
from tests.support import assert_same_rows, make_df, to_tuples, write_tables

NEW_YEAR = datetime.datetime(2017, 1, 1)


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory):
    """Write sample tables: Ann renews in time, Bob churns after one month and Cy never pays."""
    payments = [("ann", 1, 20161202, 20170101), ("ann", 1, 20170110, 20170310)]
    payments += [("bob", 0, 20161206, 20170105)]
    usage = [("ann", 20161231, 60.0), ("ann", 20161231, 40.0), ("ann", 20170101, 7.0)]
    usage += [("bob", 20170103, None), ("bob", 20170120, 5.0), ("cy", 20170102, 9.0)]
    trials = [(100, 0, 0.6), (100, 1, 0.8), (300, 0, 0.9), (300, 1, 0.7), (500, 0, 1.0)]
    files = [
        (1, "a.csv", "abc"),
        (1, "b.csv", ""),
        (2, "a.csv", "abd"),
        (2, "b.csv", ""),
    ]
    return write_tables(
        tmp_path_factory.mktemp("few-rows"),
        user_transactions=[
            (user, 30, 149.0, 149.0, *rest, 0) for user, *rest in payments
        ],
        user_logs=[
            (user, day, 0, 0, 0, 0, 1, 1, seconds) for user, day, seconds in usage
        ],
        score_log=[(1, "run", "ann", NEW_YEAR, 0.25)],
        model_runs=[("run", "churn", None, "FINISHED", NEW_YEAR, 0.75, "path")],
        cv_trials=[
            (n, "run", n_trees, 5, 0.1, 1.0, fold, auc, NEW_YEAR)
            for n, (n_trees, fold, auc) in enumerate(trials)
        ],
        dataset_files=[
            (n, version, "train", *rest) for n, (version, *rest) in enumerate(files)
        ],
    )


def test_best_params_require_trials_on_every_fold(spark, few_rows):
    expected = [("run", "churn", 300, 5, 0.1, 1.0, 0.8, 0.75, 0.05)]
    assert_same_rows(modeling.best_params(spark, few_rows), expected)


def test_manifest_digests_match_known_md5_values(spark, few_rows):
    manifest_df = versioning.dataset_manifest(spark, few_rows).filter("version_no = 1")
    expected = [
        (3, "900150983cd24fb0d6963f7d28e17f72"),
        (0, "d41d8cd98f00b204e9800998ecf8427e"),
    ]
    assert_same_rows(manifest_df.select("n_bytes", "digest"), expected)


def test_file_edit_changes_one_digest_per_tree_level(spark, few_rows):
    tree = to_tuples(versioning.dataset_tree_digest(spark, few_rows))
    before, after = (
        {node[1:] for node in tree if node[0] == version} for version in (1, 2)
    )
    assert sorted(len(prefix) for prefix, *_ in after - before) == [0, 2, 4]


def test_usage_is_counted_only_before_expiry(spark, few_rows):
    report_df = insights.usage_before_expiry(spark, few_rows)
    expected = [(201701, 0, 1, 1, 1, 1.0, 100.0), (201701, 1, 2, 1, 1, 1.0, 0.0)]
    assert report_df.count() == 2 * 60
    assert_same_rows(report_df.filter("n_active > 0"), expected)


def test_churn_by_plan(spark, few_rows):
    expected = [(30, 1, 1, 0, 0.0), (30, 0, 1, 1, 1.0)]
    assert_same_rows(insights.plan_churn_rates(spark, few_rows), expected)


def test_survival_counts_churned_and_censored_subscriptions(spark, few_rows):
    expected = [("first", 30, 2, 1, 0, 0.5), ("first", 88, 1, 0, 1, 0.5)]
    assert_same_rows(insights.subscription_survival(spark, few_rows), expected)


def test_usage_by_plan_separates_paid_lapsed_and_unpaid(spark, few_rows):
    expected = [
        (201612, "paid", 30, 2, 1, 100.0),
        (201701, "paid", 30, 2, 2, 7.0),
        (201701, "lapsed", 30, 1, 1, 5.0),
        (201701, "unpaid", None, 1, 1, 9.0),
    ]
    assert_same_rows(insights.usage_by_plan(spark, few_rows), expected)


def test_renewals_due_is_point_in_time_correct(spark, few_rows):
    unscored = [
        ("ann", 20170101, 149.0, None, None),
        ("bob", 20170105, 149.0, None, None),
    ]
    assert_same_rows(evaluation.renewals_due(spark, few_rows, 20161231), unscored)
    scored = [("ann", 20170310, 149.0, 0.25, 37.25)]
    assert_same_rows(evaluation.renewals_due(spark, few_rows, 20170208), scored)


def test_drift_from_uniform_to_constant_distribution(spark):
    baseline_df = spark.range(4).selectExpr(*(f"id % 2 AS {name}" for name in FEATURES))
    live_df = spark.range(4).selectExpr(
        "TIMESTAMP_NTZ '2017-04-01' AS received_at",
        *(f"1 AS {name}" for name in FEATURES),
    )
    # The smoothed bin counts are 2.5, 2.5 and 0.5 for the baseline, and 0.5, 4.5 and 0.5 for live data.
    psi = 2 / 5.5 * (math.log(2.5 / 0.5) + math.log(4.5 / 2.5))
    assert_same_rows(
        compute_daily_drift(baseline_df, live_df),
        [(20170401, name, 4, 4, psi) for name in FEATURES],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("unit", [1e160, 5e307, 1e-170])
def test_stddev_and_correlation_are_stable_at_extreme_magnitudes(spark, unit):
    schema = ", ".join(["is_churn int", *(f"{name} double" for name in FEATURES)])
    features_df = make_df(
        spark, schema, [(1, *[n * unit] * len(FEATURES)) for n in (1, 2, 3)]
    )
    for row in profile_features(features_df).collect():
        assert (row.mean_value / unit, row.stddev_value / unit) == pytest.approx((2, 1))
    assert correlate_columns(
        features_df, FEATURES[:2]
    ).first().correlation == pytest.approx(1)
