"""Test the model-fitting queries for user coverage and ranking quality on held-out users."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from lapsewatch.modeling import queries as modeling
from lapsewatch.modeling.grids import Grid, Setting
from lapsewatch.modeling.linear import RIDGE_PENALTY
from lapsewatch.modeling.runs import RunLog
from lapsewatch.plans import queries as plans
from lapsewatch.plans.promotion import ModelPromoter
from lapsewatch.schemas import FEATURES
from lapsewatch.session import run_concurrently, new_scratch_dir
from lapsewatch.sources.raw import read_table
from lapsewatch.streaming import queries as streaming
from lapsewatch.versioning.store import DatasetStore
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    run_reference_query,
    run_sql,
    to_tuples,
)

MIN_AUC = 0.78
SMALL_GRID = Grid((1, 6), (3,), (0.3,), (0.8,), n_folds=2)


def load_feature_rows(data_dir):
    """Return the feature table with each user's split and fold, flagging rows fit for training."""
    splits = run_reference_query(data_dir, "key_split_and_folds").to_pandas()
    rows = (
        run_reference_query(data_dir, "feature_table")
        .to_pandas()
        .merge(splits, on="msno")
    )
    is_complete = rows[list(FEATURES)].notna().all(axis=1)
    is_labelled = rows.is_churn.isin([0, 1])
    return rows.assign(
        complete=is_complete, labelled=is_labelled, example=is_complete & is_labelled
    )


def result(query, *args):
    return query(*args).toArrow().to_pandas()


def assert_valid_predictions(predictions):
    assert predictions.probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.probability > 0.5)).all()


def assert_meets_min_auc(predictions):
    assert brute_force_auc(predictions.probability, predictions.is_churn) >= MIN_AUC


def check_model_training_job(spark, data_dir):
    rows = load_feature_rows(data_dir)
    (run,) = plans.model_training_job(spark, data_dir, SMALL_GRID).collect()
    assert (run.input_rows, run.example_rows) == (len(rows), rows.example.sum())
    assert run.train_rows + run.test_rows == run.example_rows
    assert run.train_rows / run.example_rows == pytest.approx(0.8, abs=0.02)
    assert run.pos_weight == (rows.is_churn == 0).sum() / (rows.is_churn == 1).sum()
    assert run.n_estimators == 6 and run.auc_on_test_set >= MIN_AUC


def check_request_scoring(spark, data_dir):
    queries = (plans.request_scoring_job, streaming.request_scoring_stream)
    batch_df, stream_df = run_concurrently(
        spark, [partial(query, spark, data_dir) for query in queries]
    )
    assert_same_rows(stream_df.drop("received_at"), batch_df)
    requests = (
        run_reference_query(data_dir, "request_validation")
        .to_pandas()
        .set_index("request_id")
    )
    responses = (
        batch_df.toArrow().to_pandas().set_index("request_id").loc[requests.index]
    )
    has_nulls = requests[list(FEATURES)].isna().any(axis=1)
    expected = np.select(
        [requests.status != "valid", has_nulls], ["rejected", "skipped"], "scored"
    )
    assert responses.status.tolist() == expected.tolist()
    assert responses[has_nulls][["probability", "prediction"]].isna().all(axis=None)
    assert_valid_predictions(responses[~has_nulls])
    listening_days = requests.listening_day_count
    assert (
        responses.probability[listening_days < 10].mean()
        > responses.probability[listening_days > 30].mean()
    )


def check_raw_to_scores_job(spark, data_dir):
    rows = load_feature_rows(data_dir)
    scores = result(plans.raw_to_scores_job, spark, data_dir)
    is_scored = scores.status == "scored"
    actual = zip(scores.msno, scores.side, is_scored)
    assert sorted(actual) == sorted(zip(rows.msno, rows.side, rows.complete))
    assert_valid_predictions(scores[is_scored])
    assert_meets_min_auc(scores[is_scored & (scores.side == "test")])


def check_resumable_grid_search(spark, data_dir):
    examples = load_feature_rows(data_dir).query("example and side == 'train'")
    trials = result(plans.resumable_grid_search, spark, data_dir, SMALL_GRID)
    assert (
        trials.held_rows == trials.fold.map((examples.fold_of_4 % 2).value_counts())
    ).all()
    assert (trials.fit_rows + trials.held_rows).tolist() == [len(examples)] * 4
    best_trials = trials[trials.is_best]
    assert best_trials.auc.mean() == pytest.approx(trials.mean_auc.max())
    assert len(best_trials) == 2 and best_trials.auc.mean() >= MIN_AUC


def check_holdout_predictions(spark, data_dir):
    examples = load_feature_rows(data_dir).query("example and side == 'test'")
    scores = result(plans.holdout_predictions, spark, data_dir)
    assert sorted(scores.msno) == sorted(examples.msno)
    assert_valid_predictions(scores)
    assert_meets_min_auc(scores)


def check_out_of_fold_scores(spark, data_dir):
    scores = result(modeling.out_of_fold_scores, spark, data_dir)
    assert sorted(scores.msno) == sorted(
        load_feature_rows(data_dir).query("example").msno
    )
    assert_meets_min_auc(scores)


def check_score_all_members(spark, data_dir):
    labelled = load_feature_rows(data_dir).query("labelled")
    scores = result(plans.score_all_members, spark, data_dir)
    assert sorted(zip(scores.msno)) == sorted(
        to_tuples(run_sql(data_dir, "SELECT msno FROM members"))
    )
    assert (
        scores.in_training == scores.msno.isin(labelled.query("side == 'train'").msno)
    ).all()
    assert scores.n_missing.max() == len(FEATURES) - 2
    assert_valid_predictions(scores)
    assert_meets_min_auc(scores[~scores.in_training].merge(labelled, on="msno"))


def check_feature_importance(spark, data_dir):
    report = result(modeling.feature_importance, spark, data_dir).set_index("feature")
    assert report.index.tolist() == list(FEATURES)
    assert report.base_auc.min() >= MIN_AUC and report.importance.max() > 0.02
    assert report.importance[["is_male", "is_female"]].abs().max() < 0.015


def check_prediction_reasons(spark, data_dir):
    reasons = result(modeling.prediction_reasons, spark, data_dir)
    assert sorted(reasons.msno) == sorted(
        set(load_feature_rows(data_dir).query("complete").msno)
    )
    assert reasons.query("probability > 0.6").reason_1.isin(FEATURES).all()
    effects = reasons[["effect_1", "effect_2", "effect_3"]].fillna(0).to_numpy()
    assert (effects >= 0).all() and (np.diff(effects) <= 0).all()


def check_boosting_rounds_curve(spark, data_dir):
    is_validation = (
        load_feature_rows(data_dir).query("example and side == 'train'").fold_of_4 == 0
    )
    curve = result(
        modeling.boosting_rounds_curve, spark, data_dir, Setting(8, 3, 0.3, 0.8)
    )
    sizes = zip(curve.n_trees, curve.fit_rows, curve.held_rows)
    assert list(sizes) == [
        (n, (~is_validation).sum(), is_validation.sum()) for n in range(1, 9)
    ]
    assert curve.fit_loss.iloc[-1] < curve.fit_loss.iloc[0]
    assert curve.held_auc[curve.is_best].item() == curve.held_auc.max() >= MIN_AUC


def check_out_of_time_backtest(spark, data_dir):
    labels = run_reference_query(data_dir, "churn_labels").to_pandas()
    backtest_rows = modeling.out_of_time_backtest(spark, data_dir).collect()
    assert [row.test_month for row in backtest_rows] == list(modeling.BACKTEST_MONTHS)
    for month, *counts, auc in backtest_rows:
        label_cutoff = pd.Timestamp(f"{month}01") - pd.Timedelta(days=30)
        train_labels = labels.is_churn[
            labels.expire_date < int(f"{label_cutoff:%Y%m%d}")
        ]
        test_labels = labels.is_churn[labels.expire_date // 100 == month]
        assert counts == [
            len(train_labels),
            train_labels.sum(),
            len(test_labels),
            test_labels.sum(),
        ]
        assert auc >= 0.62


def check_promotion(spark, data_dir):
    files_df = read_table(spark, data_dir, "dataset_files")
    scratch_dir = new_scratch_dir(spark, "promotion")
    store = DatasetStore(spark, f"{scratch_dir}/store")
    run_log = RunLog(spark, f"{scratch_dir}/run_log")
    store.add_texts(files_df.where("version_no = 1"))
    (first_decision,) = (
        ModelPromoter(run_log).catch_up(store, Setting(4, 3, 0.3, 1.0)).collect()
    )
    store.add_texts(files_df)
    decisions = sorted(
        ModelPromoter(run_log).catch_up(store, Setting(1, 0, 0.3, 1.0)).collect()
    )
    assert (
        decisions[0] == first_decision
        and first_decision.promoted
        and first_decision.incumbent_auc is None
    )
    for decision in decisions[1:]:
        assert decision.candidate_auc == 0.5 < decision.incumbent_auc
        assert (decision.promoted, decision.served_version) == (False, 1)
    assert ModelPromoter(run_log).run_to_serve() == first_decision.served_run
    digests = run_reference_query(data_dir, "dataset_versions").select(
        ["version_no", "version_md5"]
    )
    assert_same_rows(run_log.runs().select("version_no", "version_md5"), digests)
    weak_incumbent_promoter = ModelPromoter(run_log, "weak start")
    second_decision_df = ModelPromoter(run_log).decisions.read().where("version_no = 2")
    weak_incumbent_promoter.decisions.append(
        second_decision_df.replace(first_decision.served_run, "churn-version-2")
    )
    assert (
        max(
            weak_incumbent_promoter.catch_up(store, Setting(4, 3, 0.3, 1.0)).collect()
        ).served_version
        == 3
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("kind", "versions"), [("hostile", [2, 3, 7]), ("empty", [])])
def test_records_promotion_decision_for_every_version(spark, inputs, kind, versions):
    decisions_df = plans.retrain_and_promote_job(
        spark, inputs[kind], Setting(1, 1, 0.3, 1.0)
    )
    decisions = sorted(decisions_df.collect())
    served_version = None
    assert [decision.version_no for decision in decisions] == versions
    for decision in decisions:
        served_version = decision.version_no if decision.promoted else served_version
        assert decision.served_version == served_version


def test_queries_default_to_full_size_hyperparams():
    def get_first_default(query):
        return query.__defaults__[0]

    full_params = Setting(
        n_estimators=100, max_depth=5, learning_rate=0.1, subsample=0.8
    )
    assert get_first_default(plans.model_training_job) == Grid(
        (100,), (5,), (0.1, 0.05), (0.8,), 3
    )
    assert get_first_default(plans.resumable_grid_search) == Grid(
        (100,), (5,), (0.1, 0.01), (1.0,), 4
    )
    assert (
        get_first_default(modeling.boosting_rounds_curve)
        == get_first_default(plans.retrain_and_promote_job)
        == full_params
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "check",
    [
        check_promotion,
        check_model_training_job,
        check_request_scoring,
        check_raw_to_scores_job,
        check_resumable_grid_search,
        check_out_of_time_backtest,
        check_out_of_fold_scores,
        check_score_all_members,
        check_feature_importance,
        check_holdout_predictions,
        check_prediction_reasons,
        check_boosting_rounds_curve,
    ],
)
def test_model_query_coverage_and_ranking_quality(spark, inputs, check):
    check(spark.newSession(), inputs["large"])


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["sample", "hostile"])
def test_logistic_baseline_matches_newtons_method(spark, inputs, kind):
    rows = load_feature_rows(inputs[kind]).query("example and side == 'train'")
    rows = rows[np.isfinite(rows[list(FEATURES)]).all(axis=1)]
    features = rows[list(FEATURES)]
    labels = rows.is_churn.to_numpy()
    design = np.c_[
        ((features - features.mean()) / features.std()).fillna(0), np.ones(len(rows))
    ]
    weights = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    ridge = np.diag([2 * RIDGE_PENALTY] * len(FEATURES) + [0])
    coefs = np.zeros(len(ridge))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (weights * (probs - labels)) + ridge @ coefs
        coefs -= np.linalg.solve(
            design.T * weights * probs * (1 - probs) @ design + ridge, gradient
        )
    fitted = result(modeling.logistic_baseline, spark, inputs[kind])
    assert fitted.coefficient.tolist() == pytest.approx(coefs.tolist(), abs=1e-6)
    assert set(fitted.n_rows) == {len(rows)}
