"""Compare every query expressible in SQL with its reference SQL on three datasets."""

import pytest

from lapsewatch.evaluation import queries as evaluation
from lapsewatch.features import queries as features
from lapsewatch.insights import queries as insights
from lapsewatch.modeling import queries as modeling
from lapsewatch.plans import queries as plans
from lapsewatch.quality import queries as quality
from lapsewatch.streaming import queries as streaming
from lapsewatch.versioning import queries as versioning
from tests.support import large_data_session, assert_same_rows, run_reference_query

QUERIES_WITH_SAME_NAME_SQL = [
    features.transaction_features,
    features.usage_features,
    features.member_cleaning,
    features.features_at_cutoff,
    features.subscription_habit_features,
    features.subscription_spells,
    features.recent_usage_features,
    features.point_in_time_training_set,
    plans.row_count_audit,
    plans.churn_labels,
    plans.monthly_feature_snapshots,
    plans.imputed_features,
    plans.request_validation,
    plans.daily_usage_rollup,
    plans.user_day_compaction,
    quality.duplicate_key_report,
    quality.key_coverage,
    quality.raw_rule_violations,
    quality.label_reconciliation,
    versioning.dataset_manifest,
    versioning.dataset_tree_digest,
    versioning.csv_schema_inference,
    versioning.dataset_version_diff,
    versioning.dataset_row_changes,
    versioning.table_fingerprints,
    insights.feature_profile,
    insights.feature_correlations,
    insights.single_feature_auc,
    insights.churn_by_engagement_decile,
    insights.segment_churn_rates,
    insights.plan_churn_rates,
    insights.cohort_churn_rates,
    insights.subscription_survival,
    insights.usage_by_plan,
    insights.usage_before_expiry,
    modeling.class_balance,
    modeling.feature_vectors,
    modeling.skipped_row_report,
    modeling.key_split_and_folds,
    modeling.cv_leaderboard,
    modeling.best_params,
    modeling.pending_grid_trials,
    modeling.best_run,
    evaluation.auc_exact,
    evaluation.auc_by_segment,
    evaluation.roc_curve,
    evaluation.threshold_metrics,
    evaluation.calibration_table,
    evaluation.lift_deciles,
    evaluation.model_comparison,
    evaluation.top_risk_by_city,
    evaluation.renewals_due,
    evaluation.request_feature_drift,
]
DEFINITIONS = {query: query.__name__ for query in QUERIES_WITH_SAME_NAME_SQL} | {
    plans.feature_table_job: "feature_table",
    plans.versioned_feature_job: "versioned_feature_table",
    plans.dataset_version_job: "dataset_versions",
    plans.csv_feature_job: "csv_feature_table",
    plans.large_file_version_job: "stored_files",
    plans.dataset_retirement_job: "object_use",
    plans.shared_run_log_job: "logged_runs",
    plans.csv_typed_load: "typed_log_lines",
    plans.incremental_feature_refresh: "features_by_delivery",
    plans.user_logs_merge: "merged_user_logs",
    plans.members_upsert: "upserted_members",
    quality.heavy_accounts_approx: "heavy_accounts",
    streaming.daily_usage_stream: "daily_usage_rollup",
    streaming.running_features_stream: "user_totals",
    streaming.csv_arrival_stream: "file_ledger",
    streaming.request_health_stream: "request_health",
    streaming.latest_score_stream: "latest_scores",
    streaming.lapse_alert_stream: "lapse_alerts",
    streaming.score_outcome_stream: "score_outcomes",
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", DEFINITIONS)
@pytest.mark.parametrize("kind", ["hostile", "sample", "empty"])
def test_query_matches_reference_sql(spark, inputs, kind, query):
    session = large_data_session(spark) if kind == "hostile" else spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    actual = query(session, inputs[kind]).toArrow()
    expected = run_reference_query(inputs[kind], DEFINITIONS[query])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or kind == "empty"
