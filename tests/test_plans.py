"""Check physical plans for the pushdown, pruning and shuffle properties needed at scale."""

import re

import pytest

from lapsewatch.evaluation import queries as evaluation
from lapsewatch.features import queries as features
from lapsewatch.features.table import filter_history_between
from lapsewatch.insights import queries as insights
from lapsewatch.modeling import queries as modeling
from lapsewatch.quality import queries as quality
from lapsewatch.sources.raw import read_raw
from lapsewatch.versioning import queries as versioning
from tests.support import large_data_session, executed_plan


@pytest.fixture
def plan_of(spark, inputs, capsys):
    session = large_data_session(spark)
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(query):
        query(session, inputs["tiny"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        features.point_in_time_training_set,
        features.recent_usage_features,
        insights.single_feature_auc,
        insights.usage_by_plan,
        modeling.random_split,
        evaluation.auc_exact,
        quality.label_reconciliation,
        versioning.csv_schema_inference,
    ],
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(
    plan_of, query
):
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python|Arrow", plan_of(query)
    )


def test_usage_features_prune_columns_and_preaggregate_before_single_shuffle(plan_of):
    plan = plan_of(features.usage_features)
    assert (
        plan.count("Exchange") == 1 and "partial_sum" in plan and "num_25" not in plan
    )


def test_feature_table_pushes_down_cutoff_filter(plan_of):
    plan = plan_of(features.features_at_cutoff)
    assert "LessThanOrEqual(transaction_date,20170228)" in plan
    assert "LessThanOrEqual(log_date,20170228)" in plan


@pytest.mark.parametrize("query", [features.features_at_cutoff, modeling.random_split])
def test_feature_table_has_four_scans_and_at_most_four_shuffles(spark, inputs, query):
    plan = executed_plan(query(large_data_session(spark), inputs["tiny"]))
    assert plan.count("FileScan") == 4 and 0 < plan.count(" Exchange ") <= 4


def test_incremental_read_pushes_down_start_date_filter(plan_of):
    plan = plan_of(
        lambda *args: filter_history_between(read_raw(*args), 20170131, None).user_logs
    )
    assert "GreaterThan(log_date,20170131)" in plan


def test_point_in_time_training_set_has_two_shuffles_and_no_join(plan_of):
    plan = plan_of(features.point_in_time_training_set)
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_usage_quantiles_read_only_date_and_measure_columns(plan_of):
    read_schema = "log_date:int,num_100:int,num_unq:int,total_secs:double"
    assert f"ReadSchema: struct<{read_schema}>" in plan_of(
        insights.usage_quantiles_approx
    )


def test_member_cleaning_has_no_shuffle(plan_of):
    assert "Exchange" not in plan_of(features.member_cleaning)


def test_top_risk_by_city_applies_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of(evaluation.top_risk_by_city))
