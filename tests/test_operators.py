"""Compare the generic operators with brute-force results, using query plans for large data."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lapsewatch.operators.isotonic import calibrate_isotonic
from lapsewatch.operators.ordering import (
    SLICE_ID_COLUMN,
    assign_range_slices,
    add_running_totals,
    sort_in_balanced_slices,
)
from lapsewatch.operators.roc import binned_auc, exact_auc, outcome_columns
from lapsewatch.operators.skew import (
    COPIES_PER_CHUNK,
    count_duplicates,
    deduplicate_stream,
    lookup_join,
    expand_duplicates,
)
from tests.support import (
    large_data_session,
    assert_same_rows,
    brute_force_auc,
    brute_force_isotonic,
    executed_plan,
    make_df,
    to_tuples,
)


@pytest.fixture(scope="module")
def large(spark):
    return large_data_session(spark)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(to_tuples(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


def build_outcomes_df(session, groups):
    rows = [(name, *outcome) for name, group in groups.items() for outcome in group]
    scores_df = make_df(session, "model string, score double, is_churn int", rows)
    return scores_df.select("model", *outcome_columns("score"))


def test_running_totals_carry_across_slices(large):
    rng = random.Random(1)
    groups = {
        name: rng.choices(range(9), k=n)
        for name, n in {"a": 1, "b": 900, "c": 40}.items()
    }
    rows = [
        (name, i, n) for name, counts in groups.items() for i, n in enumerate(counts)
    ]
    counts_df = make_df(large, "name string, at int, n long", rows)
    expected = [
        (name, i, n, running_total - n, sum(counts))
        for name, counts in groups.items()
        for i, (n, running_total) in enumerate(zip(counts, accumulate(counts)))
    ]
    assert_same_rows(add_running_totals(counts_df, ["name"], ["at"], ["n"]), expected)
    slice_sizes = Counter(
        to_tuples(
            assign_range_slices(counts_df, ["name"], ["at"]).select(SLICE_ID_COLUMN)
        )
    )
    assert max(slice_sizes.values()) < len(rows) / 4


@pytest.mark.parametrize("n_keys", [0, 1, 900])
def test_balanced_slices_preserve_order_and_bound_task_load(large, n_keys):
    rng = random.Random(5)
    keys = [(name, i) for name in (None, "a", "é") for i in (None, *range(299))][
        :n_keys
    ]
    rows = [(name, i, 400 if i in range(20) else rng.randrange(3)) for name, i in keys]
    duplicated = [row for row in rows for _ in range(2)]
    unsorted_df = make_df(
        large, "name string, at int, n long", rng.sample(duplicated, len(duplicated))
    )
    sliced_df = sort_in_balanced_slices(unsorted_df, ["name", "at"], col("n"), 1_000)
    assert to_tuples(sliced_df.drop(SLICE_ID_COLUMN)) == duplicated
    loads_df = (
        sliced_df.withColumn("task", spark_partition_id())
        .groupBy("task", SLICE_ID_COLUMN)
        .sum("n")
    )
    assert all(
        task == slice_id and n < 1_000 + 2 * 400
        for task, slice_id, n in to_tuples(loads_df)
    )


def test_exact_auc_matches_brute_force(large):
    rng = random.Random(2)
    outcomes = [(s, int(rng.random() < s)) for s in (rng.random() for _ in range(800))]
    groups = {
        "plain": outcomes,
        "stretched": [(s**3 * 50, label) for s, label in outcomes],
        "reversed": [(-s, label) for s, label in outcomes],
        "tied": [(round(s, 1), label) for s, label in outcomes],
        "signed zeros": [(0.0, 1), (-0.0, 0)],
        "one class": [(0.3, 1), (0.4, None)],
    }
    aucs = dict(
        to_tuples(
            exact_auc(build_outcomes_df(large, groups), ["model"]).select(
                "model", "auc"
            )
        )
    )
    assert aucs == pytest.approx(
        {n: brute_force_auc(*zip(*rows)) for n, rows in groups.items()}
    )
    assert aucs["stretched"] == aucs["plain"] == pytest.approx(1 - aucs["reversed"])


def test_binned_auc_falls_back_to_exact_for_clustered_scores(large):
    rng = random.Random(3)
    outcomes = [(s, int(rng.random() < s)) for s in (rng.random() for _ in range(2000))]
    groups = {
        "spread": outcomes,
        "crowded": [(s * 1e-6, label) for s, label in outcomes],
    }
    estimates_df = binned_auc(build_outcomes_df(large, groups), ["model"], 0.001)
    aucs = dict(to_tuples(estimates_df.select("model", "auc")))
    expected = brute_force_auc(*zip(*outcomes))
    assert aucs["spread"] == pytest.approx(expected, abs=0.001)
    assert aucs["crowded"] == pytest.approx(expected, abs=1e-12)


def test_isotonic_calibration_matches_brute_force_after_multiple_merges(large):
    rng = random.Random(4)
    groups = {
        "noisy": [
            (5, sum(rng.random() < i / 150 for _ in range(5))) for i in range(150)
        ],
        "falling": [(60, 60 - i) for i in range(60)],
        "single": [(3, 1)],
    }
    rows = [
        (name, i / 7, *p)
        for name, points in groups.items()
        for i, p in enumerate(points)
    ]
    points_df = make_df(
        large, "model string, score double, n_pairs long, positives long", rows
    )
    rates = [
        rate for group in groups.values() for rate in brute_force_isotonic(*zip(*group))
    ]
    expected = [(*row, rate) for row, rate in zip(rows, rates)]
    assert_same_rows(calibrate_isotonic(points_df, ["model"], fan_in=3), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_spreads_skewed_key_and_matches_regular_join(large, how):
    df = large.range(6000).selectExpr("if(id % 2 = 0, 0, nullif(id, 7)) AS key", "id")
    lookup_df = large.range(0, 6000, 3).selectExpr(
        "id AS key", "explode(array('x', 'y')) AS tag"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how, split_load=50)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.25


def test_lookup_join_rejects_full_outer_join(large):
    with pytest.raises(ValueError, match="full"):
        lookup_join(large.range(1), large.range(1), ["id"], "full")


def test_expand_duplicates_spreads_skewed_key_across_partitions(large):
    n_copies = 24 * COPIES_PER_CHUNK + 1
    df = large.range(n_copies + 2).selectExpr(
        f"greatest(id - {n_copies} + 1, 0) AS key"
    )
    expanded_df = expand_duplicates(count_duplicates(df), ["key"])
    assert sorted(to_tuples(expanded_df)) == [
        *((0, n) for n in range(n_copies)),
        (1, 0),
        (2, 0),
    ]
    assert max_partition_fraction(expanded_df) < 0.35


def test_deduplicate_stream_passes_only_key_columns_to_udf(spark):
    unique_rows = [
        (1, "a", "one"),
        (1, None, "two"),
        (None, None, "three"),
        (2, "a", "four"),
    ]
    df = make_df(spark, "id long, kind string, body string", unique_rows * 500)
    deduped_df = deduplicate_stream(df, ["id", "kind"])
    assert_same_rows(deduped_df, unique_rows)
    (udf_node,) = (
        line
        for line in executed_plan(deduped_df).splitlines()
        if "ArrowEvalPython" in line
    )
    assert "body" not in udf_node
