"""Batch jobs that score requests and the full member base with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapsewatch.features.history import user_totals
from lapsewatch.features.table import (
    count_distinct_profiles,
    build_features_from_totals,
)
from lapsewatch.functions.cleaning import is_labelled, is_missing
from lapsewatch.functions.numbers import count_true
from lapsewatch.modeling.examples import count_classes, compute_fill_values
from lapsewatch.modeling.grids import Setting
from lapsewatch.modeling.model import DEFAULT_HYPERPARAMS, TrainingSet
from lapsewatch.modeling.requests import (
    score_requests,
    deduplicate_requests,
    get_rejected_requests,
    validate_requests,
    clear_valid_bodies,
)
from lapsewatch.modeling.runs import RunLog
from lapsewatch.modeling.splits import TRAIN, split_by_key
from lapsewatch.operators.skew import expand_duplicates
from lapsewatch.plans.outputs import store, write_with_quarantine
from lapsewatch.schemas import FEATURES
from lapsewatch.session import materialize
from lapsewatch.sources.raw import RawTables

MEMBER_EXPERIMENT = "all_members"


def run_request_scoring(
    run_log: RunLog, run_id: str, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Score requests with a logged run's model, write `<output_dir>/answers` and return it."""
    model = run_log.load_model(run_id)
    validated = materialize(
        clear_valid_bodies(validate_requests(deduplicate_requests(requests)))
    )
    responses = score_requests(validated, model).withColumn("run_id", lit(run_id))
    return write_with_quarantine(
        responses, get_rejected_requests(validated), f"{output_dir}/answers"
    )[0]


def run_member_scoring(
    raw: RawTables, output_dir: str, hyperparams: Setting = DEFAULT_HYPERPARAMS
) -> DataFrame:
    """Score every member row into `<output_dir>/member_scores`, imputing missing features.

    The model and its fill values are fitted on the labelled users in the training split, and are
    logged under `<output_dir>/run_log`.
    """
    totals = materialize(user_totals(raw.user_transactions, raw.user_logs))
    labels = raw.train_labels.filter(is_labelled() & (split_by_key() == TRAIN))
    train_df = materialize(build_features_from_totals(labels, raw.members, totals))
    with RunLog(totals.sparkSession, f"{output_dir}/run_log").recording(
        MEMBER_EXPERIMENT
    ) as run:
        (class_counts,) = count_classes(train_df, True)
        fill_values = dict.fromkeys(FEATURES, 0) | compute_fill_values(train_df)
        run.model = TrainingSet(train_df, class_counts, fills=fill_values).fit(
            hyperparams
        )
        run.figures.update(
            train_rows=class_counts.n_rows, pos_weight=class_counts.pos_weight
        )
    train_users = labels.select("msno", lit(True).alias("in_training")).distinct()
    profiles = (
        count_distinct_profiles(raw.members)
        .join(totals, "msno", "left")
        .join(train_users, "msno", "left")
    )
    scores = run.model.score(expand_duplicates(profiles, ["msno"])).select(
        "msno",
        count_true(map(is_missing, FEATURES)).alias("n_missing"),
        col("in_training").isNotNull().alias("in_training"),
        "probability",
        "prediction",
        lit(run.run_id).alias("run_id"),
    )
    return store(scores, f"{output_dir}/member_scores")
