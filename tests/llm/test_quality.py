"""Tests for the attention-based quality model, which learns passage weights from document labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm.fitting import bounded_sample
from lapsewatch.llm.passages import PASSAGE_WORDS, extract_passage_features
from lapsewatch.llm.quality import (
    ForwardPass,
    drop_low_quality,
    fit_quality_model,
    initialize_weights,
    score_quality,
)
from lapsewatch.llm.queries import fit_corpus_quality_model, quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_corpus_rows,
)
from tests.support import assert_same_rows, make_df, to_tuples

# Synthetic test data: one passage of deliberately corrupted text.
JUNK_PASSAGE = " ".join(["$$$###"] * PASSAGE_WORDS)


def text_with_junk_at(seed, n_passages, junk_index):
    passages = (random_text(f"{seed}/{n}", PASSAGE_WORDS) for n in range(n_passages))
    return " ".join(
        JUNK_PASSAGE if n == junk_index else passage
        for n, passage in enumerate(passages)
    )


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", list(rows))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return six-passage documents where each one with an even ID contains one junk passage."""
    rng = random.Random(0)
    texts = [
        text_with_junk_at(n, 6, None if n % 2 else rng.randrange(6)) for n in range(200)
    ]
    return make_documents_df(spark, enumerate(texts))


@pytest.fixture(scope="module")
def model(spark, corpus):
    edge_case_labels = [(1, 1), (None, 0), (3, None), (5, 7), (999, 0)]
    labels_df = make_labels_df(
        spark, [*((n, n % 2) for n in range(200)), *edge_case_labels]
    )
    return fit_quality_model(corpus, labels_df)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0, 1.0])
    weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in initialize_weights(rng).items()
    }
    bags = extract_passage_features(
        pa.array([random_text(0, 200), text_with_junk_at(1, 3, 1), ""])
    )

    def compute_loss(name, delta):
        scores = ForwardPass({**weights, name: weights[name] + delta}, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in ForwardPass(weights, bags).gradient(labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "one one", "one", random_text(0, 300, vocabulary=9)]
    unbatched = [
        extract_passage_features(pa.array([text], pa.string())).features
        for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts)).features, np.vstack(unbatched)
    )


def test_attention_finds_junk_passage_at_end_of_long_document(spark, model):
    docs_df = make_documents_df(
        spark, [(0, text_with_junk_at("new", 40, 39)), (1, random_text("new", 60_000))]
    )
    corrupted, clean = score_quality(docs_df, model).orderBy("doc_id").collect()
    assert corrupted.score < 0.5 < clean.score
    assert np.argmax(corrupted.attention) == 39 and sum(
        corrupted.attention
    ) == pytest.approx(1)
    assert (
        drop_low_quality(docs_df, model).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "one")]
    scores = to_tuples(
        score_quality(make_documents_df(spark, rows), model).select("doc_id", "score")
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == pytest.approx(dict(scores)[1])
    assert score_quality(make_documents_df(spark, []), model).count() == 0


@pytest.mark.side_by_side
@pytest.mark.parametrize(("labels", "max_passages"), [([], 100), ([(0, 0), (1, 1)], 5)])
def test_scores_default_to_half_without_training_data(
    spark, corpus, labels, max_passages
):
    untrained_model = fit_quality_model(
        corpus, make_labels_df(spark, labels), max_passages=max_passages
    )
    assert to_tuples(
        score_quality(corpus, untrained_model).select("score").distinct()
    ) == [(0.5,)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_tuples(bounded_sample(spark.range(0, 5_000, 1, n), "id", 50)) for n in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    def fit_and_score(data_dir, flip_held_out):
        labels = [
            (n, (n + (flip_held_out and zlib.crc32(b"%d" % n) % 3 == 1)) % 2)
            for n in range(200)
        ]
        make_labels_df(spark, labels).write.parquet(f"{data_dir}/labels.parquet")
        fitted_model = fit_corpus_quality_model(spark, corpus, data_dir)
        return score_quality(corpus, fitted_model).select("doc_id", "score")

    assert_same_rows(
        fit_and_score(f"{tmp_path}/flipped", True),
        fit_and_score(f"{tmp_path}/true", False),
    )


def test_held_out_accuracy_on_sample_data(spark, inputs):
    scores = {
        row.doc_id: row for row in quality_scores(spark, inputs["large"]).collect()
    }
    assert len(scores) == len(read_corpus_rows(inputs["large"], "documents"))
    held_out = [
        row
        for row in read_corpus_rows(inputs["large"], "labels")
        if scores[row["doc_id"]].held_out
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        predictions = [
            scores[row["doc_id"]] for row in held_out if row["quality"] == quality
        ]
        assert np.mean([row.predicted == quality for row in predictions]) >= min_recall
