"""Document quality classifier using multiple-instance learning with gated attention.

Each document is a bag of passages, labelled only at the bag level. The network encodes each
passage, pools the encodings with gated attention (Ilse, Tomczak and Welling, 2018) and scores the
result. It learns which passages determine the label, so one bad passage can outweigh many good ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from lapsewatch.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    split_by_bytes,
    rebatch_by_text_size,
)
from lapsewatch.llm.fitting import Weights, bounded_sample, optimize_adam, sigmoid
from lapsewatch.llm.passages import N_FEATURES, Bags, extract_passage_features
from lapsewatch.operators.skew import repartition_small_input
from lapsewatch.session import scratch_table

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_BATCH = 128
MIN_QUALITY_SCORE = 0.5


class ForwardPass:
    """Forward pass over a batch of bags, exposing per-bag `scores` and per-passage `attention`."""

    def __init__(self, weights: Weights, bags: Bags):
        self._weights = weights
        self._inputs = bags.features
        self._bag = np.repeat(np.arange(len(bags.bounds) - 1), np.diff(bags.bounds))
        bag_starts = bags.bounds[:-1]
        self._encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self._signal = np.tanh(self._encoded @ weights["signal"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        logits = (self._signal * self._gate) @ weights["interest"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[self._bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[self._bag]
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bag_starts
        )
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean log loss with respect to the weights."""
        weights = self._weights
        encoded = self._encoded
        signal = self._signal
        gate = self._gate
        error = (self.scores - labels) / len(labels)
        weighted_error = error[self._bag] * self.attention
        grad_logits = weighted_error * (
            (encoded - self._pooled[self._bag]) @ weights["output"]
        )
        grad_gated = np.outer(grad_logits, weights["interest"])
        grad_signal = grad_gated * gate * (1 - signal**2)
        grad_gate = grad_gated * signal * gate * (1 - gate)
        grad_encoder = (1 - encoded**2) * (
            np.outer(weighted_error, weights["output"])
            + grad_signal @ weights["signal"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": self._inputs.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "signal": encoded.T @ grad_signal,
            "gate": encoded.T @ grad_gate,
            "interest": grad_logits @ (signal * gate),
            "output": error @ self._pooled,
            "output_bias": error.sum(keepdims=True),
        }


def initialize_weights(rng: np.random.Generator) -> Weights:
    """Return initial weights that give uniform attention and score every bag 0.5."""

    def init_layer(n_inputs: int, n_outputs: int) -> np.ndarray:
        return rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs))

    return {
        "encoder": init_layer(N_FEATURES, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "signal": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "interest": np.zeros(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights and the training feature means used to centre its inputs."""

    weights: Weights
    centre: np.ndarray

    def run(self, bags: Bags) -> ForwardPass:
        return ForwardPass(self.weights, Bags(bags.features - self.centre, bags.bounds))

    def judge(self, text: Column | str) -> Column:
        """Return a struct column with the text's `score` and per-passage `attention` weights."""

        def score_batch(texts: pa.Array) -> pa.Array:
            bags = extract_passage_features(texts)
            result = self.run(bags)
            attention = to_list_array(result.attention.astype(np.float32), bags.bounds)
            return pa.StructArray.from_arrays(
                [result.scores, attention], ["score", "attention"]
            )

        @arrow_udf("score double, attention array<float>")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [score_batch(texts[rows]) for rows in split_by_bytes(texts)]
            )

        return score_texts(text)


def _build_training_bags(
    examples: DataFrame, max_passages: int
) -> tuple[Bags, np.ndarray]:
    """Collect bags and labels for whole examples, up to `max_passages` passages in total."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            bags = extract_passage_features(batch["text"])
            features = to_list_array(bags.features.ravel(), bags.bounds * N_FEATURES)
            with_size = batch.drop_columns("text").append_column(
                "size", np.diff(bags.bounds)
            )
            yield with_size.append_column("features", features)

    hashed = examples.select(
        xxhash64("doc_id", "label", "text").alias("draw"), "label", "text"
    )
    schema = "draw long, label double, size long, features array<float>"
    featurized = scratch_table(
        repartition_small_input(hashed).mapInArrow(featurize, schema), "passages"
    )
    eligible = featurized.filter(col("size") <= max_passages)
    cumulative = eligible.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("total")
    )
    cutoff_hash = (
        cumulative.filter(col("total") <= max_passages).agg(F.max("draw")).first()[0]
    )
    table = eligible.filter(col("draw") <= lit(cutoff_hash)).toArrow().sort_by("draw")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, N_FEATURES)
    return (
        Bags(features, lengths_to_offsets(table["size"].to_numpy())),
        table["label"].to_numpy(),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = 8_000,
    max_passages: int = 100_000,
    steps: int = 600,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a quality classifier on the documents labelled 1 (good) or 0 (bad) in `labels`.

    At most `max_documents` labelled documents are sampled by hash, then limited to `max_passages`
    passages in total without truncating any document. Null ids and other label values are
    ignored, and multiple labels for one id are averaged. With no labelled documents, the model
    scores every text 0.5.
    """
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    raw_labels = labels.select(id_column, col(label_column).cast("double")).toDF(
        "doc_id", "label"
    )
    doc_labels = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample = bounded_sample(
        doc_labels.join(texts, "doc_id", "left_semi"), "doc_id", max_documents
    )
    bags, targets = _build_training_bags(
        texts.join(broadcast(sample), "doc_id"), max_passages
    )

    rng = np.random.default_rng(seed)
    initial_weights = initialize_weights(rng)
    if not len(targets):
        return QualityModel(initial_weights, np.zeros(N_FEATURES))
    feature_means = bags.features.mean(axis=0, dtype=np.float64)

    def compute_gradient(weights: Weights) -> Weights:
        batch_idx = rng.integers(len(targets), size=BAGS_PER_BATCH)
        return (
            QualityModel(weights, feature_means)
            .run(bags.take(batch_idx))
            .gradient(targets[batch_idx])
        )

    return QualityModel(
        optimize_adam(initial_weights, compute_gradient, steps, rate=0.03, decay=1e-4),
        feature_means,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, full-text `score` from 0 to 1, and per-passage `attention`.

    Null text is scored as empty text. Every row is scored, including duplicates and rows with a
    null id. Other columns are not read, and empty input produces an empty result.
    """
    texts = repartition_small_input(
        docs.select(id_column, text_column).toDF("doc_id", "text")
    )
    return texts.select("doc_id", model.judge("text").alias("result")).select(
        "doc_id", "result.*"
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_QUALITY_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score at least `min_score`, with all columns unchanged."""
    return repartition_small_input(docs).filter(
        model.judge(text_column)["score"] >= min_score
    )
