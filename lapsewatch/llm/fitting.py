"""Shared training utilities for the small models: bounded sampling and an Adam optimizer."""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

Weights = Mapping[str, np.ndarray]


def bounded_sample(df: DataFrame, key_column: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows, selected and ordered by a hash of `key_column`.

    All rows are returned if there are at most `max_rows`. The sample does not depend on the
    partitioning, and only about `2 * max_rows` rows are sorted.
    """
    sample_hash = xxhash64(lit("sample"), key_column)
    prefilter = pmod(sample_hash, lit(max(df.count(), 1))) < 2 * max_rows
    return df.filter(prefilter).orderBy(sample_hash).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def optimize_adam(
    initial_weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    rate: float,
    decay: float,
) -> Weights:
    """Run Adam with L2 penalty `decay` and a learning rate falling linearly from `rate` to 0."""
    weights = {name: values.copy() for name, values in initial_weights.items()}
    first_moments = {
        name: np.zeros_like(values) for name, values in initial_weights.items()
    }
    second_moments = {
        name: np.zeros_like(values) for name, values in initial_weights.items()
    }
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            grad = grad + decay * weights[name]
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.001 * (grad**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
