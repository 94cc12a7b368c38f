"""Shared training utilities for the package's small classifiers: stratified sampling and logistic regression."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit

from stratavec.functions.draws import seeded_hash, hash_to_uniform


def sample_per_label(
    examples: DataFrame, label_counts: Mapping[str | int, int], limit: int, seed: int
) -> DataFrame:
    """Sample at most `limit` distinct rows per `label`, adding their uniform sampling key as the `draw` column.

    `label_counts` maps each label to its row count. Each label is downsampled by row hash before the shuffle, so no
    task ranks many more than `limit` rows.
    """
    oversample_size = limit + 4 * math.sqrt(limit)
    fractions = create_map(
        *(
            lit(value)
            for label, count in label_counts.items()
            for value in (label, oversample_size / count)
        )
    )
    hashed = examples.withColumn(
        "draw", expr(hash_to_uniform(seeded_hash(seed, "examples", *examples.columns)))
    )
    downsampled = hashed.filter(col("draw") < fractions[col("label")]).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        downsampled.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, pull: float
) -> np.ndarray:
    """Fit logistic regression weights to `targets` in [0, 1], using Newton's method with backtracking.

    The weights are L2-regularised towards `prior`, with `pull` as the regularisation strength.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(np.logaddexp(0, logits) - targets * logits) + pull / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = prior
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + pull * (weights - prior)
        step = np.linalg.solve(
            (features.T * (probs * (1 - probs))) @ features + pull * np.eye(len(prior)),
            gradient,
        )
        previous_loss = loss(weights)
        while loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - loss(weights) < 1e-9:
            return weights
