"""Shared classifier training utilities: bounded label sampling and logistic regression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.functions.numbers import uniform_draw
from tabvote.session import stage_to_parquet

_NEWTON_STEPS = 25
_TOLERANCE = 1e-6


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, after dropping null IDs and non-0/1 labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_labelled_rows(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled IDs by hash and return their rows with ``label`` added.

    The sampled labels are broadcast to avoid shuffling the full rows.
    """
    matched_labels = clean_labels(labels).join(
        df.select("doc_id").distinct(), "doc_id", "semi"
    )
    matched_labels = stage_to_parquet(matched_labels, "labelled-ids")
    # Downsample to about 2 * max_rows first so the final top-k stays small for any task count.
    sample_key = uniform_draw(F.col("doc_id"), 0)
    fraction = (2 * max_rows + 100) / max(1, matched_labels.count())
    sampled_labels = (
        matched_labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return df.join(F.broadcast(stage_to_parquet(sampled_labels, "labels")), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class LinearModel(NamedTuple):
    """A linear model that maps features to log odds."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    sample_weights: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit ridge logistic regression with damped Newton steps. Empty input gives zero log odds."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 0.01)

    def loss(theta: np.ndarray) -> float:
        logits = design @ theta
        log_losses = np.logaddexp(0, logits) - labels * logits
        return np.sum(sample_weights * log_losses) + penalty @ theta**2 / 2

    theta = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ theta)
        gradient = design.T @ (sample_weights * (probs - labels)) + penalty * theta
        weighted_design = (
            design * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < _TOLERANCE:
            break
        current_loss = loss(theta)
        while loss(theta - step) > current_loss:
            step /= 2
        theta -= step
    return LinearModel(theta[:-1], float(theta[-1]))
