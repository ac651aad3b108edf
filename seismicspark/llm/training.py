"""Shared training utilities for the text classifiers: holdout split, bounded sampling, and logistic regression."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.llm.documents import text_or_empty
from seismicspark.session import materialize, materialize_measured

NUM_FOLDS = 5

_SHINGLE_WORDS, _MIN_HASHES = 5, 3


def is_held_out() -> Column:
    """Return true for the 20% of ids held out for model evaluation, and false for all others, including null."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


@dataclass(frozen=True)
class TrainingExamples:
    """Materialized rows (`doc_id`, `text`, `label`) with the counts of negative (0) and positive (1) labels."""

    rows: DataFrame
    negatives: int
    positives: int


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> TrainingExamples:
    """Uniformly sample up to `max_examples` ids from `labels` (`doc_id`, `label`) and join their full texts.

    Labels other than 0 and 1 are ignored, as are null or unknown ids. Duplicate labels are resolved by majority vote,
    with ties going to 1, and duplicate texts for an id by taking the maximum. Only the sampled texts are shuffled.

    Exact and near duplicates with the same label are approximately deduplicated. Otherwise, incidental words in a
    heavily duplicated text would appear predictive of its class.
    """
    majority_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.expr("int(avg(label) >= 0.5) AS label"))
    )
    matched_labels = majority_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = texts.groupBy("doc_id", "label").agg(
        F.max(text_or_empty()).alias("text")
    )
    class_counts = F.expr("(count_if(label = 0), count_if(label = 1))")
    rows, (negatives, positives) = materialize_measured(
        _deduplicate_examples(examples), class_counts
    )
    return TrainingExamples(rows, negatives, positives)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep only examples that have the smallest id in each of their (label, MinHash value) buckets."""
    shingled = examples.withColumn("words", F.split("text", " ")).withColumn(
        "shingles",
        F.expr(
            f"transform(words, (word, at) -> xxhash64(slice(words, at + 1, {_SHINGLE_WORDS})))"
        ),
    )
    minhash_exprs = [
        f"array_min(transform(shingles, hash -> xxhash64(hash, {seed})))"
        for seed in range(_MIN_HASHES)
    ]
    with_signatures = materialize(
        shingled.selectExpr(
            *examples.columns, f"array({', '.join(minhash_exprs)}) AS sketch"
        )
    )
    bucket_members = with_signatures.select(
        "doc_id", "label", F.explode("sketch").alias("hash")
    )
    bucket_min_ids = bucket_members.groupBy("label", "hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id").count().filter(F.col("count") == _MIN_HASHES)
    )
    return with_signatures.drop("sketch").join(
        F.broadcast(canonical_ids), "doc_id", "left_semi"
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def affine(self, weights: np.ndarray) -> np.ndarray:
        """Compute `X @ weights[:-1] + weights[-1]`, where the last weight is the intercept."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])
            + weights[-1]
        )

    def transposed(self, vector: np.ndarray) -> np.ndarray:
        """Apply the adjoint of `affine`: compute `X.T @ vector` and append the sum of `vector`."""
        return np.append(
            np.bincount(self.columns, self.values * vector[self.rows], self.shape[1]),
            vector.sum(),
        )


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression with Newton's method and return the weights and intercept.

    Minimizes the log loss, weighted per row by `sample_weight`, plus `penalty` / 2 times the sum of squared weights.
    `targets` must be in [0, 1] and must not be all 0 or all 1.
    """
    penalties = np.append(np.full(features.shape[1], penalty), 0.0)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features.affine(weights)
        return (
            np.sum(sample_weight * (np.logaddexp(0.0, log_odds) - targets * log_odds))
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(len(penalties))
    while True:
        probabilities = sigmoid(features.affine(weights))
        gradient = (
            features.transposed(sample_weight * (probabilities - targets))
            + penalties * weights
        )
        curvature = sample_weight * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: features.transposed(curvature * features.affine(v))
            + penalties * v,
            gradient,
        )
        if gradient @ step <= 1e-9 * len(targets):
            return weights[:-1], float(weights[-1])
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss - 1e-4 * gradient @ step:
            step /= 2
        weights = weights - step


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system with the conjugate gradient method, to a relative residual of 1%."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 1e-4 * rhs @ rhs:
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
