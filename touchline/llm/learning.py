"""Training data sampling, the holdout split and a small optimizer for the document classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import text_bytes

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the held-out test fold. Null ids are never held out."""
    return F.expr(f"crc32(binary(string(doc_id))) % {NUM_FOLDS} <=> 0")


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select `doc_id` and `label_col` (aliased to `label`), excluding the held-out fold."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` rows of `doc_id`, `label` and binary `text` by id hash.

    Only labels 0 and 1 are used, and ids with conflicting labels are dropped. Ids with several texts use `max(text)`.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sampled_labels = (
        label_ranges.filter("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", text_bytes(docs["text"]).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 150,
) -> np.ndarray:
    """Return the point that minimizes `objective`, using BFGS. `objective` must return (value, gradient)."""
    x, (loss, grad) = x0, objective(x0)
    inv_hessian = np.eye(len(x0)) / max(1.0, np.linalg.norm(grad))
    for _ in range(max_steps):
        step = -inv_hessian @ grad
        while (trial := objective(x + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
            if np.abs(step).max() < 1e-10:
                return x
        improvement = loss - trial[0]
        grad_delta = trial[1] - grad
        x, (loss, grad) = x + step, trial
        if improvement <= 1e-7 * max(1.0, abs(loss)):
            break
        if (curvature := step @ grad_delta) > 0:
            correction = np.eye(len(x0)) - np.outer(step, grad_delta) / curvature
            inv_hessian = (
                correction @ inv_hessian @ correction.T
                + np.outer(step, step) / curvature
            )
    return x
