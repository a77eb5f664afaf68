"""Bounded samples of labelled texts, for the classifiers that are fitted here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import part_of_five, text_or_empty

#: Labelled texts taken of each class.
PER_CLASS = 1_500


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, their labels (0 or 1) and weights that restore the classes' shares.

    At most ``per_class`` ids of each class are drawn, evenly by a hash of
    the id, of those outside the held-out fifth; repeated and contradictory
    labels count once. Each gives one whole text.
    """
    known = (
        labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (part_of_five("doc_id") != 0))
        .groupBy("doc_id").agg(F.max(label).alias("label"))
    )
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return [], np.zeros(0), np.zeros(0)
    drawn = [known.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in sorted(sizes)]
    drawn = drawn[0].union(drawn[1]) if len(drawn) > 1 else drawn[0]
    rows = (
        docs.select("doc_id", text_or_empty("text").alias("text"))
        .join(F.broadcast(drawn), "doc_id")
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    )
    y = np.array([r.label for r in rows], float)
    taken = {k: max(1, int((y == k).sum())) for k in sizes}
    weights = np.array([sizes[r.label] / taken[r.label] for r in rows])
    return [r.text for r in rows], y, weights * len(rows) / max(1e-9, weights.sum())


def logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 0.01, steps: int = 40) -> np.ndarray:
    """Weights of a ridge logistic regression (the last one is the constant), by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    scale = np.r_[np.maximum(x[:, :-1].std(0), 1e-9), 1.0] if len(x) else np.ones(x.shape[1])
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x @ w)
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(bend, x.T @ (weights * (y - p)) - ridge * w), -5, 5)
    return w / scale


def probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


__all__ = ["PER_CLASS", "labelled_sample", "logistic", "probability"]
