"""Logistic regression on bounded samples, and the folds that labelled rows are dealt to."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """0 to 4 by the id's CRC-32 as text.  Fold 0 is held out; a null id counts as an empty text."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS).cast("int")


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """``label_id``, ``label`` and ``fold`` of at most ``most`` labelled rows outside fold 0.

    Rows are chosen by the hash of their id, so the choice is the same in every run.
    """
    known = labels.select(F.col("doc_id").alias("label_id"), F.col(label).cast("int").alias("label"))
    known = known.where("label_id is not null and label is not null").withColumn("fold", fold(F.col("label_id")))
    return known.where("fold <> 0").orderBy(F.xxhash64("label_id")).limit(most)


def with_one(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights, the constant first, by Newton's method.  Without rows all are 0."""
    x = with_one(features)
    weights = np.zeros(x.shape[1])
    prior = np.full(x.shape[1], ridge)
    prior[0] = 1e-3
    for _ in range(steps):
        p = sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(prior)
        weights += np.linalg.solve(curve, x.T @ (labels - p) - prior * weights)
    return weights
