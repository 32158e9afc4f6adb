"""Labelled rows for the trained operators, and the calibration they share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out_fold(folds: int, fold: int, doc_id: str = "doc_id") -> Column:
    """True for rows kept from training: crc32 of the id as text, modulo `folds`, is `fold`."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(True))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, held_out: Column,
                  max_rows: int) -> list[tuple[str, int]]:
    """A seeded sample of at most about `max_rows` whole labelled texts per label value."""
    known = (labels.where(~held_out & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label")))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col("_label") == value, min(1.0, max_rows / n)).otherwise(share)
    chosen = known.where(draw < share)
    # The sample is small whatever the tables hold, so the texts need no shuffle.
    rows = (documents.select("doc_id", F.col("text").alias("_text"))
            .join(F.broadcast(chosen), "doc_id").where(F.col("_text").isNotNull()).collect())
    return [(r["_text"], r["_label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["_text"]))]


class Calibration:
    """Logistic regression on standardised features with their squares and products."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, prior: np.ndarray | None = None):
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = self._expand(features)
        self.weights = np.zeros(x.shape[1])
        each = np.ones(len(labels)) if prior is None else prior
        for _ in range(50):
            p = self._sigmoid(x @ self.weights)
            slope = x.T @ (each * (p - labels)) + self.weights
            curve = (x * (each * p * (1 - p))[:, None]).T @ x + np.eye(len(self.weights))
            self.weights -= np.linalg.solve(curve, slope)

    @staticmethod
    def _sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def _expand(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.spread, -5, 5)
        k = z.shape[1]
        return np.column_stack([np.ones(len(z)), z, *(z[:, i] * z[:, j] for i in range(k) for j in range(i, k))])

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self._sigmoid(self._expand(features) @ self.weights)
