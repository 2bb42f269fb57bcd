"""Bounded samples of labelled documents, and calibration of raw scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample(labels: DataFrame, per_class: int, salt: int = 0) -> DataFrame:
    """At most `per_class` rows of each label 0 and 1, chosen by a hash of the id: columns `id`, `label`.

    `labels` has these columns; rows with a null in either, or another label, are left out.
    """
    usable = labels.where("id is not null and label in (0, 1)")
    parts = [usable.where(F.col("label") == k).orderBy(F.xxhash64("id", F.lit(salt)), "id").limit(per_class) for k in (0, 1)]
    return parts[0].union(parts[1])


def class_sizes(labels: DataFrame) -> tuple[int, int]:
    counts = {r["label"]: r["count"] for r in labels.where("id is not null and label in (0, 1)").groupBy("label").count().collect()}
    return counts.get(0, 0), counts.get(1, 0)


@dataclass
class Calibration:
    """Probability of label 1 from a raw score: 1 / (1 + exp(-(slope * score + offset)))."""

    slope: float
    offset: float

    def __call__(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -500, 500)))

    @classmethod
    def fit(cls, score: np.ndarray, label: np.ndarray, sizes: tuple[int, int]) -> Calibration:
        """Logistic regression; `sizes` are the classes' sizes where the sample comes from, which the result reflects.

        With one class only, or none, the score says nothing and the result is the share of label 1 (or one half).
        """
        n = np.array([(label == 0).sum(), (label == 1).sum()])
        if not n.all():
            share = (sizes[1] + 1) / (sum(sizes) + 2)
            return cls(0.0, float(np.log(share / (1 - share))))
        weight = (np.array(sizes) / n / sum(sizes))[label]
        x = np.stack([score, np.ones(len(score))], axis=1)
        b = np.zeros(2)
        ridge = np.diag([1e-6, 1e-9])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (label - p)) - ridge @ b)
            b += np.clip(step, -10, 10)
            if np.abs(step).max() < 1e-9:
                break
        return cls(float(b[0]), float(b[1]))
