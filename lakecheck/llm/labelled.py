"""Labelled training rows and the calibration of scores to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.joins import checked_broadcast

#: Labelled documents that a classifier is fitted on, about.
MOST_TRAINING = 20_000


def held_out(modulus: int) -> Column:
    """Whether a row is kept for evaluation: the crc32 of its doc_id is divisible by ``modulus``.  False for a NULL doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, modulus: int, most: int = MOST_TRAINING) -> DataFrame:
    """(text, label) of the labelled documents that are not held out, or an even sample of about ``most`` of them.

    The sample depends on doc_ids only.  Rows with a NULL doc_id or label are left out; of contradictory labels the
    larger one counts.
    """
    chosen = labels.where(~held_out(modulus) & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = chosen.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = most / max(most, chosen.count())
    chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        checked_broadcast(chosen), "doc_id").select("text", "label")


def fit_logistic(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the probability of label 1 by value, with a little smoothing.  No rows give probability 0.5."""
    if not len(values):
        return 0.0, 0.0
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    rows = np.stack([values, np.ones(len(values))], axis=1)
    weights = np.array([0.0, np.log((ones + 1) / (len(labels) - ones + 1))])
    for _ in range(steps):
        chance = logistic(rows @ weights)
        slope = rows.T @ (chance - target) + 1e-3 * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))
