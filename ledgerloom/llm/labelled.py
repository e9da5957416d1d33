"""Labelled documents: which of them a model may learn from, and their texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labels up to this many rows (about 20 bytes each) are sent to every task; more are joined by shuffle.
BROADCAST_LABELS = 1_000_000


def fold(doc_id: Column) -> Column:
    """0 to 14 from the CRC-32 of the id as text; those with remainder 1 by three are held out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(15)).cast("int")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(fold(doc_id) % 3 == 1, F.lit(False))


def learning_rows(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, text, label, fold) of the documents with a label of 0 or 1 that aren't held out."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.withColumn("fold", fold(F.col("doc_id")))
    if known.count() <= BROADCAST_LABELS:
        known = F.broadcast(known)
    return docs.select("doc_id", "text").join(known, "doc_id")


def fit_logistic(x, y, l2: float = 1e-3, steps: int = 50):
    """Weights (bias last) of a logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + l2 * np.eye(len(w)), x.T @ (p - y) + l2 * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w
