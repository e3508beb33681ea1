"""Logistic regression as sums over partitions, for tables of any length and a moderate number of terms.

Each Newton step is one pass: every partition adds up its log-likelihood,
gradient and curvature, Spark sums them, and only these sums, whose size
depends on the number of terms alone, reach the driver. Several models are
fitted in the same passes: with ``folds`` the model of a fold learns from all other
rows, so that every row can be scored by a model that hasn't seen it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python workers get this module's functions by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LogisticFit:
    """Weights by model and term, the intercept first; ``curvature`` is that of the penalised likelihood."""

    weights: np.ndarray
    curvature: np.ndarray


def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and curvature of each model. ``rows`` has y, fold and x."""
    models, d = weights.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((models, 1 + d + d * d))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([np.ones(batch.num_rows), batch.column("x").flatten().to_numpy().reshape(batch.num_rows, d - 1)])
            y, fold = batch.column("y").to_numpy().astype(float), batch.column("fold").to_numpy()
            for k in range(models):
                seen = fold != k
                xk, yk, z = x[seen], y[seen], x[seen] @ weights[k]
                p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
                total[k, 0] += (yk * z - np.logaddexp(0, z)).sum()
                total[k, 1:d + 1] += xk.T @ (yk - p)
                total[k, d + 1:] += (xk.T @ (xk * (p * (1 - p))[:, None])).ravel()
        at = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], names=["at", "value"])

    total = np.zeros(models * (1 + d + d * d))
    for row in rows.mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[row["at"]] = row["value"]
    total = total.reshape(models, -1)
    return total[:, 0], total[:, 1:d + 1], total[:, d + 1:].reshape(models, d, d)


def fit_logistic(rows: DataFrame, terms: int, folds: int = 0, penalty: float = 1.0, steps: int = 60) -> LogisticFit:
    """Fit ``folds`` models that leave out one fold each, and one more on all rows.

    ``rows`` has the outcome ``y`` (0 or 1), ``fold`` (0 to ``folds`` - 1) and ``x``, ``terms`` numbers without null.
    Each model maximises its log-likelihood minus half of ``penalty`` times the sum of squared weights, the
    intercept's excepted. A model whose rows all have one outcome stops at the last step, with a large intercept.
    """
    weights = np.zeros((folds + 1, terms + 1))
    ridge = penalty * np.diag([0.0] + [1.0] * terms)
    reached, base, step = np.full(folds + 1, -np.inf), weights, weights
    for _ in range(steps):
        value, slope, curvature = _sums(rows, weights)
        value = value - (weights @ ridge * weights).sum(axis=1) / 2
        newton = np.stack([np.linalg.lstsq(c + ridge, s - w @ ridge, rcond=None)[0]
                           for c, s, w in zip(curvature, slope, weights)])
        # A model that got worse returns to where it was and goes half as far.
        better = (value >= reached - 1e-9 * np.abs(value))[:, None]
        base, step = np.where(better, weights, base), np.where(better, newton, step / 2)
        reached = np.maximum(reached, value)
        if np.abs(step).max() < 1e-9 * (1 + np.abs(base).max()) or np.abs(base[:, 0]).max() > 30:
            break
        weights = base + step
    return LogisticFit(weights, curvature + ridge)


def probability(x: Column, model: Column, weights: np.ndarray) -> Column:
    """The probability of outcome 1 for the terms ``x`` under the model with this number."""
    own = F.element_at(F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in weights]), model + 1)
    z = F.aggregate(F.zip_with(F.slice(own, 2, weights.shape[1]), x, lambda a, b: a * b), F.element_at(own, 1), lambda s, v: s + v)
    return 1 / (1 + F.exp(-F.least(F.greatest(z, F.lit(-700.0)), F.lit(700.0))))
