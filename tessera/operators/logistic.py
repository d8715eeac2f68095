"""Logistic regression by reweighted least squares.

Every step is one pass over the rows for the gradient and the curvature of the
likelihood, k values and k x k values for k terms; the step itself is solved
on the driver.  No penalty is applied, and the curvature at the maximum gives
the standard errors.  Columns are standardised inside, so their units don't
matter.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.batch_sums import summed
from tessera.operators.linear import INTERCEPT

MOST_STEPS = 40
CONVERGED = 1e-10
# Standardised coefficients beyond this only occur where classes can be told apart without error.
LARGEST = 200.0


@dataclass(frozen=True)
class LogisticFit:
    """Intercept and coefficients in the columns' own units; ``finite`` tells whether a unique maximum was found."""

    columns: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    means: tuple[float, ...]
    covariance: np.ndarray | None
    finite: bool

    def probability(self) -> Column:
        """The probability of class 1, as a column expression; a missing value counts as its column's mean."""
        score = F.lit(self.intercept)
        for name, b, mean in zip(self.columns, self.coefficients, self.means):
            score = score + F.lit(b) * F.coalesce(F.col(name).cast("double"), F.lit(mean))
        return 1 / (1 + F.exp(-score))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write what scoring needs as a one-line text table in a new folder."""
        text = json.dumps({"columns": self.columns, "intercept": self.intercept, "coefficients": self.coefficients,
                           "means": self.means, "finite": self.finite})
        spark.createDataFrame([(text,)], "model string").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> LogisticFit:
        """A saved model; it scores, but has no standard errors."""
        kept = json.loads(spark.read.text(path).first()[0])
        return LogisticFit(tuple(kept["columns"]), kept["intercept"], tuple(kept["coefficients"]),
                           tuple(kept["means"]), None, kept["finite"])


def _at(rows: np.ndarray, weights: np.ndarray, means: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Log-likelihood, gradient and curvature of some rows; the last column is the class."""
    x = np.column_stack([np.ones(len(rows)), np.nan_to_num((rows[:, :-1] - means) / scales)])
    score, truth = x @ weights, rows[:, -1]
    p = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
    likelihood = (truth * score - np.logaddexp(0, score)).sum()
    return np.concatenate([[likelihood], x.T @ (truth - p), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def fit_logistic(df: DataFrame, columns: Sequence[str], label: str) -> LogisticFit:
    """Maximum-likelihood fit, with intercept, of ``label`` (0 or 1) on ``columns``.

    A missing predictor counts as its column's mean; rows without a label must
    be left out before.  Where no unique finite maximum exists (one class only,
    classes that a plane separates, columns that depend on each other), the
    last step is returned, without standard errors.
    """
    k = len(columns) + 1
    first = df.agg(*[f(F.col(c).cast("double")) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    means = np.array([v or 0.0 for v in first[::2]])
    deviations = np.array([v or 0.0 for v in first[1::2]])
    scales = np.where(deviations > 0, deviations, 1.0)

    def look(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        total = summed(df, [*columns, label], lambda rows: _at(rows, weights, means, scales), 1 + k + k * k)
        return float(total[0]), total[1:k + 1], total[k + 1:].reshape(k, k)

    weights, reached, finite = np.zeros(k), False, bool((deviations > 0).all())
    likelihood, gradient, curvature = look(weights)
    for _ in range(MOST_STEPS):
        step = np.linalg.pinv(curvature, rcond=1e-12, hermitian=True) @ gradient
        reached = bool(np.abs(step).max() < CONVERGED * (1 + np.abs(weights).max()))
        if reached or np.abs(weights).max() > LARGEST:
            break
        for _ in range(30):  # a full step may overshoot far from the maximum
            found = look(weights + step)
            if found[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step = step / 2
        weights, (likelihood, gradient, curvature) = weights + step, found
    rank = np.linalg.matrix_rank(curvature, tol=1e-10 * curvature.max(), hermitian=True)
    finite = finite and reached and bool(rank == k)
    # From standardised columns back to their own units.
    back = np.diag(np.concatenate([[1.0], 1 / scales]))
    back[0, 1:] = -means / scales
    own = back @ weights
    covariance = back @ np.linalg.inv(curvature) @ back.T if finite else None
    return LogisticFit(tuple(columns), float(own[0]), tuple(map(float, own[1:])), tuple(map(float, means)),
                       covariance, finite)


def logistic_table(spark: SparkSession, model: LogisticFit) -> DataFrame:
    """Estimate, standard error, z, two-sided p and odds ratio of every term; errors are NULL without a unique fit."""
    rows = []
    for i, (term, estimate) in enumerate(zip((INTERCEPT, *model.columns), (model.intercept, *model.coefficients))):
        error = math.sqrt(model.covariance[i, i]) if model.finite else None
        z = estimate / error if error else None
        p = math.erfc(abs(z) / math.sqrt(2)) if z is not None else None
        rows.append((term, estimate, error, z, p, math.exp(min(estimate, 700.0))))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, "
                                 "p_value double, odds_ratio double")
