"""Principal components of standardised columns.

The correlation matrix of the columns comes from one aggregate of means and
sample covariances (the same stable moments the least-squares fit uses); its
eigen decomposition is a k x k problem solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tessera.operators.linear import moments, numeric_terms


def principal_components(spark: SparkSession, df: DataFrame, columns: Sequence[str],
                         k: int = 2) -> DataFrame:
    """Loadings of the first ``k`` components of the standardised columns.

    Each eigenvector has unit length and its entry of largest absolute value
    positive; ``explained_variance_ratio`` is its eigenvalue over the number
    of columns (the trace of a correlation matrix).
    """
    columns = list(columns)
    terms = numeric_terms(columns[1:])
    m = moments(df, terms, columns[0])
    cov = m["cov"]
    # moments() puts the first column last; restore the column order.
    order = list(range(len(columns) - 1, len(columns))) + list(range(len(columns) - 1))
    cov = cov[np.ix_(order, order)]
    sd = np.sqrt(np.diag(cov))
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = cov / np.outer(sd, sd)
    corr = np.nan_to_num(corr)
    values, vectors = np.linalg.eigh(corr)
    top = np.argsort(values)[::-1][:k]
    rows = []
    for comp, idx in enumerate(top, start=1):
        vec = vectors[:, idx]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        ratio = float(values[idx] / len(columns))
        for name, loading in zip(columns, vec):
            rows.append((comp, name, float(loading), ratio))
    return spark.createDataFrame(
        rows, "component int, column_name string, loading double, explained_variance_ratio double")
