"""Tail probabilities of Student's t and the chi-square distribution.

Test statistics are aggregated on Spark; the p-value is the area under the
density beyond the statistic, divided by the whole area.  Both areas are
integrated numerically from the density without its constant factor, so
nothing overflows or cancels at huge degrees of freedom.  The pandas UDFs
apply this to the few rows of a test result, so results stay lazy DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)
# A density that has fallen by this factor's logarithm no longer adds to an area.
_NEGLIGIBLE = 45.0


def _area(density: Callable[[np.ndarray], np.ndarray], start: float, end: float) -> float:
    """Integral from start to end; points crowd at the end, where a density may have a corner."""
    left = (1 - _NODES) / 2
    at = end - (end - start) * left ** 4
    return float(np.sum(_WEIGHTS * density(at) * 2 * left ** 3) * (end - start))


def student_t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` (at least 1, possibly fractional) degrees of freedom.

    With t = sqrt(df) tan(angle) the density is a power of the angle's cosine.
    """
    if t is None or df is None or not np.isfinite(df) or df <= 0 or np.isnan(t):
        return None
    if np.isinf(t):
        return 0.0

    def log_cosine(angle):
        return 0.5 * np.log1p(-np.minimum(np.sin(angle) ** 2, 1 - 1e-16))

    def beyond(angle: float) -> float:
        """Area beyond an angle, relative to the density there."""
        top, fall = log_cosine(angle), _NEGLIGIBLE / (df - 1) if df > 1 else math.inf
        end = math.asin(math.sqrt(-math.expm1(2 * (top - fall))))
        return _area(lambda x: np.exp((df - 1) * (log_cosine(x) - top)), angle, end)

    start = math.atan(abs(t) / math.sqrt(df))
    return min(1.0, math.exp((df - 1) * log_cosine(start)) * beyond(start) / beyond(0.0))


def chi_square_upper(x: float | None, df: float | None) -> float | None:
    """P(X >= x) for a chi-square variable with ``df`` (at least 1) degrees of freedom.

    The density of the root of X is highest at sqrt(df - 1) and falls at least
    as fast as a normal density on both sides.
    """
    if x is None or df is None or df <= 0 or np.isnan(x):
        return None
    if x <= 0:
        return 1.0
    peak, width = math.sqrt(max(df - 1, 0.0)), math.sqrt(2 * _NEGLIGIBLE)

    def log_density(root):
        if not peak:
            return -root * root / 2
        off = (root - peak) / peak
        return peak * peak * (np.log1p(off) - off - off * off / 2)

    low, high = max(peak - width, 0.0), peak + width
    start = max(math.sqrt(x), low)
    top = log_density(max(start, peak)) if start > 0 else 0.0
    slope = start - peak * peak / start if start > peak else 0.0
    end = max(start, peak) + min(width, _NEGLIGIBLE / slope if slope > 0 else width)
    tail = _area(lambda r: np.exp(log_density(r) - top), start, end)
    return min(1.0, math.exp(top) * tail / _area(lambda r: np.exp(log_density(r)), low, high))


def _vectorise(fn, a: pd.Series, b: pd.Series) -> pd.Series:
    out = [fn(None if pd.isna(x) else float(x), None if pd.isna(y) else float(y))
           for x, y in zip(a, b)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Column version of ``student_t_two_sided``."""
    return _vectorise(student_t_two_sided, t, df)


@F.pandas_udf(T.DoubleType())
def chi_square_p(x: pd.Series, df: pd.Series) -> pd.Series:
    """Column version of ``chi_square_upper``."""
    return _vectorise(chi_square_upper, x, df)
