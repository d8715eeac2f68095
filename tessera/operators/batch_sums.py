"""Sums over all rows of what a NumPy function makes of each batch.

Iterative fits (logistic regression, clusters) need a few sums of expressions
that change with every step.  Each task adds up its batches and passes on a
single vector, the vectors are summed on Spark, and only the total reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(df: DataFrame, columns: Sequence[str], part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part(rows)`` over all batches; ``rows`` has a column for each of ``columns``.

    Missing values arrive as NaN.  An empty table gives zeros.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += part(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["at", "value"])

    parts = df.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(add, "at int, value double")
    total = np.zeros(size)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
        total[at] = value
    return total
