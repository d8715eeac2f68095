"""Keyed pseudo-random numbers for reproducible samples and splits.

Spark's seeded samplers draw per partition, so the same seed can keep other
rows after a repartition.  A keyed uniform depends only on the seed and the
row's key: u = (first 8 hex digits of md5('<seed>:<key>')) / 2^32.  Repeats of
a row share their key and hence their fate, and the result does not depend on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) determined by the seed and the key's decimal text."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2 ** 32))
