"""Samples and splits.

Keyed samples decide each row from its key and a seed alone (see
``tessera.functions.keyed``), so they are reproducible across runs,
repartitions and retried tasks, and copies of a row share their fate.
Spark's own Bernoulli sampler is offered for when only the size matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keyed import keyed_uniform


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose keyed uniform is below ``fraction``."""
    return df.where(keyed_uniform(F.col(key), seed) < F.lit(fraction))


def keyed_split_label(key: Column, weights: Sequence[float], labels: Sequence[str],
                      seed: int) -> Column:
    """The label of the weight range the row's keyed uniform falls in."""
    total = float(sum(weights))
    u = keyed_uniform(key, seed)
    bound, expr = 0.0, None
    for w, label in zip(weights[:-1], labels[:-1]):
        bound += w / total
        expr = (F.when(u < F.lit(bound), F.lit(label)) if expr is None
                else expr.when(u < F.lit(bound), F.lit(label)))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)


def keyed_split(df: DataFrame, key: str, weights: Sequence[float], seed: int
                ) -> list[DataFrame]:
    """Disjoint parts covering every row, one per weight, decided by key."""
    labels = [str(i) for i in range(len(weights))]
    tagged = df.withColumn("_part", keyed_split_label(F.col(key), weights, labels, seed))
    return [tagged.where(F.col("_part") == lab).drop("_part") for lab in labels]


def keyed_stratified_sample(df: DataFrame, stratum: Column, fractions: dict[str, float],
                            key: str, seed: int) -> DataFrame:
    """Within each listed stratum keep rows whose keyed uniform is below its
    fraction; rows of other strata (NULL included) are dropped."""
    u = keyed_uniform(F.col(key), seed)
    fraction = None
    for value, f in fractions.items():
        fraction = (F.when(stratum == F.lit(value), F.lit(f)) if fraction is None
                    else fraction.when(stratum == F.lit(value), F.lit(f)))
    return df.where(fraction.isNotNull() & (u < fraction))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Spark's seeded sample without replacement; its size is approximate."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
