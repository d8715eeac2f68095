"""Steps that several corpus operators share: saving a table, slicing an order, spread joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir

# A lookup row is repeated this often so that one hot key feeds as many tasks.
SPREAD = 8


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    It is computed once, its lineage ends there, and a lost executor costs
    only the tasks that it ran.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def order_bounds(df: DataFrame, key: str, slices: int) -> list[int]:
    """Values of an integer key that cut its order into slices of about equal row counts.

    At most ``slices - 1`` values reach the driver.
    """
    cuts = ", ".join(repr(i / slices) for i in range(1, slices)) or "0.5"
    found = df.agg(F.expr(
        f"percentile_approx(`{key}`, array({cuts}), {100 * slices})")).first()[0]
    return sorted(set(found or []))


def slice_of(key: Column, bounds: list[int]) -> Column:
    """How many bounds are at most the key: a binary search; missing keys are in slice 0."""
    steps = len(bounds).bit_length()
    if not steps:
        return F.lit(0)
    padded = F.array(*[F.lit(b).cast("long") for b in bounds],
                     *[F.lit(None).cast("long")] * (2 ** steps - 1 - len(bounds)))
    halves = F.array(*[F.lit(2 ** i) for i in reversed(range(steps))])
    return F.aggregate(halves, F.lit(0), lambda at, half: F.when(
        F.get(padded, at + half - 1) <= key, at + half).otherwise(at))


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: str,
                how: str = "inner") -> DataFrame:
    """Join many rows to a lookup with one row per key, spreading each key over several tasks.

    ``by`` is a column of ``rows`` that differs among the rows of a key.
    """
    spread = rows.withColumn("_spread", F.pmod(F.xxhash64(by), F.lit(SPREAD)))
    copies = lookup.withColumn(
        "_spread", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return spread.join(copies, [key, "_spread"], how).drop("_spread")
