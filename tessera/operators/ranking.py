"""Exact ranks and running totals of whole tables and of hot groups.

A window over a whole table, or over a group that holds a third of it, runs in
one task.  Here the rows are cut into ranges of their order first.  Each range
is summed on its own, and starts from the total of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_work_dir


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str], totals: Mapping[str, str]) -> DataFrame:
    """Add, for each ``name: amount`` of ``totals``, the sum of ``amount`` over the rows of the same group up to this one.

    Groups are equal values of ``by`` (none: the whole table), missing ones
    included; rows are in ascending order of ``order``.  Rows that are equal in
    both follow each other in any order.  The ranges are written below the
    shared checkpoint folder, so that a lost executor cannot shift them.
    """
    spark = df.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_work_dir(spark, "ranges")
    (df.repartitionByRange(width, *by, *order).withColumn("_range", F.spark_partition_id())
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*by, "_range").agg(*[F.sum(a).alias(f"_sum_{n}") for n, a in totals.items()]).select(
        *[F.col(c).alias(f"_of_{c}") for c in by], F.col("_range").alias("_from"),
        *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_start_{n}") for n in totals])
    within = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("_range") == F.col("_from")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return rows.withColumns({n: F.sum(a).over(within) for n, a in totals.items()}).join(starts, same).select(
        *df.columns, *[(F.col(n) + F.col(f"_start_{n}")).alias(n) for n in totals])


def medians(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """The number of values of each group and their lower median, an observed value.

    ``value`` must be present.  Equal values are counted before anything is
    sorted, so neither a hot group nor a hot value lands in one task.
    """
    counts = df.groupBy(*by, value).agg(F.count("*").alias("_n"))
    ranked = running_totals(counts, by, [value], {"_up_to": "_n"})
    sizes = counts.groupBy(*by).agg(F.sum("_n").alias("n"))
    of = [F.col(f"_key_{c}").eqNullSafe(F.col(c)) for c in by]
    sizes = sizes.select(*[F.col(c).alias(f"_key_{c}") for c in by], "n")
    return (ranked.join(sizes, of).where(F.col("_up_to") >= F.ceil(F.col("n") / 2))
            .groupBy(*by).agg(F.max("n").alias("n"), F.min(value).alias("median")))


def average_ranks(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``by``, ``value``, ``ties`` and ``rank`` of each distinct value: ties get the mean of their ranks."""
    counts = df.groupBy(*by, value).agg(F.count("*").alias("ties"))
    ranked = running_totals(counts, by, [value], {"_up_to": "ties"})
    return ranked.select(*by, value, "ties", (F.col("_up_to") - (F.col("ties") - 1) / 2).alias("rank"))
