"""Statistical tests whose statistics are aggregated on Spark.

Counts and moments come from aggregates; only the final tail probability is
computed by a small pandas UDF over the one-row result.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import chi_square_p, t_two_sided_p


def chi_square_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson's chi-square test of independence of two columns (non-NULL rows).

    Uses sum(O^2 / E) - n over the observed cells, which equals the sum of
    (O - E)^2 / E over all r x c cells, empty ones included.
    """
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b)
    cells = rows.groupBy(a, b).agg(F.count("*").alias("o"))
    row_tot = cells.groupBy(a).agg(F.sum("o").alias("row_total"))
    col_tot = cells.groupBy(b).agg(F.sum("o").alias("col_total"))
    # Margins hold one row per distinct value, so they are joined back by key.
    joined = cells.join(row_tot, a).join(col_tot, b)
    stats = joined.agg(
        F.sum("o").alias("n"),
        # As doubles: products of counts would overflow on huge tables.
        F.sum(F.col("o").cast("double") / F.col("row_total") * F.col("o") / F.col("col_total"))
        .alias("ratio"),
        F.count_distinct(a).alias("r"),
        F.count_distinct(b).alias("c"))
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    out = stats.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.col("ratio") * F.col("n") - F.col("n")).alias("statistic"),
        F.coalesce(dof, F.lit(0)).alias("degrees_of_freedom"))
    return out.withColumn(
        "p_value",
        F.when(F.col("degrees_of_freedom") > 0,
               chi_square_p(F.col("statistic"), F.col("degrees_of_freedom").cast("double"))))


def welch_t_test(df: DataFrame, value: Column, group: Column) -> DataFrame:
    """Welch's two-sample t test of ``value`` between group 1 and group 0."""
    g1, g0 = group == 1, group == 0
    stats = df.agg(
        F.count_if(g0 & value.isNotNull()).alias("n0"),
        F.count_if(g1 & value.isNotNull()).alias("n1"),
        F.avg(F.when(g0, value)).alias("mean0"),
        F.avg(F.when(g1, value)).alias("mean1"),
        F.var_samp(F.when(g0, value)).alias("v0"),
        F.var_samp(F.when(g1, value)).alias("v1"))
    ok = (F.col("n0") >= 2) & (F.col("n1") >= 2)
    se1 = F.col("v1") / F.col("n1")
    se0 = F.col("v0") / F.col("n0")
    denom = se1 + se0
    t = F.when(ok & (denom > 0), (F.col("mean1") - F.col("mean0")) / F.sqrt(denom))
    dof = F.when(ok & (denom > 0),
                 denom * denom / (se1 * se1 / (F.col("n1") - 1) + se0 * se0 / (F.col("n0") - 1)))
    out = stats.select("n0", "n1", "mean0", "mean1", t.alias("t_statistic"),
                       dof.alias("degrees_of_freedom"))
    return out.withColumn("p_value", t_two_sided_p(F.col("t_statistic"),
                                                    F.col("degrees_of_freedom")))


def two_sample_ks(df: DataFrame, value: str, group: Column, buckets: int | None = None
                  ) -> DataFrame:
    """Kolmogorov-Smirnov statistic between the values of group 1 and group 0.

    F1(x) and F0(x) are the shares of each group's rows with value <= x; the
    statistic is the largest |F1 - F0| and ``at`` the smallest value reaching
    it.  Cumulative counts are computed without a global window: values are
    counted per distinct value, cut into ``buckets`` value ranges at
    approximate quantiles, each range gets the counts of all ranges before it
    as an offset (a table with one row per range), and running sums are taken
    within each range only.
    """
    v = F.col(value)
    if buckets is None:
        # Value ranges grow with the cluster, so no range holds a large share.
        buckets = max(64, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = df.where(v.isNotNull() & group.isin(0, 1)).select(v.alias("v"), group.alias("g"))
    splits_p = [i / buckets for i in range(1, buckets)]
    head = rows.agg(F.count_if(F.col("g") == 1).alias("n1"),
                    F.count_if(F.col("g") == 0).alias("n0"),
                    F.percentile_approx(F.col("v").cast("double"), splits_p,
                                        max(10_000, 10 * buckets))
                    .alias("splits")).first()
    n1, n0 = int(head["n1"]), int(head["n0"])
    spark = df.sparkSession
    value_type = df.schema[value].dataType.simpleString()
    if n1 == 0 or n0 == 0:
        return spark.createDataFrame(
            [(n0, n1, None, None)], f"n0 bigint, n1 bigint, ks double, at {value_type}")
    splits = sorted(set(head["splits"] or []))
    counts = rows.groupBy("v").agg(F.count_if(F.col("g") == 1).alias("c1"),
                                   F.count_if(F.col("g") == 0).alias("c0"))
    # Range of each distinct value by binary search over the split points.
    bucketizer = Bucketizer(splits=[-math.inf] + splits + [math.inf],
                            inputCol="v_double", outputCol="bucket")
    counts = (bucketizer.transform(counts.withColumn("v_double", F.col("v").cast("double")))
              .drop("v_double"))
    w_all = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("bucket").agg(F.sum("c1").alias("b1"), F.sum("c0").alias("b0"))
               .select("bucket",
                       F.coalesce(F.sum("b1").over(w_all), F.lit(0)).alias("o1"),
                       F.coalesce(F.sum("b0").over(w_all), F.lit(0)).alias("o0")))
    w_in = (Window.partitionBy("bucket").orderBy("v")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One offset row per bucket: a table bounded by ``buckets``.
    cum = (counts.join(F.broadcast(offsets), "bucket")
           .select("v", (F.col("o1") + F.sum("c1").over(w_in)).alias("s1"),
                   (F.col("o0") + F.sum("c0").over(w_in)).alias("s0")))
    gap = F.abs(F.col("s1") / F.lit(float(n1)) - F.col("s0") / F.lit(float(n0)))
    best = cum.agg(F.max(F.struct(gap.alias("gap"), (-F.col("v")).alias("neg_v"))).alias("b"))
    return best.select(F.lit(n0).cast("bigint").alias("n0"), F.lit(n1).cast("bigint").alias("n1"),
                       F.col("b.gap").alias("ks"),
                       (-F.col("b.neg_v")).cast(value_type).alias("at"))
