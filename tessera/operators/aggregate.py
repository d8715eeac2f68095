"""Aggregation operators: modes, column totals, rollups, top-k and cross tabs.

All of them are expressed with grouping and aggregate expressions, so Spark
aggregates partially on each partition before shuffling and a hot key never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.missing import present, present_sql, string_sql


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value of each column, ties to the smallest value.

    Values are counted per (column, value) with map-side pre-aggregation, then
    the winner per column is the minimum of (-count, value), an ordinary
    partial aggregate.  Output: column_name, mode, frequency (0 and NULL mode
    for a column with no value).  Values are compared as text.
    """
    columns = list(columns)
    long_df = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
               .unpivot([], columns, "column_name", "value")
               .where(F.col("value").isNotNull()))
    counted = long_df.groupBy("column_name", "value").agg(F.count("*").alias("frequency"))
    best = (counted.groupBy("column_name")
            .agg(F.min(F.struct((-F.col("frequency")).alias("neg"), F.col("value")))
                 .alias("best"))
            .select("column_name", F.col("best.value").alias("mode"),
                    (-F.col("best.neg")).alias("frequency")))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            "column_name string, position int")
    return (F.broadcast(names).join(best, "column_name", "left")
            .select("column_name", "mode",
                    F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
                    "position"))


def modes_dict(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Modes as a small driver-side mapping, one entry per column."""
    return {r["column_name"]: r["mode"] for r in column_modes(df, columns).collect()}


def unpivot_aggregate_sql(df: DataFrame, entries: list[str]) -> DataFrame:
    """Run one global aggregate whose result is a list of structs, one per row.

    Lets a single pass compute a statistic for many columns while the output
    stays a long table (one row per column) without a driver round trip.  The
    structs are SQL ``named_struct`` text: profiles of wide tables hold
    hundreds of expressions, which as text reach Spark in one call rather than
    one call per operator.
    """
    return df.selectExpr(f"array({', '.join(entries)}) AS rows").selectExpr("inline(rows)")


def named_struct_sql(fields: list[tuple[str, str]]) -> str:
    """SQL text of a struct with the given (field name, SQL expression) pairs."""
    return "named_struct(" + ", ".join(f"{string_sql(n)}, {e}" for n, e in fields) + ")"


def column_sums(df: DataFrame, columns: Sequence[str], value_name: str = "col_sums") -> DataFrame:
    """Sum of the present values of each column, one row per column."""
    return unpivot_aggregate_sql(df, [
        named_struct_sql([("column_name", string_sql(c)),
                          (value_name, f"sum({present_sql(df, c)})")])
        for c in columns])


def append_totals(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The rows followed by one total row per column, flagged by ``is_total``."""
    body = df.select(F.col(key), *[F.col(c) for c in columns],
                     F.lit(False).alias("is_total"))
    totals = df.agg(*[F.sum(present(df, c)).cast(df.schema[c].dataType).alias(c)
                      for c in columns])
    totals = totals.select(F.lit(None).cast(df.schema[key].dataType).alias(key),
                           *[F.col(c) for c in columns], F.lit(True).alias("is_total"))
    return body.unionByName(totals)


def rollup_mean(df: DataFrame, keys: Sequence[str], value: str,
                out: str = "avg_value") -> DataFrame:
    """Mean of ``value`` at every rollup level of ``keys``.

    ``grouping_level`` is Spark's grouping id, so a NULL key and a subtotal are
    told apart: 0 for full keys, 1 for the first key alone, 3 for the total
    (with two keys).
    """
    return (df.rollup(*keys)
            .agg(F.avg(present(df, value)).alias(out),
                 F.grouping_id().cast("int").alias("grouping_level"))
            .select(*keys, "grouping_level", out))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps only k rows, so the final step sees at most k rows per
    partition.  The row numbers are added over those k rows only.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_name, F.row_number().over(w))


def counts_by_values(df: DataFrame, key: str, pivot: str,
                     values: dict[str, str], other: str) -> DataFrame:
    """Cross tab: one row per ``key``, a count column per listed pivot value.

    Conditional counts in one aggregation (what ``pivot`` with explicit values
    compiles to), plus a column counting every other pivot value.
    """
    listed = F.col(pivot).isin(list(values.values()))
    aggs = [F.count_if(F.col(pivot) == v).alias(name) for name, v in values.items()]
    aggs.append(F.count_if(~listed | F.col(pivot).isNull()).alias(other))
    return df.groupBy(key).agg(*aggs)
