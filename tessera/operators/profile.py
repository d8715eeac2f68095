"""Profiling operators: shapes, column profiles, missing counts, summaries, histograms.

Each profile is one aggregate over the table (per table), so a table is
scanned once whatever the number of columns; results are long tables with one
row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.missing import is_floating, missing_sql, present, present_sql, quoted, string_sql
from tessera.operators.aggregate import named_struct_sql, unpivot_aggregate_sql


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Rows (repeats included) and schema columns of one table."""
    return df.agg(F.lit(table_name).alias("table_name"),
                  F.count("*").alias("n_rows"),
                  F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _as_text(field: T.StructField) -> Column:
    """A column's values as text, equal only for equal values."""
    value = F.col(quoted(field.name))
    if is_floating(field.dataType):
        value = value + F.lit(0.0)  # minus zero equals zero
    elif isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def column_profiles(df: DataFrame, table_name: str) -> DataFrame:
    """Position, type, non-NULL count and distinct count of every column.

    NaN counts as a value, and all NaN values count as one distinct value.
    Every value becomes a row of its own with its column's position, and equal
    ones are counted where they lie before anything is shuffled.
    """
    fields = list(enumerate(df.schema.fields, start=1))
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), _as_text(f).alias("value")) for i, f in fields])))
    counts = (values.where("value is not null").groupBy("position", "value").agg(F.count("*").alias("n"))
              .groupBy("position").agg(F.sum("n").alias("non_null"), F.count("*").alias("distinct_values")))
    columns = df.sparkSession.createDataFrame(
        [(table_name, f.name, i, f.dataType.simpleString()) for i, f in fields],
        "table_name string, column_name string, position int, data_type string")
    return columns.join(counts, "position", "left").select(
        "table_name", "column_name", "position", "data_type",
        F.coalesce("non_null", F.lit(0)).alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))


def missing_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Rows where each column is missing (NULL, or NaN for floating point)."""
    entries = []
    for field in df.schema.fields:
        parts = []
        if table_name is not None:
            parts.append(("table_name", string_sql(table_name)))
        parts += [("column_name", string_sql(field.name)),
                  ("missing", f"count_if({missing_sql(df, field.name)})")]
        entries.append(named_struct_sql(parts))
    return unpivot_aggregate_sql(df, entries)


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, minimum and maximum of each column, as doubles."""
    entries = []
    for c in columns:
        v = present_sql(df, c)
        entries.append(named_struct_sql([
            ("column_name", string_sql(c)),
            ("n", f"count({v})"),
            ("mean", f"avg({v})"),
            ("stddev", f"stddev_samp({v})"),
            ("min", f"min({v})"),
            ("max", f"max({v})")]))
    return unpivot_aggregate_sql(df, entries)


def equal_width_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts and centres of ``bins`` equal-width bins over the present values.

    With lo and hi the minimum and maximum and w = (hi - lo) / bins, bin i
    holds lo + i w < x <= lo + (i + 1) w; bin 0 also holds lo, and a constant
    column puts everything in bin 0.  The two bounds come from one aggregate;
    the bin of a value is then the number of inner bin edges below it, a plain
    column expression, and every bin is reported, empty ones included.
    """
    spark = df.sparkSession
    values = df.select(present(df, column).cast("double").alias("x")).where("x IS NOT NULL")
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("centroid"),
                           F.lit(0).cast("bigint").alias("counts"))
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(1, bins)]
    bin_of = sum((F.col("x") > F.lit(e)).cast("int") for e in edges) if edges else F.lit(0)
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count("*").alias("counts"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") + 0.5) * F.lit(width)).alias("centroid"),
                    F.coalesce("counts", F.lit(0)).cast("bigint").alias("counts")))
