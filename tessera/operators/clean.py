"""Cleaning: outlier fences, constant fills and learned imputation.

Steps that learn values (fences, means, medians, modes) are split into a
``fit_*`` function, which runs aggregates over the table it is given and
returns a small mapping with one entry per column, and an ``apply_*`` /
``fill_*`` function, which is a pure projection with those values as
literals.  Values can therefore be learned on one table (say training rows)
and applied to another, and applying them costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.missing import (double_sql, missing_sql, present, present_sql,
                                       string_sql)
from tessera.operators.aggregate import modes_dict, named_struct_sql, unpivot_aggregate_sql
from tessera.operators.quantiles import interpolated_quantiles, lower_medians


@dataclass(frozen=True)
class Fence:
    """Quartiles of a column and the bounds outside which values are blanked."""

    column: str
    n: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None


def fit_fences(df: DataFrame, columns: Sequence[str], k: float = 1.0) -> dict[str, Fence]:
    """Fences q1 - k*IQR and q3 + k*IQR from exact interpolated quartiles."""
    quartiles = interpolated_quantiles(df, columns, [0.25, 0.75])
    fences = {}
    for c in columns:
        n, (q1, q3) = quartiles[c]
        if q1 is None:
            fences[c] = Fence(c, n, None, None, None, None)
        else:
            iqr = q3 - q1
            fences[c] = Fence(c, n, q1, q3, q1 - k * iqr, q3 + k * iqr)
    return fences


def apply_fences(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Blank values strictly outside their fences (and NaN); rows and types kept."""
    out = []
    for field in df.schema.fields:
        name = field.name
        if name not in fences:
            out.append(F.col(name))
            continue
        fence = fences[name]
        c = F.col(name)
        if fence.lower is None:
            kept = F.lit(None).cast(field.dataType)
        else:
            kept = F.when((c >= F.lit(fence.lower)) & (c <= F.lit(fence.upper)), c)
        out.append(kept.alias(name))
    return df.select(*out)


def outlier_counts(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Per column: quartiles, fences, values missing before and values blanked."""
    entries = []
    for c, fence in fences.items():
        v = present_sql(df, c, as_double=False)
        outside = (f"{v} IS NOT NULL AND ({v} < {double_sql(fence.lower)} "
                   f"OR {v} > {double_sql(fence.upper)})"
                   if fence.lower is not None else "false")
        bounds = [(name, "CAST(NULL AS DOUBLE)" if x is None else double_sql(x))
                  for name, x in (("q1", fence.q1), ("q3", fence.q3),
                                  ("lower_fence", fence.lower), ("upper_fence", fence.upper))]
        entries.append(named_struct_sql(
            [("column_name", string_sql(c)), *bounds,
             ("missing_before", f"count_if({missing_sql(df, c)})"),
             ("blanked", f"count_if({outside})")]))
    return unpivot_aggregate_sql(df, entries)


def fill_constants(df: DataFrame, numeric_value: float, text_values: dict[str, str],
                   skip: Sequence[str] = ()) -> DataFrame:
    """Missing numeric values (NULL or NaN) become a constant, named text columns another."""
    out = []
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType
        if name in skip:
            out.append(F.col(name))
        elif isinstance(dtype, T.NumericType):
            out.append(F.coalesce(present(df, name), F.lit(numeric_value).cast(dtype)).alias(name))
        elif name in text_values:
            out.append(F.coalesce(F.col(name), F.lit(text_values[name])).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of the present values of each column, in one aggregate."""
    row = df.selectExpr(*[f"avg({present_sql(df, c)}) AS m{i}"
                          for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def fit_lower_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact lower median (an observed value) of each column."""
    return {c: m for c, (_, m) in lower_medians(df, columns).items()}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent value of each column, ties to the smallest."""
    return modes_dict(df, columns)


def fill_values(df: DataFrame, values: dict[str, object], widen: Sequence[str] = ()) -> DataFrame:
    """Replace missing values (NULL, or NaN) column by column.

    Columns in ``widen`` become double first, so a mean fills an integer
    column without truncation; other columns keep their type.  A column whose
    fill value is None is left as it is.
    """
    out = []
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType
        c = present(df, name) if isinstance(dtype, T.NumericType) else F.col(name)
        if name in widen:
            c, dtype = c.cast("double"), T.DoubleType()
        if name in values and values[name] is not None:
            c = F.coalesce(c, F.lit(values[name]).cast(dtype))
        out.append(c.alias(name))
    return df.select(*out)


def values_missing_where(df: DataFrame, column: str, missing_values: Sequence[object]) -> DataFrame:
    """Mark given readings of a column (say 0 for 'not measured') as NULL."""
    c = F.col(column)
    return df.withColumn(column, F.when(~c.isin(list(missing_values)), c))
