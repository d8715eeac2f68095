"""Missing-value expressions.

Missing means NULL, or NaN in a floating-point column.  Statistics skip both,
so columns are passed through ``present`` before aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the column is NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if is_floating(column_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip both."""
    c = F.col(name)
    if is_floating(column_type(df, name)):
        return F.when(~F.isnan(c), c)
    return c


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_sql(text: str) -> str:
    """A string literal as SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_sql(df: DataFrame, name: str) -> str:
    """``is_missing`` as SQL text."""
    c = quoted(name)
    if is_floating(column_type(df, name)):
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def double_sql(x: float) -> str:
    """A double as SQL text that reads back as exactly the same value."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def present_sql(df: DataFrame, name: str, as_double: bool = True) -> str:
    """``present`` as SQL text, cast to double unless ``as_double`` is False.

    Wide aggregates (hundreds of expressions over many columns) are built as
    text and handed to Spark in one call, instead of one call per operator.
    """
    c = quoted(name)
    if is_floating(column_type(df, name)):
        c = f"CASE WHEN NOT isnan({c}) THEN {c} END"
    return f"CAST({c} AS DOUBLE)" if as_double else c
