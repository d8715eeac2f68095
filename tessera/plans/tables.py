"""Profiles across all six raw tables: shapes, column profiles, missing counts, modes.

Each table is scanned once per profile (one aggregate for all its columns),
and the per-table results are stacked.  Each job is a function of
``(spark, tables_dir)``; ``*_SQL`` constants state the result in DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.aggregate import column_modes
from tessera.operators.profile import column_profiles as profile_columns
from tessera.operators.profile import missing_counts, table_shape
from tessera.sources.tables import DECLARED_SCHEMAS, RAW_TABLES, read_table


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of every raw table."""
    return _stack([table_shape(read_table(spark, tables_dir, t), t) for t in RAW_TABLES])


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"{len(DECLARED_SCHEMAS[t].fields)}::INTEGER AS n_columns FROM {t}" for t in RAW_TABLES)


def column_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, type, non-NULL and distinct counts of every column of every table."""
    return _stack([profile_columns(read_table(spark, tables_dir, t), t) for t in RAW_TABLES])


_SQL_TYPE_NAMES = {T.LongType: "bigint", T.IntegerType: "int", T.DoubleType: "double",
                   T.StringType: "string", T.TimestampType: "timestamp"}


def _type_name(dtype: T.DataType) -> str:
    return _SQL_TYPE_NAMES[type(dtype)]


COLUMN_PROFILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i}::INTEGER AS position, "
    f"'{_type_name(f.dataType)}' AS data_type, count({f.name}) AS non_null, "
    f"count(DISTINCT {f.name}) AS distinct_values FROM {t}"
    for t in RAW_TABLES for i, f in enumerate(DECLARED_SCHEMAS[t].fields, start=1))


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating point) in every column of every table."""
    return _stack([missing_counts(read_table(spark, tables_dir, t), t) for t in RAW_TABLES])


COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if isinstance(f.dataType, T.DoubleType) else "")
    + f") AS missing FROM {t}"
    for t in RAW_TABLES for f in DECLARED_SCHEMAS[t].fields)

# Text columns whose most frequent value is reported, per table.
MODE_COLUMNS = {"housing_tracts": ["var"], "bid_log": ["bidder", "item", "auction_type"]}


def string_column_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value (ties to the smallest) of the text columns, with its count."""
    frames = []
    for table, columns in MODE_COLUMNS.items():
        modes = column_modes(read_table(spark, tables_dir, table), columns)
        frames.append(modes.select(F.lit(table).alias("table_name"), "column_name", "mode",
                                   "frequency"))
    return _stack(frames)


STRING_COLUMN_MODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"(SELECT {c} FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) "
    f"ORDER BY n DESC, {c} LIMIT 1) AS mode, "
    f"coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL "
    f"GROUP BY {c})), 0) AS frequency"
    for t, cols in MODE_COLUMNS.items() for c in cols)
