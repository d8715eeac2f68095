"""Jobs over the flower measurements (``flower_measurements``).

These jobs show column-wise and row-wise totals and user Python functions run
per partition, with results that never depend on how the table is split.
Each job is a function of ``(spark, tables_dir)``; ``*_SQL`` constants state
in DuckDB SQL what a job returns, where SQL can.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.aggregate import append_totals, column_sums
from tessera.operators.apply import map_partitions, partition_reduce
from tessera.operators.clusters import fit_clusters, nearest_centre
from tessera.sources.tables import FLOWER_MEASURES, FLOWER_SCHEMA, flowers


def flower_column_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of every measurement column, one row per column."""
    return column_sums(flowers(spark, tables_dir), FLOWER_MEASURES)


FLOWER_COLUMN_SUMS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, sum({c}) AS col_sums FROM flower_measurements"
    for c in FLOWER_MEASURES)


def flower_totals_appended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurements followed by one row of column totals (``is_total``)."""
    return append_totals(flowers(spark, tables_dir), "sample_id", FLOWER_MEASURES)


FLOWER_TOTALS_APPENDED_SQL = (
    "SELECT sample_id, " + ", ".join(FLOWER_MEASURES) + ", false AS is_total "
    "FROM flower_measurements UNION ALL SELECT NULL, "
    + ", ".join(f"sum({c})" for c in FLOWER_MEASURES)
    + ", true FROM flower_measurements")


def flower_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the four measurements of each row; NULL when any is NULL."""
    total = sum((F.col(c) for c in FLOWER_MEASURES[1:]), F.col(FLOWER_MEASURES[0]))
    return flowers(spark, tables_dir).select("sample_id", total.alias("row_total"))


FLOWER_ROW_SUMS_SQL = (
    "SELECT sample_id, " + " + ".join(FLOWER_MEASURES) + " AS row_total "
    "FROM flower_measurements")


def flower_species_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean measurements per species as stored (NULL is one group)."""
    return (flowers(spark, tables_dir).groupBy("species")
            .agg(F.count("*").alias("n"), *[F.avg(c).alias(f"{c}_mean") for c in FLOWER_MEASURES]))


FLOWER_SPECIES_SUMMARY_SQL = (
    "SELECT species, count(*) AS n, "
    + ", ".join(f"avg({c}) AS {c}_mean" for c in FLOWER_MEASURES)
    + " FROM flower_measurements GROUP BY species")


# Shape of the per-partition transform's output.
FLOWER_SHAPE_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("species", T.StringType()),
    T.StructField("sepal_area", T.DoubleType()),
    T.StructField("petal_area", T.DoubleType()),
    T.StructField("petal_to_sepal", T.DoubleType()),
])


def flower_shape(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user's table -> table function: leaf areas and their ratio per flower.

    Rows whose four measurements are all missing carry no shape and are left
    out, so the output may be shorter than the input.
    """
    measured = pdf[list(FLOWER_MEASURES)].notna().any(axis=1)
    part = pdf[measured]
    sepal = part["sepal_length"] * part["sepal_width"]
    petal = part["petal_length"] * part["petal_width"]
    ratio = petal / sepal.replace(0.0, np.nan)
    return pd.DataFrame({"sample_id": part["sample_id"], "species": part["species"],
                         "sepal_area": sepal, "petal_area": petal, "petal_to_sepal": ratio})


def flower_partition_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``flower_shape`` on every partition with a declared output schema."""
    return map_partitions(flowers(spark, tables_dir), flower_shape, FLOWER_SHAPE_SCHEMA)


def missing_per_column(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial result of one batch: missing values (NULL or NaN) per column."""
    return pd.DataFrame({"column_name": list(pdf.columns),
                         "missing": pdf.isna().sum().astype("int64").to_numpy()})


def flower_partition_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column from per-partition partial counts, combined on Spark."""
    schema = "column_name string, missing bigint"
    return partition_reduce(flowers(spark, tables_dir), missing_per_column, schema,
                            keys=["column_name"], combine={"missing": "sum"})


FLOWER_PARTITION_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if isinstance(f.dataType, T.DoubleType) else "")
    + ") AS missing FROM flower_measurements" for f in FLOWER_SCHEMA.fields)


def flower_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete flower's cluster among three, found from its standardised measurements alone."""
    rows = flowers(spark, tables_dir).dropna(subset=list(FLOWER_MEASURES))
    at = rows.agg(*[f(c) for c in FLOWER_MEASURES for f in (F.avg, F.stddev_samp)]).first()
    scaled = rows.select("sample_id", "species", *[
        (F.col(c) - mean) / deviation if deviation else F.lit(0.0).alias(c)
        for c, mean, deviation in zip(FLOWER_MEASURES, at[::2], at[1::2])]).toDF("sample_id", "species", *FLOWER_MEASURES)
    centres = fit_clusters(scaled, FLOWER_MEASURES, 3)
    if not len(centres):
        return scaled.select("sample_id", "species", F.lit(1).alias("cluster"), F.lit(0.0).alias("distance"))
    cluster, distance = nearest_centre(FLOWER_MEASURES, centres)
    return scaled.select("sample_id", "species", cluster.alias("cluster"), distance.alias("distance"))
