"""Raw tables: names, declared schemas and readers.

A table is a Parquet file or a folder of Parquet files named ``<name>.parquet``
inside a tables folder.  Reading is lazy, so filters and column selections of
the jobs reach the Parquet scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six raw tables the jobs read, in the order reports list them.
RAW_TABLES = (
    "bid_log",
    "housing_tracts",
    "screenings",
    "flower_measurements",
    "date_pairs",
    "category_lists",
)

BID_LOG_SCHEMA = T.StructType([
    T.StructField("bid_id", T.LongType()),
    T.StructField("auctionid", T.LongType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("bidtime", T.DoubleType()),
    T.StructField("bidder", T.StringType()),
    T.StructField("bidderrate", T.IntegerType()),
    T.StructField("openbid", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("item", T.StringType()),
    T.StructField("auction_type", T.StringType()),
    T.StructField("bid_ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

HOUSING_SCHEMA = T.StructType([
    T.StructField("tract_id", T.LongType()),
    T.StructField("crim", T.DoubleType()),
    T.StructField("zn", T.DoubleType()),
    T.StructField("indus", T.DoubleType()),
    T.StructField("chas", T.IntegerType()),
    T.StructField("nox", T.DoubleType()),
    T.StructField("rm", T.DoubleType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("dis", T.DoubleType()),
    T.StructField("rad", T.IntegerType()),
    T.StructField("tax", T.DoubleType()),
    T.StructField("ptratio", T.DoubleType()),
    T.StructField("lstat", T.DoubleType()),
    T.StructField("var", T.StringType()),
    T.StructField("medv", T.DoubleType()),
])

SCREENINGS_SCHEMA = T.StructType([
    T.StructField("screening_id", T.LongType()),
    T.StructField("preg", T.IntegerType()),
    T.StructField("plas", T.IntegerType()),
    T.StructField("pres", T.IntegerType()),
    T.StructField("skin", T.IntegerType()),
    T.StructField("test", T.IntegerType()),
    T.StructField("mass", T.DoubleType()),
    T.StructField("pedi", T.DoubleType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("class", T.IntegerType()),
])

FLOWER_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("sepal_length", T.DoubleType()),
    T.StructField("sepal_width", T.DoubleType()),
    T.StructField("petal_length", T.DoubleType()),
    T.StructField("petal_width", T.DoubleType()),
    T.StructField("species", T.StringType()),
])

DATE_PAIRS_SCHEMA = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("date1", T.StringType()),
    T.StructField("date2", T.StringType()),
    T.StructField("us_date", T.StringType()),
    T.StructField("iso_date", T.StringType()),
])

CATEGORY_LISTS_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("categories", T.StringType()),
])

# Numeric housing columns in schema order; medv is the regression target.
HOUSING_NUMERIC = ("crim", "zn", "indus", "chas", "nox", "rm", "age", "dis",
                   "rad", "tax", "ptratio", "lstat", "medv")
HOUSING_PREDICTORS = HOUSING_NUMERIC[:-1]

SCREENING_MEASURES = ("preg", "plas", "pres", "skin", "test", "mass", "pedi", "age")
# Screening readings where zero stands for "not measured".
SCREENING_ZERO_MISSING = ("plas", "pres", "skin", "test", "mass")

FLOWER_MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

DECLARED_SCHEMAS = {
    "bid_log": BID_LOG_SCHEMA,
    "housing_tracts": HOUSING_SCHEMA,
    "screenings": SCREENINGS_SCHEMA,
    "flower_measurements": FLOWER_SCHEMA,
    "date_pairs": DATE_PAIRS_SCHEMA,
    "category_lists": CATEGORY_LISTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               declared: bool = False) -> DataFrame:
    """Read one raw table; with ``declared`` the declared schema is enforced."""
    reader = spark.read
    if declared and name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def bid_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bid_log")


def housing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "housing_tracts")


def screenings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "screenings")


def flowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flower_measurements")


def date_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "date_pairs")


def category_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_lists")
