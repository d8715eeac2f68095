"""Writing a table in other formats and checking it reads back unchanged.

JSON and ORC folders are written and read back with the declared schema.
Timestamps are written to JSON with microseconds so nothing is rounded, and
JSON files are compressed: every row repeats the column names.
Equality is checked as multisets of rows (repeats counted, NULL equal to
NULL) with one aggregation for all formats: rows count +1 in the table and -1
in a format, grouped by all columns, and any group not summing to zero is a
difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Values are summed as wide decimals, so a total does not depend on the order
# in which a format hands rows back.
EXACT_SUM = "decimal(38,9)"


def write_format(df: DataFrame, fmt: str, path: str) -> None:
    writer = df.write.format(fmt)  # a new folder; an existing one is an error
    if fmt == "json":
        writer = writer.option("timestampFormat", TIMESTAMP_FORMAT).option("compression", "gzip")
    writer.save(path)


def read_format(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "json":
        reader = reader.option("timestampFormat", TIMESTAMP_FORMAT)
    return reader.load(path)


def same_rows(df: DataFrame, *others: DataFrame) -> list[bool]:
    """For each other table, whether it holds the rows of ``df``, each the same number of times."""
    cols, diffs = df.columns, [f"_diff_{i}" for i in range(len(others))]
    tagged = df.select(*cols, *(F.lit(1).alias(d) for d in diffs))
    for i, other in enumerate(others):
        tagged = tagged.unionByName(other.select(*cols, *(F.lit(-1 if d == diffs[i] else 0).alias(d) for d in diffs)))
    found = tagged.groupBy(*cols).agg(*(F.sum(d).alias(d) for d in diffs)).agg(
        *(F.count_if(F.col(d) != 0) for d in diffs)).first()
    return [n == 0 for n in found]


def roundtrip_report(spark: SparkSession, df: DataFrame, schema: T.StructType, folder: str,
                     key: str, value: str, formats=("json", "orc")) -> DataFrame:
    """Per format: rows read, distinct keys, exact sum of values, and whether rows are unchanged.

    The first row describes ``df`` itself as read (format ``parquet``).
    """
    for fmt in formats:
        write_format(df, fmt, f"{folder}/{fmt}")
    back = [read_format(spark, fmt, f"{folder}/{fmt}", schema) for fmt in formats]
    frames = [("parquet", df, True), *zip(formats, back, same_rows(df, *back))]
    stats = [
        frame.agg(F.lit(fmt).alias("format"), F.count("*").alias("rows"),
                  F.count_distinct(key).alias(f"{key}s"),
                  F.sum(F.col(value).cast(EXACT_SUM)).cast("double").alias(f"{value}_sum"),
                  F.lit(equal).alias("same_rows"))
        for fmt, frame, equal in frames]
    return reduce(lambda x, y: x.unionByName(y), stats)
