"""CSV export and load as the raw housing file is read.

Writing puts a header line first and writes NULL and the empty string both as
an empty field.  Reading takes the header, infers column types (one extra
pass over the data) and treats empty fields and the text ``NA`` as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new CSV folder; an existing folder is an error, never replaced."""
    (df.write
     .option("header", True)
     .option("nullValue", "")
     .option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(folder))


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = (spark.read.option("header", True)
              .option("nullValue", "NA")
              .option("mode", "PERMISSIVE"))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
