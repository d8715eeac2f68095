"""Jobs over records of date strings (``date_pairs``).

Strings are parsed strictly: surrounding white space is ignored, the year
has four digits, month and day one or two, and the date must exist; anything
else is NULL and never an error.  Each job is a function of
``(spark, tables_dir)``; ``*_SQL`` constants state the result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date
from tessera.sources.tables import date_pairs


def date_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO (year-month-day) and US (month/day/year) strings as dates."""
    return date_pairs(spark, tables_dir).select(
        "pair_id",
        parse_date(F.col("iso_date"), "iso").alias("iso_as_date"),
        parse_date(F.col("us_date"), "us").alias("us_as_date"))


def _parse_sql(col: str, shape: str, fmt: str) -> str:
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, '{shape}') "
            f"THEN try_strptime({s}, '{fmt}')::DATE END")


DATE_CASTS_SQL = (
    "SELECT pair_id, "
    + _parse_sql("iso_date", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d") + " AS iso_as_date, "
    + _parse_sql("us_date", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y") + " AS us_as_date "
    + "FROM date_pairs")


def date_pair_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both day-first dates of a record and the signed days from the first to the second."""
    parsed = date_pairs(spark, tables_dir).select(
        "pair_id",
        parse_date(F.col("date1"), "day_first").alias("date1_parsed"),
        parse_date(F.col("date2"), "day_first").alias("date2_parsed"))
    return parsed.withColumn("date_two_difference",
                             F.datediff("date2_parsed", "date1_parsed").cast("int"))


DATE_PAIR_DAYS_SQL = (
    "WITH p AS (SELECT pair_id, "
    + _parse_sql("date1", "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y") + " AS date1_parsed, "
    + _parse_sql("date2", "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y") + " AS date2_parsed "
    + "FROM date_pairs) SELECT pair_id, date1_parsed, date2_parsed, "
    + "(date2_parsed - date1_parsed)::INTEGER AS date_two_difference FROM p")
