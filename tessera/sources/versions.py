"""Tables published as immutable versions with an append-only commit log.

A table folder holds one subfolder per written version and a commit log
(``_commits``).  Publishing never replaces or deletes anything: the new
version is written to a fresh subfolder, then a row naming it is appended to
the log.  Readers take the latest committed version.  A rerun therefore
publishes a complete new table (never extra rows), and a run stopped before
its commit is never read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"


def new_version(table: str) -> tuple[str, str]:
    """A fresh version name and the folder to write it to."""
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return version, f"{table.rstrip('/')}/{version}"


def commit(spark: SparkSession, table: str, version: str) -> None:
    """Append the commit row that publishes ``version`` of ``table``."""
    row = spark.createDataFrame([(version, time.time_ns())],
                                "version string, committed_ns bigint")
    row.coalesce(1).write.mode("append").parquet(f"{table.rstrip('/')}/{COMMITS}")


def current_version(spark: SparkSession, table: str) -> str:
    """The most recently committed version of ``table``."""
    log = spark.read.parquet(f"{table.rstrip('/')}/{COMMITS}")
    latest = log.orderBy(F.col("committed_ns").desc(), F.col("version").desc()).first()
    if latest is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return latest["version"]


def read_current(spark: SparkSession, table: str, schema: T.StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """The latest committed version of ``table``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{table.rstrip('/')}/{current_version(spark, table)}")
