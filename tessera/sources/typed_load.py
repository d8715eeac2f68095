"""Typed, quarantining load of raw bid records.

Raw records are read with the declared schema.  A record is valid when its
bid is present and positive and its bidder, with surrounding white space
removed, is present and not empty; invalid records go to a quarantine table
with the reason.  Valid records are kept once per ``bid_id`` (copies are
exact) and written as a table partitioned by the UTC date of the bid.

Both tables are published as versions (``tessera.sources.versions``): a run
writes fresh folders and then commits them, nothing is replaced or deleted.
Running the load again over the same input, also after a stop part-way,
publishes the same table again, never extra rows or a repeated ``bid_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import utc_date
from tessera.functions.text import strip_ws
from tessera.sources import versions
from tessera.sources.tables import BID_LOG_SCHEMA

TYPED_BID_SCHEMA = T.StructType(
    list(BID_LOG_SCHEMA.fields) + [T.StructField("bid_date", T.DateType())])


def rejection_reason(bid: Column, bidder: Column) -> Column:
    """Why a record is invalid, or NULL when it is valid."""
    cleaned = strip_ws(bidder)
    return (F.when(bid.isNull(), F.lit("missing bid"))
            .when(bid <= 0, F.lit("bid not positive"))
            .when(cleaned.isNull(), F.lit("missing bidder"))
            .when(cleaned == "", F.lit("blank bidder")))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records once per bid_id with bid_date, quarantined records with reason)."""
    reason = rejection_reason(F.col("bid"), F.col("bidder"))
    tagged = raw.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    valid = (tagged.where(F.col("reason").isNull()).drop("reason")
             .withColumn("bidder", strip_ws(F.col("bidder")))
             .distinct()  # copies are exact
             .withColumn("bid_date", utc_date(F.col("bid_ts"))))
    return valid, quarantine


def load_typed_bids(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Run the load from ``source`` into the ``target`` and ``quarantine`` tables.

    Returns the current version of the typed table.  Before the partitioned
    write, rows are rebalanced by date: adaptive execution splits a date
    holding many rows over several tasks and merges small ones, so files
    stay evenly sized.
    """
    raw = spark.read.schema(BID_LOG_SCHEMA).parquet(source)
    valid, rejected = split_valid(raw)
    version, target_path = versions.new_version(target)
    rejected.write.parquet(f"{quarantine.rstrip('/')}/{version}")
    valid.hint("rebalance", "bid_date").write.partitionBy("bid_date").parquet(target_path)
    versions.commit(spark, quarantine, version)
    versions.commit(spark, target, version)
    return versions.read_current(spark, target, TYPED_BID_SCHEMA)
