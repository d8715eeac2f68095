"""Structured Streaming jobs over arriving bid records.

Records arrive as Parquet files (one file or a folder of files) in any order.
Copies of a record (same ``bid_id``) share every value, including
``ingested_at``, so each job keeps a ledger of the ids it has accepted, by day
of arrival, and compares a trigger's records with the ledger's same days only.
A copy is recognised, and a late file accepted, however long after it comes.

Each trigger appends what its new records add to the results, tagged with the
trigger's id, and enters the records in the ledger last.  A trigger that is
run again after a failure ignores its own entries and appends the same rows
again; the readers count equal rows of a trigger once.  So a stopped and
restarted job neither loses nor repeats a record, and nothing is ever replaced
or deleted.

Run the jobs with ``available_now`` to process what has arrived and stop, or
without it to keep running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import BID_LOG_SCHEMA

# A record is on time when it arrives before its hour ends plus this allowance.
LATE_ALLOWANCE_HOURS = 24
FILES_PER_TRIGGER = 200

LEDGER_SCHEMA = "bid_id long, batch_id long, arrival_day int"
AUCTION_SCHEMA = "auctionid long, bids long, max_bid double, last_bid_ts timestamp, batch_id long"
BIDDER_SCHEMA = "auctionid long, bidder string"
HOUR_SCHEMA = "window_start timestamp, window_end timestamp, bids long, late_bids long, batch_id long"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and writes its table."""

    checkpoint: str
    table: str
    set_aside: str | None = None


def exact_path_glob(path: str) -> str:
    """A glob matching exactly ``path``, so the source may be one file or a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def bid_stream(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_TRIGGER
               ) -> DataFrame:
    """Bid records arriving as Parquet files under ``source``, with the declared schema."""
    return (spark.readStream.schema(BID_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(exact_path_glob(source)))


def new_records(batch: DataFrame, batch_id: int, ledger: str) -> DataFrame:
    """The records of a trigger that no earlier trigger has accepted, once each."""
    day = F.floor(F.unix_micros("ingested_at") / 86_400_000_000).cast("int")
    records = batch.withColumn("arrival_day", day)
    days = [row[0] for row in records.select("arrival_day").distinct().collect()]
    seen = batch.sparkSession.read.schema(LEDGER_SCHEMA).parquet(ledger).where(
        F.col("arrival_day").isin(days) & (F.col("batch_id") < batch_id))
    return records.distinct().join(seen.select("bid_id"), "bid_id", "left_anti")


def _append(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def _start(spark: SparkSession, source: str, checkpoint: str, write: Callable[[DataFrame, int], None],
           available_now: bool, files_per_trigger: int) -> StreamingQuery:
    """Start a stream that hands the new records of each trigger to ``write``."""
    ledger = f"{checkpoint}/ledger"
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)

    def accept(batch: DataFrame, batch_id: int) -> None:
        records = new_records(batch, batch_id, ledger).persist()
        write(records.drop("arrival_day"), batch_id)
        # Sorted by day, so that a later trigger skips the files and row groups of other days.
        (records.select("bid_id", F.lit(batch_id).cast("long").alias("batch_id"), "arrival_day")
         .sortWithinPartitions("arrival_day").write.mode("append").parquet(ledger))
        records.unpersist()

    writer = (bid_stream(spark, source, files_per_trigger).writeStream
              .option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(accept))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_auction_stats(spark: SparkSession, source: str, paths: StreamPaths,
                        available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
                        ) -> StreamingQuery:
    """Start the per-auction statistics; read them with ``read_auction_stats``."""
    def write(records: DataFrame, batch_id: int) -> None:
        _append(records.groupBy("auctionid").agg(
            F.count("bid").alias("bids"), F.max("bid").alias("max_bid"),
            F.max("bid_ts").alias("last_bid_ts")), f"{paths.table}/bids", batch_id)
        _append(records.where("bidder is not null").select("auctionid", "bidder").distinct(),
                f"{paths.table}/bidders", batch_id)

    return _start(spark, source, paths.checkpoint, write, available_now, files_per_trigger)


def read_auction_stats(spark: SparkSession, table: str) -> DataFrame:
    """Bids, distinct bidders, highest bid and latest bid time of each auction so far."""
    bids = spark.read.schema(AUCTION_SCHEMA).parquet(f"{table}/bids").distinct()
    pairs = spark.read.schema(BIDDER_SCHEMA).parquet(f"{table}/bidders").distinct()
    bidders = pairs.groupBy("auctionid").agg(F.count("*").alias("bidders"))
    return (bids.groupBy("auctionid").agg(F.sum("bids").alias("bids"), F.max("max_bid").alias("max_bid"),
                                          F.max("last_bid_ts").alias("last_bid_ts"))
            .join(bidders, "auctionid", "left")
            .select("auctionid", "bids", F.coalesce("bidders", F.lit(0)).alias("bidders"), "max_bid", "last_bid_ts"))


def with_hour_and_lateness(records: DataFrame) -> DataFrame:
    """The UTC hour of placement and whether the record arrived in time for it."""
    hour = F.window("bid_ts", "1 hour")
    deadline = F.col("window_end") + F.expr(f"INTERVAL {LATE_ALLOWANCE_HOURS} HOURS")
    return (records.withColumn("w", hour)
            .select("*", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"))
            .drop("w")
            .withColumn("late", F.col("ingested_at") >= deadline))


def start_hourly_counts(spark: SparkSession, source: str, paths: StreamPaths,
                        available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
                        ) -> StreamingQuery:
    """Start the counts per hour of placement; read them with ``read_hourly_counts``.

    Late records (arriving 24 hours or more after their hour ends) are counted
    apart and, with ``paths.set_aside``, also kept in a table of their own.
    """
    def write(records: DataFrame, batch_id: int) -> None:
        timed = with_hour_and_lateness(records)
        _append(timed.groupBy("window_start", "window_end").agg(
            F.count_if(~F.col("late")).alias("bids"), F.count_if(F.col("late")).alias("late_bids")),
            paths.table, batch_id)
        if paths.set_aside:
            _append(timed.where("late").drop("late"), paths.set_aside, batch_id)

    return _start(spark, source, paths.checkpoint, write, available_now, files_per_trigger)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Distinct on-time and late bids per hour of placement so far."""
    return (spark.read.schema(HOUR_SCHEMA).parquet(table).distinct().groupBy("window_start", "window_end")
            .agg(F.sum("bids").alias("bids"), F.sum("late_bids").alias("late_bids")))


def read_late_records(spark: SparkSession, set_aside: str) -> DataFrame:
    """The late records set aside so far, once each, with their hour."""
    return (spark.read.schema(f"{BID_LOG_SCHEMA.toDDL()}, window_start timestamp, window_end timestamp")
            .parquet(set_aside).distinct())
