"""Ingesting records: typed load, format round trip, streaming views and scores.

These jobs write tables and keep progress below the session's shared
checkpoint folder (``spark.checkpoint.dir``), each run in a fresh subfolder,
and return the table they produced.  Each is a function of
``(spark, tables_dir)``; ``*_SQL`` constants state results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keyed import keyed_uniform
from tessera.session import new_work_dir
from tessera.sources import formats, typed_load
from tessera.sources.tables import BID_LOG_SCHEMA, bid_log, screenings, table_path
from tessera.streaming import bid_stream, screening_risks

SEED = 123


def bid_log_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid bid records once per bid_id, trimmed bidder, partitioned by bid date."""
    work = new_work_dir(spark, "bid-log-typed")
    return typed_load.load_typed_bids(spark, table_path(tables_dir, "bid_log"),
                                      f"{work}/bids", f"{work}/quarantine")


BID_LOG_TYPED_LOAD_SQL = r"""
WITH t AS (SELECT *, regexp_replace(bidder, '^\s+|\s+$', '', 'g') AS clean FROM bid_log)
SELECT DISTINCT bid_id, auctionid, bid, bidtime, clean AS bidder, bidderrate, openbid, price,
       item, auction_type, bid_ts, ingested_at, (bid_ts AT TIME ZONE 'UTC')::DATE AS bid_date
FROM t WHERE bid IS NOT NULL AND bid > 0 AND clean IS NOT NULL AND clean <> ''
"""


def bid_format_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid records written as JSON and ORC and read back: counts, sums, equality."""
    work = new_work_dir(spark, "bid-formats")
    return formats.roundtrip_report(spark, bid_log(spark, tables_dir), BID_LOG_SCHEMA, work,
                                    key="bid_id", value="bid")


BID_FORMAT_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fmt}' AS format, count(*) AS rows, count(DISTINCT bid_id) AS bid_ids, "
    f"sum(bid) AS bid_sum, true AS same_rows FROM bid_log" for fmt in ("parquet", "json", "orc"))


def bid_stream_auction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-auction statistics kept by a stream over the bid records, read as a table."""
    work = new_work_dir(spark, "bid-stream-auctions")
    paths = bid_stream.StreamPaths(checkpoint=f"{work}/checkpoint", table=f"{work}/table")
    query = bid_stream.start_auction_stats(spark, table_path(tables_dir, "bid_log"), paths)
    query.awaitTermination()
    return bid_stream.read_auction_stats(spark, paths.table)


BID_STREAM_AUCTION_STATS_SQL = """
SELECT auctionid, count(DISTINCT bid_id) FILTER (WHERE bid IS NOT NULL) AS bids,
       count(DISTINCT bidder) AS bidders, max(bid) AS max_bid, max(bid_ts) AS last_bid_ts
FROM bid_log GROUP BY auctionid
"""


def bid_stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time and late bids per hour of placement, kept by a stream, read as a table."""
    work = new_work_dir(spark, "bid-stream-hourly")
    paths = bid_stream.StreamPaths(checkpoint=f"{work}/checkpoint", table=f"{work}/table")
    bid_stream.start_hourly_counts(spark, table_path(tables_dir, "bid_log"), paths).awaitTermination()
    return bid_stream.read_hourly_counts(spark, paths.table)


BID_STREAM_HOURLY_COUNTS_SQL = """
WITH once AS (SELECT DISTINCT bid_id, bid_ts, ingested_at FROM bid_log),
h AS (SELECT bid_id, to_timestamp(floor(epoch_us(bid_ts) / 3600000000) * 3600) AS window_start,
             ingested_at
      FROM once)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE ingested_at < window_start + INTERVAL 25 HOUR) AS bids,
       count(*) FILTER (WHERE ingested_at >= window_start + INTERVAL 25 HOUR) AS late_bids
FROM h GROUP BY window_start
"""


def bid_stream_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the bid stream sets aside as late, once each, with their hour.

    A record is late when it arrives 24 hours or more after its UTC hour of
    placement ends.  The stream keeps such records in a table of their own; a
    restarted stream neither loses nor repeats one, and copies are dropped.
    """
    work = new_work_dir(spark, "bid-stream-late")
    paths = bid_stream.StreamPaths(checkpoint=f"{work}/checkpoint", table=f"{work}/table",
                                   set_aside=f"{work}/late")
    bid_stream.start_hourly_counts(spark, table_path(tables_dir, "bid_log"), paths).awaitTermination()
    return bid_stream.read_late_records(spark, paths.set_aside)


BID_STREAM_LATE_RECORDS_SQL = """
WITH once AS (SELECT DISTINCT * FROM bid_log),
h AS (SELECT *, to_timestamp(floor(epoch_us(bid_ts) / 3600000000) * 3600) AS window_start
      FROM once)
SELECT * EXCLUDE (window_start), window_start, window_start + INTERVAL 1 HOUR AS window_end
FROM h WHERE ingested_at >= window_start + INTERVAL 25 HOUR
"""


def screening_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of each held-out screening, scored as it arrives by a model trained and saved before."""
    work = new_work_dir(spark, "screening-risks")
    paths = screening_risks.ScoringPaths(f"{work}/model", f"{work}/checkpoint", f"{work}/scores")
    training = keyed_uniform(F.col("screening_id"), SEED) < 0.7
    screening_risks.train(screenings(spark, tables_dir).where(training), paths.model)
    screening_risks.start_scoring(spark, table_path(tables_dir, "screenings"), paths, ~training).awaitTermination()
    return screening_risks.read_scores(spark, paths.scores)
