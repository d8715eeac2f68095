"""Jobs over the auction bid records (``bid_log``).

Each job is a function of ``(spark, tables_dir)`` returning a lazy DataFrame.
Where a job's result can be stated in SQL, the statement sits next to it as a
``*_SQL`` constant (DuckDB dialect, tables as views under their own names);
the tests compare the job with it.

Bid records are stored as received: about 2% arrive twice as exact copies
(same ``bid_id``), one auction holds about a tenth of all rows, and bidder
handles vary in case and surrounding spaces.  Jobs that describe the records
count every row; jobs that describe bids count each ``bid_id`` once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import utc_date
from tessera.functions.text import case_key, remove_spaces
from tessera.operators.aggregate import counts_by_values, rollup_mean, top_k
from tessera.operators.apply import reduce_groups
from tessera.operators.profile import summary_stats
from tessera.sources.tables import BID_LOG_SCHEMA, bid_log

# The auction that holds about a tenth of all bid records.
HOT_AUCTION = 1700000001

BID_COLUMNS = [f.name for f in BID_LOG_SCHEMA.fields]
BID_NUMERIC = ["bid_id", "auctionid", "bid", "bidtime", "bidderrate", "openbid", "price"]

# Auction types and the count column each one gets in the cross tab.
AUCTION_TYPES = {
    "n_3_day": "3 day auction",
    "n_5_day": "5 day auction",
    "n_7_day": "7 day auction",
}

_US = 1_000_000  # microseconds per second


# ---------------------------------------------------------------- selections

def hot_auction_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the hot auction, repeats included."""
    return bid_log(spark, tables_dir).where(F.col("auctionid") == HOT_AUCTION)


HOT_AUCTION_BIDS_SQL = "SELECT * FROM bid_log WHERE auctionid = 1700000001"


def hot_auction_bids_500(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the hot auction bidding at least 500 (conjunctive filter)."""
    bids = bid_log(spark, tables_dir)
    return bids.where((F.col("bid") >= 500) & (F.col("auctionid") == HOT_AUCTION))


HOT_AUCTION_BIDS_500_SQL = (
    "SELECT * FROM bid_log WHERE bid >= 500 AND auctionid = 1700000001")


def hot_auction_bids_stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High bids of the hot auction stacked on all its bids, keeping duplicates."""
    hot = hot_auction_bids(spark, tables_dir)
    return hot.where(F.col("bid") >= 500).unionByName(hot)


HOT_AUCTION_BIDS_STACKED_SQL = """
SELECT * FROM bid_log WHERE auctionid = 1700000001 AND bid >= 500
UNION ALL
SELECT * FROM bid_log WHERE auctionid = 1700000001
"""


def bids_in_400_to_500(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose bid equals one of the 101 whole numbers 400..500.

    Membership in a list, not a range: 450.5 does not match.
    """
    whole_numbers = [float(v) for v in range(400, 501)]
    return bid_log(spark, tables_dir).where(F.col("bid").isin(whole_numbers))


BIDS_IN_400_TO_500_SQL = """
SELECT * FROM bid_log WHERE bid IN (SELECT range::DOUBLE FROM range(400, 501))
"""


def bids_missing_bidder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a bidder (NULL only; blank strings are bidders)."""
    return bid_log(spark, tables_dir).where(F.col("bidder").isNull())


BIDS_MISSING_BIDDER_SQL = "SELECT * FROM bid_log WHERE bidder IS NULL"


def distinct_auction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct auction ids."""
    return bid_log(spark, tables_dir).select("auctionid").distinct()


DISTINCT_AUCTION_IDS_SQL = "SELECT DISTINCT auctionid FROM bid_log"


# ------------------------------------------------------------- derived columns

def bid_derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doubled bid, log of the auction id, hot-auction flag and bid prefix.

    ``bid_trim`` is characters 1..3 of the bid as Spark writes a double as
    text (99.5 gives '99.', 1234.0 gives '123').
    """
    bids = bid_log(spark, tables_dir)
    return bids.select(
        "bid_id", "auctionid", "bid",
        (F.col("bid") * 2).alias("col2"),
        F.log(F.col("auctionid").cast("double")).alias("auctionid_log"),
        F.when(F.col("auctionid") == HOT_AUCTION, 1).otherwise(0).cast("int").alias("new_flag"),
        F.substring(F.col("bid").cast("string"), 1, 3).alias("bid_trim"))


BID_DERIVED_COLUMNS_SQL = """
SELECT bid_id, auctionid, bid, bid * 2 AS col2, ln(auctionid) AS auctionid_log,
       CASE WHEN auctionid = 1700000001 THEN 1 ELSE 0 END::INTEGER AS new_flag,
       substr(CAST(bid AS VARCHAR), 1, 3) AS bid_trim
FROM bid_log
"""


def auction_id_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The auction id as text and as a 32-bit integer (NULL when out of range)."""
    return bid_log(spark, tables_dir).select(
        "bid_id", "auctionid",
        F.col("auctionid").cast("string").alias("auctionid_text"),
        F.col("auctionid").try_cast("int").alias("auctionid_int"))


AUCTION_ID_CASTS_SQL = """
SELECT bid_id, auctionid, CAST(auctionid AS VARCHAR) AS auctionid_text,
       TRY_CAST(auctionid AS INTEGER) AS auctionid_int
FROM bid_log
"""


def bidder_item_edit_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levenshtein distance between bidder and item, counted in characters."""
    return bid_log(spark, tables_dir).select(
        "bid_id", "bidder", "item",
        F.levenshtein("bidder", "item").cast("int").alias("distance"))


def bids_fill_bidder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A missing bidder becomes 'unknown'; blank strings stay as they are."""
    bids = bid_log(spark, tables_dir)
    return bids.fillna("unknown", subset=["bidder"]).select(*BID_COLUMNS)


BIDS_FILL_BIDDER_SQL = """
SELECT * REPLACE (coalesce(bidder, 'unknown') AS bidder) FROM bid_log
"""


def item_spaces_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item names with every space character removed."""
    return bid_log(spark, tables_dir).select(
        "bid_id", "item", remove_spaces(F.col("item")).alias("item_nospace"))


ITEM_SPACES_REMOVED_SQL = """
SELECT bid_id, item, replace(item, ' ', '') AS item_nospace FROM bid_log
"""


# ---------------------------------------------------------------- aggregates

def openbid_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample variance and deviation, extremes and range of the opening bid."""
    o = F.col("openbid")
    return bid_log(spark, tables_dir).agg(
        F.avg(o).alias("mean"),
        F.var_samp(o).alias("variance"),
        F.stddev_samp(o).alias("stand_dev"),
        F.min(o).alias("minimum"),
        F.max(o).alias("maximum"),
        F.abs(F.max(o) - F.min(o)).alias("range_width"))


OPENBID_STATISTICS_SQL = """
SELECT avg(openbid) AS mean, var_samp(openbid) AS variance,
       stddev_samp(openbid) AS stand_dev, min(openbid) AS minimum,
       max(openbid) AS maximum, abs(max(openbid) - min(openbid)) AS range_width
FROM bid_log
"""


def item_bid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per item as stored: a one-way frequency table."""
    return bid_log(spark, tables_dir).groupBy("item").agg(F.count("*").alias("count"))


ITEM_BID_COUNTS_SQL = "SELECT item, count(*) AS count FROM bid_log GROUP BY item"


def auction_item_avg_bid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean bid per auction and item."""
    return (bid_log(spark, tables_dir).groupBy("auctionid", "item")
            .agg(F.avg("bid").alias("avg_bid")))


AUCTION_ITEM_AVG_BID_SQL = """
SELECT auctionid, item, avg(bid) AS avg_bid FROM bid_log GROUP BY auctionid, item
"""


def bidder_item_price_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean closing price by bidder and item, per bidder, and overall."""
    return rollup_mean(bid_log(spark, tables_dir), ["bidder", "item"], "price", "avg_price")


BIDDER_ITEM_PRICE_ROLLUP_SQL = """
SELECT bidder, item, GROUPING(bidder, item)::INTEGER AS grouping_level,
       avg(price) AS avg_price
FROM bid_log GROUP BY ROLLUP (bidder, item)
"""


def top_bidder_item_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six (bidder, item) pairs with the largest total bid."""
    sums = (bid_log(spark, tables_dir).groupBy("bidder", "item")
            .agg(F.sum("bid").alias("bid_sum")))
    order = [F.col("bid_sum").desc_nulls_last(), F.col("bidder").asc_nulls_first(),
             F.col("item").asc_nulls_first()]
    return top_k(sums, order, 6).select(F.col("rank").cast("int"), "bidder", "item", "bid_sum")


TOP_BIDDER_ITEM_SUMS_SQL = """
SELECT row_number() OVER (ORDER BY bid_sum DESC NULLS LAST, bidder ASC NULLS FIRST,
                                   item ASC NULLS FIRST)::INTEGER AS rank,
       bidder, item, bid_sum
FROM (SELECT bidder, item, sum(bid) AS bid_sum FROM bid_log GROUP BY bidder, item)
ORDER BY rank LIMIT 6
"""


def top_bidder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six bidders with the most records naming them (NULL counts 0)."""
    counts = (bid_log(spark, tables_dir).groupBy("bidder")
              .agg(F.count("bidder").alias("count")))
    order = [F.col("count").desc(), F.col("bidder").asc_nulls_first()]
    return top_k(counts, order, 6).select(F.col("rank").cast("int"), "bidder", "count")


TOP_BIDDER_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count DESC, bidder ASC NULLS FIRST)::INTEGER AS rank,
       bidder, count
FROM (SELECT bidder, count(bidder) AS count FROM bid_log GROUP BY bidder)
ORDER BY rank LIMIT 6
"""


def bid_item_type_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per item and auction type, one count column per type."""
    return counts_by_values(bid_log(spark, tables_dir), "item", "auction_type",
                            AUCTION_TYPES, "n_other")


BID_ITEM_TYPE_CROSSTAB_SQL = """
SELECT item,
       count(*) FILTER (WHERE auction_type = '3 day auction') AS n_3_day,
       count(*) FILTER (WHERE auction_type = '5 day auction') AS n_5_day,
       count(*) FILTER (WHERE auction_type = '7 day auction') AS n_7_day,
       count(*) FILTER (WHERE auction_type IS NULL OR auction_type NOT IN
                        ('3 day auction', '5 day auction', '7 day auction')) AS n_other
FROM bid_log GROUP BY item
"""


def bid_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each numeric column."""
    return summary_stats(bid_log(spark, tables_dir), BID_NUMERIC)


BID_SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    f"FROM bid_log" for c in BID_NUMERIC)


def item_distinct_bidders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bidders per item and auction type (HyperLogLog++).

    The sketch has a fixed size per group, so the estimate costs one pass with
    partial aggregation; a relative standard deviation of 1% keeps estimates
    well within 5% of the exact count.
    """
    return (bid_log(spark, tables_dir).groupBy("item", "auction_type")
            .agg(F.count("*").alias("records"),
                 F.approx_count_distinct("bidder", 0.01).alias("bidders_approx")))


def item_bid_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and median of the bid per item.

    One bounded quantile sketch per item, so a large item costs no more
    memory than a small one; the rank error is at most n / 10000.
    """
    q = F.percentile_approx("bid", [0.25, 0.5, 0.75], 10_000)
    return (bid_log(spark, tables_dir).groupBy("item")
            .agg(F.count("bid").alias("n"), q.alias("q"))
            .select("item", "n", F.col("q")[0].alias("bid_q1"),
                    F.col("q")[1].alias("bid_median"), F.col("q")[2].alias("bid_q3")))


def item_bidder_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted distinct bidders of each item, with their number.

    Distinct (item, bidder) pairs are found first with a distributed
    aggregation, so only the final list of each item is assembled in one place.
    """
    bids = bid_log(spark, tables_dir)
    pairs = bids.select("item", "bidder").distinct()
    return (pairs.groupBy("item")
            .agg(F.sort_array(F.collect_list("bidder")).alias("bidders"))
            .select("item", "bidders", F.size("bidders").cast("bigint").alias("n_bidders")))


ITEM_BIDDER_LISTS_SQL = """
SELECT item,
       coalesce(list_sort(list(DISTINCT bidder) FILTER (WHERE bidder IS NOT NULL)),
                []::VARCHAR[]) AS bidders,
       count(DISTINCT bidder) AS n_bidders
FROM bid_log GROUP BY item
"""


def bidder_max_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest closing price per bidder, computed by a pandas group function.

    The function reduces the rows of each bidder it sees to their maximum;
    it runs on every batch and then on hash slices of the partial results, so
    even a bidder holding a large share of all records is reduced in parallel.
    """
    bids = bid_log(spark, tables_dir).select("bidder", "price")
    schema = T.StructType([T.StructField("bidder", T.StringType()),
                           T.StructField("price", T.DoubleType())])

    def highest_price(pdf: pd.DataFrame) -> pd.DataFrame:
        return (pdf.groupby("bidder", dropna=False, sort=False)["price"].max()
                .reset_index())

    return (reduce_groups(bids, ["bidder"], highest_price, schema)
            .withColumnRenamed("price", "max_price"))


BIDDER_MAX_PRICE_SQL = "SELECT bidder, max(price) AS max_price FROM bid_log GROUP BY bidder"


# ---------------------------------------------------------- ordered positions

def first_six_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first six records in bid id order, numbered 1..6."""
    ranked = top_k(bid_log(spark, tables_dir), [F.col("bid_id").asc()], 6, "row_number")
    return ranked.select(F.col("row_number").cast("int"), *BID_COLUMNS)


FIRST_SIX_BIDS_SQL = """
SELECT row_number() OVER (ORDER BY bid_id)::INTEGER AS row_number, *
FROM bid_log ORDER BY bid_id LIMIT 6
"""


def nth_bid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50th record in bid id order, with the bid of the 5th.

    Only the first 50 records are kept (a top-k, each partition keeping at
    most 50), numbered, and folded into one row; no row when there are fewer
    than 50 records.
    """
    first50 = top_k(bid_log(spark, tables_dir), [F.col("bid_id").asc()], 50, "position")
    folded = first50.agg(
        F.max(F.when(F.col("position") == 50, F.struct(*BID_COLUMNS))).alias("row"),
        F.max(F.when(F.col("position") == 5, F.col("bid"))).alias("fifth_bid"))
    return folded.where(F.col("row").isNotNull()).select("row.*", "fifth_bid")


NTH_BID_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY bid_id) AS pos FROM bid_log)
SELECT a.* EXCLUDE (pos), b.bid AS fifth_bid
FROM numbered a JOIN numbered b ON a.pos = 50 AND b.pos = 5
"""


# --------------------------------------------------------- per-auction views

def auction_closing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per auction: item, type, prices, bid and bidder counts, bid times.

    Copies of a record count once: bids are distinct ``bid_id`` and bidders are
    distinct normalised handles, while the extremes are unaffected by copies.
    Distinct counts are planned as one expand plus a two-level aggregation,
    so the hot auction's work is spread over many tasks.
    """
    bids = bid_log(spark, tables_dir)
    summary = bids.groupBy("auctionid").agg(
        F.min("item").alias("item"),
        F.min("auction_type").alias("auction_type"),
        F.min("openbid").alias("openbid"),
        F.max("price").alias("price"),
        F.count_distinct("bid_id").alias("bids"),
        F.count_distinct(case_key(F.col("bidder"))).alias("bidders"),
        F.max("bid").alias("max_bid"),
        F.min("bid_ts").alias("first_bid_ts"),
        F.max("bid_ts").alias("last_bid_ts"))
    return summary.withColumn("reached_price", F.col("max_bid") >= F.col("price"))


AUCTION_CLOSING_SUMMARY_SQL = r"""
SELECT auctionid, min(item) AS item, min(auction_type) AS auction_type,
       min(openbid) AS openbid, max(price) AS price, count(DISTINCT bid_id) AS bids,
       count(DISTINCT lower(regexp_replace(bidder, '^\s+|\s+$', '', 'g'))) AS bidders,
       max(bid) AS max_bid, min(bid_ts) AS first_bid_ts, max(bid_ts) AS last_bid_ts,
       max(bid) >= max(price) AS reached_price
FROM bid_log GROUP BY auctionid
"""


def bidder_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per normalised bidder: bids, auctions, highest and mean bid, rating.

    Records are first reduced to one per ``bid_id`` (copies are exact), so the
    mean counts each bid once.  The latest rating is the rating of the latest
    rated record, ties to the larger bid id, as a max over a struct.
    """
    bids = (bid_log(spark, tables_dir)
            .select("bid_id", "auctionid", "bid", "bidderrate", "bid_ts",
                    case_key(F.col("bidder")).alias("bidder_key"))
            .where(F.col("bidder_key").isNotNull() & (F.col("bidder_key") != ""))
            .distinct())
    rated = F.when(F.col("bidderrate").isNotNull(),
                   F.struct("bid_ts", "bid_id", "bidderrate"))
    return bids.groupBy("bidder_key").agg(
        F.count("*").alias("bids"),
        F.count_distinct("auctionid").alias("auctions"),
        F.max("bid").alias("max_bid"),
        F.avg("bid").alias("avg_bid"),
        F.max(rated)["bidderrate"].alias("latest_rating"))


BIDDER_ACTIVITY_SUMMARY_SQL = r"""
WITH keyed AS (
  SELECT DISTINCT bid_id, auctionid, bid, bidderrate, bid_ts,
         lower(regexp_replace(bidder, '^\s+|\s+$', '', 'g')) AS bidder_key
  FROM bid_log)
SELECT bidder_key, count(*) AS bids, count(DISTINCT auctionid) AS auctions,
       max(bid) AS max_bid, avg(bid) AS avg_bid,
       arg_max(bidderrate, (bid_ts, bid_id)) FILTER (WHERE bidderrate IS NOT NULL)
         AS latest_rating
FROM keyed WHERE bidder_key IS NOT NULL AND bidder_key <> ''
GROUP BY bidder_key
"""


def late_bid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of placement: bids, bids over an hour late, over a week late,
    and the longest delay in whole seconds.  Each ``bid_id`` counts once."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("bid_ts")
    bids = (bid_log(spark, tables_dir)
            .select("bid_id", utc_date(F.col("bid_ts")).alias("bid_date"), lag.alias("lag"))
            .distinct())
    return bids.groupBy("bid_date").agg(
        F.count("*").alias("bids"),
        F.count_if(F.col("lag") > 3600 * _US).alias("late_1h"),
        F.count_if(F.col("lag") > 7 * 86400 * _US).alias("late_7d"),
        F.floor(F.max("lag") / _US).cast("bigint").alias("max_lag_seconds"))


LATE_BID_REPORT_SQL = """
WITH once AS (
  SELECT DISTINCT bid_id, (bid_ts AT TIME ZONE 'UTC')::DATE AS bid_date,
         epoch_us(ingested_at) - epoch_us(bid_ts) AS lag
  FROM bid_log)
SELECT bid_date, count(*) AS bids,
       count(*) FILTER (WHERE lag > 3600000000) AS late_1h,
       count(*) FILTER (WHERE lag > 604800000000) AS late_7d,
       floor(max(lag) / 1000000)::BIGINT AS max_lag_seconds
FROM once GROUP BY bid_date
"""
