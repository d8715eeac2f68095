"""Jobs about how people bid over time (``bid_log``): leads, daily activity, bidder value.

Bids count once per ``bid_id`` (copies are exact); bidders and items are
compared without surrounding white space and in lower case.  Each job is a
function of ``(spark, tables_dir)``; ``*_SQL`` constants state in DuckDB SQL
what a job returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.functions.text import case_key
from tessera.operators.apply import map_groups
from tessera.operators.quantiles import values_at_ranks
from tessera.operators.ranking import running_totals
from tessera.session import new_work_dir
from tessera.sources.tables import bid_log

LEAD_SCHEMA = ("auctionid long, bids long, leading_bids long, lead_changes long, leader string, "
               "top_bid double, runner_up_bid double, lead_since timestamp")


def replay_leads(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay one auction's bids, in time order, into one row about its lead."""
    bids = leading = changes = 0
    leader = top = runner_up = since = None
    for frame in frames:
        for bidder, bid, at in zip(frame["bidder_key"], frame["bid"], frame["bid_ts"]):
            bids += 1
            if top is None or bid > top:
                if bidder != leader:
                    changes += leader is not None
                    leader, runner_up, since = bidder, top, at
                top, leading = bid, leading + 1
            elif bidder != leader and (runner_up is None or bid > runner_up):
                runner_up = bid
    yield pd.DataFrame([(*key, bids, leading, changes, leader, top, runner_up, since)],
                       columns=["auctionid", "bids", "leading_bids", "lead_changes", "leader",
                                "top_bid", "runner_up_bid", "lead_since"])


def auction_lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who led each auction, how often the lead changed and who came second, by a user function."""
    bids = (bid_log(spark, tables_dir)
            .select("bid_id", "auctionid", "bid", "bid_ts", case_key(F.col("bidder")).alias("bidder_key"))
            .where("bid is not null and not isnan(bid) and bidder_key <> ''").distinct())
    return map_groups(bids, ["auctionid"], replay_leads, LEAD_SCHEMA, order=["bid_ts", "bid_id"])


AUCTION_LEAD_CHANGES_SQL = r"""
WITH b AS (
  SELECT DISTINCT bid_id, auctionid, bid, bid_ts,
         lower(regexp_replace(bidder, '^\s+|\s+$', '', 'g')) AS bidder_key
  FROM bid_log WHERE bid IS NOT NULL AND NOT isnan(bid)),
o AS (SELECT *, max(bid) OVER (PARTITION BY auctionid ORDER BY bid_ts, bid_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM b WHERE bidder_key <> ''),
leads AS (SELECT *, lag(bidder_key) OVER (PARTITION BY auctionid ORDER BY bid_ts, bid_id) AS led
          FROM o WHERE before IS NULL OR bid > before),
last AS (SELECT auctionid, count(*) AS leading_bids,
                count(*) FILTER (WHERE led IS NOT NULL AND led <> bidder_key) AS lead_changes,
                arg_max(bidder_key, bid) AS leader, max(bid) AS top_bid,
                max(bid_ts) FILTER (WHERE led IS NULL OR led <> bidder_key) AS lead_since
         FROM leads GROUP BY auctionid)
SELECT auctionid, count(*) AS bids, any_value(leading_bids) AS leading_bids,
       any_value(lead_changes) AS lead_changes, any_value(leader) AS leader, any_value(top_bid) AS top_bid,
       max(bid) FILTER (WHERE bidder_key <> leader) AS runner_up_bid, any_value(lead_since) AS lead_since
FROM o JOIN last USING (auctionid) GROUP BY auctionid
"""


def item_daily_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids of each item on each day of the whole period, with a seven-day moving average."""
    bids = bid_log(spark, tables_dir).select(
        "bid_id", case_key(F.col("item")).alias("item_key"), utc_date(F.col("bid_ts")).alias("bid_date")).distinct()
    counts = bids.groupBy("item_key", "bid_date").agg(F.count("*").alias("bids"))
    first, last = bid_log(spark, tables_dir).agg(
        F.min(utc_date(F.col("bid_ts"))), F.max(utc_date(F.col("bid_ts")))).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("bid_date")
    week = Window.partitionBy("item_key").orderBy("bid_date").rowsBetween(-6, 0)
    return (counts.select("item_key").distinct().select("item_key", days)
            .join(counts, ["item_key", "bid_date"], "left")
            .select("item_key", "bid_date", F.coalesce("bids", F.lit(0)).alias("bids"))
            .withColumn("avg_7d", F.avg("bids").over(week)))


ITEM_DAILY_BIDS_SQL = r"""
WITH b AS (SELECT DISTINCT bid_id, lower(regexp_replace(item, '^\s+|\s+$', '', 'g')) AS item_key,
                  (bid_ts AT TIME ZONE 'UTC')::DATE AS bid_date FROM bid_log),
d AS (SELECT unnest(generate_series(min(bid_date), max(bid_date), INTERVAL 1 DAY))::DATE AS bid_date FROM b),
g AS (SELECT item_key, d.bid_date, count(bid_id) AS bids
      FROM (SELECT DISTINCT item_key FROM b) CROSS JOIN d LEFT JOIN b USING (item_key, bid_date)
      GROUP BY item_key, d.bid_date)
SELECT *, avg(bids) OVER (PARTITION BY item_key ORDER BY bid_date ROWS 6 PRECEDING) AS avg_7d FROM g
"""


def bidder_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from 1 to 5 of each bidder's recency, frequency and amount among all bidders.

    A score counts how many of the four fifth-points of all bidders a value
    beats.  The points are exact order statistics, so no bidders are ranked in
    one place.  Amounts are summed as decimals, which no order of rows changes.
    """
    amount = F.when(~F.isnan("bid"), F.col("bid")).cast("decimal(38,9)")
    bids = (bid_log(spark, tables_dir)
            .select("bid_id", "auctionid", "bid_ts", amount.alias("amount"),
                    case_key(F.col("bidder")).alias("bidder_key"))
            .where("bidder_key <> ''").distinct())
    # As a number, since a local time may stand for two instants when summer time ends.
    latest = bids.agg(F.max(F.unix_micros("bid_ts"))).first()[0]
    days = F.floor((F.lit(latest).cast("long") - F.unix_micros(F.max("bid_ts"))) / 86_400_000_000)
    folder = new_work_dir(spark, "bidder-values")
    bids.groupBy("bidder_key").agg(
        days.cast("int").alias("recency_days"), F.count_distinct("auctionid").alias("auctions"),
        F.coalesce(F.round(F.sum("amount"), 2).cast("double"), F.lit(0.0)).alias("amount")).write.parquet(folder)
    values = spark.read.parquet(folder).withColumn("recency", -F.col("recency_days"))
    bidders = values.count()
    ranks = [-(-bidders * fifth // 5) for fifth in range(1, 5)]
    measures = {"recency": "recency_score", "auctions": "frequency_score", "amount": "amount_score"}
    points = values_at_ranks(values, {measure: ranks for measure in measures},
                             {measure: bidders for measure in measures})
    scores = [sum(((F.col(measure) > points[(measure, rank)]).cast("int") for rank in ranks if bidders), F.lit(1))
              .alias(score) for measure, score in measures.items()]
    return values.select("bidder_key", "recency_days", "auctions", "amount", *scores)


BIDDER_VALUE_SCORES_SQL = r"""
WITH b AS (SELECT DISTINCT bid_id, auctionid, bid, bid_ts,
                  lower(regexp_replace(bidder, '^\s+|\s+$', '', 'g')) AS bidder_key FROM bid_log),
v AS (SELECT bidder_key, count(DISTINCT auctionid) AS auctions,
             coalesce(round(sum(bid::DECIMAL(38, 9)) FILTER (WHERE NOT isnan(bid)), 2), 0)::DOUBLE AS amount,
             (epoch_us((SELECT max(bid_ts) FROM b WHERE bidder_key <> '')) - epoch_us(max(bid_ts)))
               // 86400000000 AS recency_days
      FROM b WHERE bidder_key <> '' GROUP BY bidder_key)
SELECT bidder_key, recency_days::INT AS recency_days, auctions, amount,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY auctions) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS amount_score
FROM v
"""


def overlap_counts(runs: DataFrame, by: str, key: str, first: str, last: str) -> DataFrame:
    """``key`` and ``others``: how many other runs of the same ``by`` share an instant with each run, ends included.

    No run is compared with another.  All runs overlap this one but those that
    begin after its end or end before its beginning, so running totals of
    beginnings and ends in time order give the number, also where a single
    ``by`` holds most runs.
    """
    moments = runs.select(by, key, F.explode(F.array(
        F.struct(F.col(first).alias("at"), F.lit(1).alias("begins"), F.lit(0).alias("ends")),
        F.struct(F.col(last).alias("at"), F.lit(0).alias("begins"), F.lit(1).alias("ends")))).alias("m")).select(by, key, "m.*")
    # Of equal instants beginnings come first: runs that only touch do overlap.
    counted = running_totals(moments, [by], ["at", "ends"], {"begun": "begins", "ended": "ends"})
    begun, ended = F.max(F.when(F.col("ends") == 1, F.col("begun"))), F.max(F.when(F.col("begins") == 1, F.col("ended")))
    return counted.groupBy(key).agg((begun - ended - 1).alias("others"))


def auction_rivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other auctions of the same item ran at the same time as each auction."""
    runs = bid_log(spark, tables_dir).groupBy("auctionid").agg(
        F.min(case_key(F.col("item"))).alias("item_key"), F.min("bid_ts").alias("first_bid_ts"),
        F.max("bid_ts").alias("last_bid_ts"))
    rivals = overlap_counts(runs, "item_key", "auctionid", "first_bid_ts", "last_bid_ts")
    return runs.join(rivals, "auctionid").select(
        "auctionid", "item_key", "first_bid_ts", "last_bid_ts", F.col("others").alias("rivals"))


AUCTION_RIVALS_SQL = r"""
WITH a AS (
  SELECT auctionid, min(lower(regexp_replace(item, '^\s+|\s+$', '', 'g'))) AS item_key,
         min(bid_ts) AS first_bid_ts, max(bid_ts) AS last_bid_ts
  FROM bid_log GROUP BY auctionid)
SELECT a.*, (SELECT count(*) FROM a AS b WHERE b.item_key = a.item_key AND b.auctionid <> a.auctionid
             AND b.first_bid_ts <= a.last_bid_ts AND b.last_bid_ts >= a.first_bid_ts) AS rivals
FROM a
"""
