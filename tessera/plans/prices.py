"""Jobs about what auctions close at, and who else was there (``bid_log``).

Records are reduced to one row for each auction first: the largest price, the
smallest opening bid, item and type, ignoring missing values.  Items and
bidders are compared without surrounding white space and in lower case.  Each
job is a function of ``(spark, tables_dir)``; ``*_SQL`` constants state in
DuckDB SQL what a job returns, where SQL can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.distributions import chi_square_p
from tessera.functions.keyed import keyed_uniform
from tessera.functions.missing import present
from tessera.functions.text import case_key
from tessera.operators import linear
from tessera.operators.ranking import average_ranks, medians
from tessera.session import new_work_dir
from tessera.sources.tables import bid_log

SEED = 123
_DAY_US = 86_400_000_000
# A list of so many groups, on average at most, takes 2 MB.
_GROUPS_IN_A_LIST = 250_000


def auction_prices(bids: DataFrame, *more: Column) -> DataFrame:
    """One row per auction that has a price: ``auctionid, item_key, auction_type, price`` and further aggregates."""
    return bids.groupBy("auctionid").agg(
        F.min(case_key(F.col("item"))).alias("item_key"), F.min("auction_type").alias("auction_type"),
        F.max(present(bids, "price")).alias("price"), *more).where("price is not null")


def auction_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast closing prices of held-out auctions from what is known after their first day.

    Only opening bid, item, length and the bids of the first day enter the
    model, so later bids change nothing.  Least squares with an intercept for
    each item (any number of them) and an indicator for each auction length.
    """
    bids = bid_log(spark, tables_dir)
    early = F.col("bidtime") <= 1
    rows = auction_prices(
        bids, F.min(present(bids, "openbid")).alias("openbid"),
        F.count_distinct(F.when(early, F.col("bid_id"))).cast("double").alias("early_bids"),
        F.coalesce(F.max(F.when(early, present(bids, "bid"))), F.lit(0.0)).alias("early_max")).where("openbid is not null")
    folder = new_work_dir(spark, "auctions")
    rows.withColumn("is_train", keyed_uniform(F.col("auctionid"), SEED) < 0.7).write.parquet(folder)
    rows = spark.read.parquet(folder)
    types = [r[0] for r in rows.where("is_train").select("auction_type").distinct().orderBy("auction_type").collect()]
    lengths = {f"type_{i}": (F.col("auction_type") == name).cast("double") for i, name in enumerate(types)}
    rows = rows.where(F.col("auction_type").isin(types)).withColumns(lengths) if types else rows.limit(0)
    # The last length is the one that the items' intercepts stand for.
    terms = linear.numeric_terms(["openbid", "early_bids", "early_max", *list(lengths)[:-1]])
    model = linear.fit_with_levels(rows.where("is_train"), terms, "item_key", "price")
    return model.transform(rows.where("not is_train")).select("auctionid", "price", "prediction")


def item_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median closing price of each item by the week in which auctions close, and its change from the week before."""
    closed = auction_prices(bid_log(spark, tables_dir), F.max("bid_ts").alias("closed"))
    day = F.floor(F.unix_micros("closed") / F.lit(_DAY_US))
    # Day 0 was a Thursday: the Monday before it is day -3.
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))
    weeks = medians(closed.select("item_key", monday.alias("week_start"), "price"), ["item_key", "week_start"], "price")
    before = weeks.select("item_key", F.date_add("week_start", 7).alias("week_start"), F.col("median").alias("before"))
    return weeks.join(before, ["item_key", "week_start"], "left").select(
        "item_key", "week_start", F.col("n").alias("auctions"), F.col("median").alias("median_price"),
        (F.col("median") - F.col("before")).alias("change"))


ITEM_PRICE_TREND_SQL = r"""
WITH a AS (
  SELECT auctionid, min(lower(regexp_replace(item, '^\s+|\s+$', '', 'g'))) AS item_key,
         max(price) FILTER (WHERE NOT isnan(price)) AS price,
         CAST(date_trunc('week', max(bid_ts)) AS DATE) AS week_start
  FROM bid_log GROUP BY auctionid),
w AS (SELECT item_key, week_start, count(*) AS auctions, quantile_disc(price, 0.5) AS median_price
      FROM a WHERE price IS NOT NULL GROUP BY item_key, week_start)
SELECT w.item_key, w.week_start, w.auctions, w.median_price, w.median_price - b.median_price AS change
FROM w LEFT JOIN w AS b ON b.item_key = w.item_key AND b.week_start + 7 = w.week_start
"""


def kruskal_wallis(df: DataFrame, by: str, group: str, value: str) -> DataFrame:
    """The Kruskal-Wallis test of equal distributions of ``value`` among groups, for each value of ``by``.

    Returns ``by, n, groups, statistic, degrees_of_freedom, p_value``; equal
    values share the mean of their ranks.  Statistic and p-value are NULL for a
    single group or a single value.
    """
    counts = df.groupBy(by, group, value).agg(F.count("*").alias("rows"))
    ranks = average_ranks(df.select(by, value), [by], value)
    ties = ranks.groupBy(by).agg(F.sum("ties").alias("n"), F.sum(
        F.pow(F.col("ties").cast("double"), 3.0) - F.col("ties")).alias("tied"))
    sums = counts.join(ranks, [by, value]).groupBy(by, group).agg(
        F.sum("rows").alias("size"), F.sum(F.col("rank") * F.col("rows")).alias("total"))
    tests = sums.groupBy(by).agg(F.count("*").cast("int").alias("groups"),
                                 F.sum(F.col("total") * F.col("total") / F.col("size")).alias("squares")).join(ties, by)
    n = F.col("n").cast("double")
    h = 12 * F.try_divide(F.col("squares"), n * (n + 1)) - 3 * (n + 1)
    untied = 1 - F.try_divide(F.col("tied"), n * n * n - n)
    tests = tests.select(by, "n", "groups", F.when((F.col("groups") > 1) & (untied > 0), h / untied).alias("statistic"),
                         (F.col("groups") - 1).alias("degrees_of_freedom"))
    return tests.withColumn("p_value", chi_square_p(F.col("statistic"), F.col("degrees_of_freedom")))


def auction_length_price_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether an item's closing prices differ between auctions of different length, by ranks."""
    tests = kruskal_wallis(auction_prices(bid_log(spark, tables_dir)), "item_key", "auction_type", "price")
    return tests.withColumnRenamed("n", "auctions")


AUCTION_LENGTH_PRICE_STATISTIC_SQL = r"""
WITH a AS (
  SELECT auctionid, min(lower(regexp_replace(item, '^\s+|\s+$', '', 'g'))) AS item_key,
         min(auction_type) AS auction_type, max(price) FILTER (WHERE NOT isnan(price)) AS price
  FROM bid_log GROUP BY auctionid),
r AS (SELECT item_key, auction_type, count(*) OVER (PARTITION BY item_key, price) AS t,
             rank() OVER (PARTITION BY item_key ORDER BY price)
             + (count(*) OVER (PARTITION BY item_key, price) - 1) / 2.0 AS place
      FROM a WHERE price IS NOT NULL),
s AS (SELECT item_key, auction_type, count(*) AS n, sum(place) AS total, sum(t * t - 1.0) AS tied
      FROM r GROUP BY ALL),
h AS (SELECT item_key, sum(n)::DOUBLE AS n, count(*) AS g, sum(total * total / n)::DOUBLE AS q, sum(tied)::DOUBLE AS tied
      FROM s GROUP BY item_key)
SELECT item_key, n::BIGINT AS auctions, g::INTEGER AS groups,
       CASE WHEN g > 1 AND tied < n * n * n - n
            THEN (12 / (n * (n + 1)) * q - 3 * (n + 1)) / (1 - tied / (n * n * n - n)) END AS statistic,
       (g - 1)::INTEGER AS degrees_of_freedom
FROM h
"""


def texts_less_one_character(rows: DataFrame, by: str, text: str) -> DataFrame:
    """Each text whole and without each of its characters, as hashes: ``text, part, groups, place, rest``.

    A text goes there once for all its values of ``by``: ``groups`` lists them,
    in parts of a bounded length.  ``place`` is 0 for the whole text, otherwise
    the missing character's, below 0 where the character before it is the same.
    """
    groups = rows.agg(F.approx_count_distinct(by)).first()[0]
    part = F.pmod(F.xxhash64(by), F.lit(1 + groups // _GROUPS_IN_A_LIST))
    texts = rows.where(F.char_length(text) > 0).groupBy(F.col(text).alias("text"), part.alias("part")).agg(
        F.collect_set(by).alias("groups"))

    def chars(start: Column | int, length: Column | int) -> Column:
        return F.substring("text", start, length)

    def without(i: Column) -> Column:
        repeats = (i > 1) & (chars(i, 1) == chars(i - 1, 1))
        return F.struct(F.when(repeats, -i).otherwise(i).alias("place"),
                        F.xxhash64(F.concat(chars(1, i - 1), chars(i + 1, F.char_length("text")))).alias("rest"))

    whole = F.struct(F.lit(0).alias("place"), F.xxhash64("text").alias("rest"))
    pieces = F.concat(F.array(whole), F.transform(F.sequence(F.lit(1), F.char_length("text")), without))
    return texts.select("*", F.explode(pieces).alias("piece")).select("text", "part", "groups", "piece.*")


def one_edit_pairs(rows: DataFrame, by: str, text: str) -> DataFrame:
    """Pairs ``(by, a, b)`` of texts of the same ``by`` that one inserted, deleted or replaced character tells apart.

    Repeated rows count once; ``a`` sorts before ``b``.  Nothing is compared
    with everything: replacing a character leaves the texts equal without it,
    and inserting one leaves one text equal to the other without it, so texts
    meet on hashes of what is left without one character.
    """
    pieces = texts_less_one_character(rows, by, text)
    x, y = pieces.alias("x"), pieces.alias("y")
    x_place, y_place = F.col("x.place"), F.col("y.place")
    longer = F.char_length("x.text") - F.char_length("y.text")
    replaced = (x_place * y_place != 0) & (F.abs(x_place) == F.abs(y_place)) & (longer == 0) & (
        F.col("x.text") < F.col("y.text"))
    # Any character of a run leaves the same text: the first stands for all.
    inserted = (x_place > 0) & (y_place == 0) & (longer == 1)
    # Sizes are estimated before texts are multiplied, so small estimates would broadcast too much.
    pairs = x.hint("merge").join(y, (F.col("x.rest") == F.col("y.rest")) & (F.col("x.part") == F.col("y.part"))
                                 & (replaced | inserted) & (F.levenshtein("x.text", "y.text", 1) == 1))
    return pairs.select(F.explode(F.array_intersect("x.groups", "y.groups")).alias(by),
                        F.least("x.text", "y.text").alias("a"), F.greatest("x.text", "y.text").alias("b"))


def twin_bidder_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bidders in the same auction whose handles differ by one character, and in how many auctions they meet."""
    met = bid_log(spark, tables_dir).select("auctionid", case_key(F.col("bidder")).alias("bidder")).where(
        "bidder <> ''")
    return one_edit_pairs(met, "auctionid", "bidder").groupBy(
        F.col("a").alias("bidder_a"), F.col("b").alias("bidder_b")).agg(F.count("*").alias("shared_auctions"))
