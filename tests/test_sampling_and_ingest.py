"""Samples and splits, CSV and format round trips, typed load and streams."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators.sampling import keyed_sample, keyed_split
from tessera.plans import housing, ingest
from tessera.sources import csv, formats, typed_load, versions
from tessera.sources.tables import BID_LOG_SCHEMA
from tessera.streaming import bid_stream


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"tessera-{prefix}-")


def test_keyed_sample_survives_repartition(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "housing_tracts.parquet"))
    a = {r.tract_id for r in keyed_sample(df, "tract_id", 0.7, 123).collect()}
    b = {r.tract_id for r in keyed_sample(df.repartition(7, "var"), "tract_id", 0.7, 123).collect()}
    assert a == b


def test_keyed_split_is_disjoint_and_complete(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "housing_tracts.parquet"))
    train, test = keyed_split(df, "tract_id", [0.7, 0.3], 123)
    assert train.count() + test.count() == df.count()
    assert train.select("tract_id").intersect(test.select("tract_id")).count() == 0


def test_bernoulli_sample_law(spark, sf001):
    n = spark.read.parquet(os.path.join(sf001, "housing_tracts.parquet")).count()
    k = housing.housing_bernoulli_sample(spark, sf001).count()
    assert abs(k - 0.7 * n) <= 5 * math.sqrt(0.21 * n) + 1


def test_csv_load_reads_back_the_same_values(spark, odd):
    profile = {r.column_name: r for r in housing.housing_csv_load(spark, odd).collect()}
    assert profile["tract_id"].data_type == "bigint"
    assert profile["chas"].data_type == "int" and profile["rad"].data_type == "int"
    assert profile["var"].data_type == "string" and profile["crim"].data_type == "double"


def test_csv_keeps_every_value_but_empty_text(spark, odd):
    tracts = spark.read.parquet(os.path.join(odd, "housing_tracts.parquet"))
    folder = f"{_fresh('csv')}/tracts"
    csv.write_csv(tracts, folder)
    back = csv.read_csv(spark, folder, tracts.schema)
    want = tracts.withColumn("var", F.when(F.col("var") != "", F.col("var")))
    assert tracts.where("var like ' %' or var like '% '").count() > 0
    assert back.exceptAll(want).count() == want.exceptAll(back).count() == 0


def test_format_roundtrip_reports_equal_rows(spark, odd):
    rows = ingest.bid_format_roundtrip(spark, odd).collect()
    assert [r.format for r in rows] == ["parquet", "json", "orc"]
    assert all(r.same_rows for r in rows)
    assert len({(r.rows, r.bid_ids, r.bid_sum) for r in rows}) == 1


def test_written_json_takes_less_room_than_its_text(spark):
    rows = spark.range(20_000).select("id", F.lit("5 day auction").alias("auction_type"))
    folder = f"{_fresh('json')}/rows"
    formats.write_format(rows, "json", folder)
    size = sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.startswith("part-"))
    text = rows.agg(F.sum(F.length(F.to_json(F.struct("*"))) + 1)).first()[0]
    assert size < text / 4
    assert formats.same_rows(rows, formats.read_format(spark, "json", folder, rows.schema)) == [True]


def test_same_rows_tells_which_tables_differ(spark):
    def table(*rows):
        return spark.createDataFrame([*rows], "a int, b string")

    one, two, empty = (1, "x"), (2, None), (None, None)
    assert formats.same_rows(
        table(one, one, two, empty), table(empty, one, two, one), table(one, two, two, empty), table(one, two, empty),
        table(one, one, two, empty, empty), table(two, one, one, empty)) == [True, False, False, False, True]
    assert formats.same_rows(table(), table(one), table()) == [False, True]


def test_typed_load_is_idempotent_and_quarantines(spark, odd):
    work = _fresh("typed")
    source = os.path.join(odd, "bid_log.parquet")
    first = typed_load.load_typed_bids(spark, source, f"{work}/bids", f"{work}/q")
    n1 = first.count()
    second = typed_load.load_typed_bids(spark, source, f"{work}/bids", f"{work}/q")
    assert second.count() == n1 == second.select("bid_id").distinct().count()
    quarantined = versions.read_current(spark, f"{work}/q")
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"missing bid", "bid not positive", "missing bidder", "blank bidder"}
    assert "missing bidder" in reasons and "missing bid" in reasons


def _land(spark, frame, staging: str, arrivals: str, name: str) -> None:
    """Write a frame as one Parquet file and move it into the watched folder."""
    frame.coalesce(1).write.parquet(f"{staging}/{name}")
    (part,) = [f for f in os.listdir(f"{staging}/{name}") if f.endswith(".parquet")]
    os.rename(f"{staging}/{name}/{part}", f"{arrivals}/{name}.parquet")


def _arrive_out_of_order(spark, bids, arrivals: str, start) -> None:
    """Land the records in four random parts, then copies of some; one file per trigger, with restarts."""
    staging = _fresh("stage")
    part = F.pmod(F.xxhash64("bid_id", F.col("ingested_at"), F.rand(5)), F.lit(4))
    parts = bids.withColumn("part", part).persist()
    for i in range(4):
        _land(spark, parts.where(F.col("part") == i).drop("part"), staging, arrivals, f"arrival-{i}")
        if i in (1, 3):
            start().awaitTermination()
    parts.unpersist()
    _land(spark, bids.orderBy(F.col("ingested_at").desc()).limit(50), staging, arrivals, "again")
    start().awaitTermination()


def test_auction_stream_counts_each_bid_once_in_any_order_of_arrival(spark, odd):
    bids = spark.read.schema(BID_LOG_SCHEMA).parquet(os.path.join(odd, "bid_log.parquet"))
    arrivals, work = _fresh("arrivals"), _fresh("stream")
    paths = bid_stream.StreamPaths(checkpoint=f"{work}/cp", table=f"{work}/table")
    _arrive_out_of_order(spark, bids, arrivals, lambda: bid_stream.start_auction_stats(
        spark, arrivals, paths, files_per_trigger=1))
    got = {r.auctionid: tuple(r)[1:] for r in bid_stream.read_auction_stats(spark, paths.table).collect()}
    want = {r.auctionid: tuple(r)[1:] for r in bids.groupBy("auctionid").agg(
        F.count_distinct(F.when(F.col("bid").isNotNull(), F.col("bid_id"))).alias("bids"),
        F.count_distinct("bidder").alias("bidders"), F.max("bid").alias("max_bid"),
        F.max("bid_ts").alias("last_bid_ts")).collect()}
    assert want and got == want


def test_hourly_stream_counts_and_sets_aside_in_any_order_of_arrival(spark, odd):
    bids = spark.read.schema(BID_LOG_SCHEMA).parquet(os.path.join(odd, "bid_log.parquet"))
    arrivals, work = _fresh("arrivals"), _fresh("hourly")
    paths = bid_stream.StreamPaths(checkpoint=f"{work}/cp", table=f"{work}/table",
                                   set_aside=f"{work}/late")
    _arrive_out_of_order(spark, bids, arrivals, lambda: bid_stream.start_hourly_counts(
        spark, arrivals, paths, files_per_trigger=1))

    raw = bids.toPandas().drop_duplicates()
    hour = raw["bid_ts"].dt.floor("h")
    is_late = raw["ingested_at"] >= hour + pd.Timedelta(hours=25)
    want = raw.assign(hour=hour, late=is_late).groupby("hour")["late"].agg(["size", "sum"])
    counts = bid_stream.read_hourly_counts(spark, paths.table).toPandas().set_index("window_start").sort_index()
    assert (counts["late_bids"] == want["sum"]).all() and len(counts) == len(want)
    assert (counts["bids"] + counts["late_bids"] == want["size"]).all()

    aside = bid_stream.read_late_records(spark, paths.set_aside).toPandas()
    assert sorted(zip(aside["bid_id"], aside["window_start"])) == sorted(
        zip(raw["bid_id"][is_late], hour[is_late]))
    assert (aside["window_end"] - aside["window_start"] == pd.Timedelta(hours=1)).all()


def test_a_trigger_that_runs_again_adds_nothing(spark, odd):
    bids = spark.read.schema(BID_LOG_SCHEMA).parquet(os.path.join(odd, "bid_log.parquet")).limit(500)
    ledger = f"{_fresh('ledger')}/ledger"
    day = F.floor(F.unix_micros("ingested_at") / 86_400_000_000).cast("int")
    (bids.select("bid_id", F.lit(3).cast("long").alias("batch_id"), day.alias("arrival_day"))
     .write.parquet(ledger))
    once = bids.select("bid_id").distinct().count()
    assert bid_stream.new_records(bids, 3, ledger).count() == once
    assert bid_stream.new_records(bids, 4, ledger).count() == 0
