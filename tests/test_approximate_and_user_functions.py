"""Approximate jobs within their bounds; user functions against direct computation."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.operators.apply import map_partitions, partition_reduce, reduce_groups
from tessera.operators.profile import equal_width_histogram
from tessera.plans import auction, flowers, housing


def _bid_log(spark, folder):
    return spark.read.parquet(os.path.join(folder, "bid_log.parquet")).toPandas()


def _rank_ok(values, v, target, slack):
    ordered = np.sort(values)
    lo = np.searchsorted(ordered, v, side="left") + 1
    hi = np.searchsorted(ordered, v, side="right")
    return lo <= target + slack and hi >= target - slack


def test_medians_approx_rank_bound(spark, sf001):
    pdf = spark.read.parquet(os.path.join(sf001, "housing_tracts.parquet")).toPandas()
    for r in housing.housing_medians_approx(spark, sf001).collect():
        vals = pdf[r.column_name].dropna().astype(float).to_numpy()
        assert r.n == len(vals)
        assert _rank_ok(vals, r.median, math.ceil(len(vals) / 2), 0.001 * len(vals) + 1)


def test_item_bid_quartiles_rank_bound(spark, odd):
    pdf = _bid_log(spark, odd)
    for r in auction.item_bid_quartiles_approx(spark, odd).collect():
        vals = pdf[pdf["item"] == r.item]["bid"].dropna().to_numpy()
        assert r.n == len(vals)
        if not len(vals):
            assert r.bid_median is None
            continue
        for p, v in ((0.25, r.bid_q1), (0.5, r.bid_median), (0.75, r.bid_q3)):
            assert _rank_ok(vals, v, math.ceil(p * len(vals)), 0.01 * len(vals) + 1)
        assert r.bid_q1 <= r.bid_median <= r.bid_q3


def test_distinct_bidders_estimate_bound(spark, odd):
    pdf = _bid_log(spark, odd)
    exact = pdf.groupby(["item", "auction_type"])["bidder"].nunique()
    records = pdf.groupby(["item", "auction_type"]).size()
    for r in auction.item_distinct_bidders_approx(spark, odd).collect():
        e = exact[(r.item, r.auction_type)]
        assert r.records == records[(r.item, r.auction_type)]
        assert abs(r.bidders_approx - e) <= (1 if e < 20 else 0.05 * e)


def test_edit_distance_matches_brute_force(spark, odd):
    def lev(a: str, b: str) -> int:
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    rows = auction.bidder_item_edit_distance(spark, odd).collect()
    assert len(rows) == len(_bid_log(spark, odd))
    for r in rows:
        if r.bidder is None or r.item is None:
            assert r.distance is None
        else:
            assert r.distance == lev(r.bidder, r.item)


def test_reduce_groups_handles_a_hot_key(spark):
    # Made-up rows: one key holds a third of them.
    rng = np.random.default_rng(5)
    keys = np.where(rng.random(3000) < 0.34, "hot", rng.integers(0, 200, 3000).astype(str))
    pdf = pd.DataFrame({"k": keys, "v": rng.normal(size=3000)})
    pdf.loc[pdf.index[:5], "k"] = None
    df = spark.createDataFrame(pdf, "k string, v double").repartition(6)

    def top(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.groupby("k", dropna=False, sort=False)["v"].max().reset_index()

    got = {r.k: r.v for r in reduce_groups(df, ["k"], top, "k string, v double").collect()}
    want = {r.k: r["max(v)"] for r in df.groupBy("k").agg(F.max("v")).collect()}
    assert got == want


def test_bidder_max_price_matches_grouped_max(spark, odd):
    got = {r.bidder: r.max_price for r in auction.bidder_max_price(spark, odd).collect()}
    bids = spark.read.parquet(os.path.join(odd, "bid_log.parquet"))
    want = {r.bidder: r.m for r in bids.groupBy("bidder").agg(F.max("price").alias("m")).collect()}
    assert got == want


def test_partition_null_counts_do_not_depend_on_partitioning(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "flower_measurements.parquet"))
    results = []
    for parts in (1, 7):
        out = partition_reduce(df.repartition(parts), flowers.missing_per_column,
                               "column_name string, missing bigint", ["column_name"],
                               {"missing": "sum"})
        results.append({r.column_name: r.missing for r in out.collect()})
    assert results[0] == results[1]
    assert results[0] == df.toPandas().isna().sum().to_dict()


def test_partition_transform_equals_direct_pandas(spark, odd):
    out = flowers.flower_partition_transform(spark, odd).toPandas()
    direct = flowers.flower_shape(spark.read.parquet(
        os.path.join(odd, "flower_measurements.parquet")).toPandas())
    key = ["sample_id", "sepal_area", "petal_area"]
    a = out.sort_values(key, na_position="first").reset_index(drop=True)
    b = direct.sort_values(key, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_map_partitions_whole_partition(spark):
    df = spark.range(100).repartition(3)
    out = map_partitions(df, lambda pdf: pd.DataFrame({"n": [len(pdf)]}), "n long",
                         whole_partition=True)
    assert sum(r.n for r in out.collect()) == 100


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,), (None,)], "x double")
    rows = equal_width_histogram(df, "x", 5).orderBy("bin").collect()
    assert [r.counts for r in rows] == [2, 0, 0, 0, 1]
    assert [r.centroid for r in rows] == [1.0, 3.0, 5.0, 7.0, 9.0]
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert [r.counts for r in equal_width_histogram(const, "x", 5).orderBy("bin").collect()] == [2, 0, 0, 0, 0]
