"""Physical plans: native jobs stay in the JVM, filters and column choices reach the scan."""

from __future__ import annotations

import pytest

from tessera.plans import auction, categories, dates, flowers, housing, tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    auction.auction_closing_summary, auction.bidder_activity_summary, auction.late_bid_report,
    auction.top_bidder_item_sums, auction.bidder_item_price_rollup, auction.item_bidder_lists,
    auction.bid_derived_columns, categories.category_token_counts, dates.date_pair_days,
    flowers.flower_totals_appended, housing.housing_keyed_sample, housing.ptratio_transforms,
    tables.column_null_counts,
])
def test_native_jobs_have_no_python_nodes(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_are_pushed_to_the_scan(spark, sf0001):
    plan = _plan(auction.hot_auction_bids_500(spark, sf0001))
    assert "PushedFilters: [IsNotNull(bid), IsNotNull(auctionid), GreaterThanOrEqual(bid,500.0), EqualTo(auctionid,1700000001)]" in plan
    plan = _plan(housing.chas_filtered_aggregates(spark, sf0001))
    assert "LessThanOrEqual(indus,5.0)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(auction.top_bidder_item_sums(spark, sf0001))
    assert "ReadSchema: struct<bid:double,bidder:string,item:string>" in plan
    plan = _plan(auction.late_bid_report(spark, sf0001))
    assert "ReadSchema: struct<bid_id:bigint,bid_ts:timestamp,ingested_at:timestamp>" in plan


def test_top_k_keeps_only_k_rows_per_partition(spark, sf0001):
    plan = _plan(auction.first_six_bids(spark, sf0001))
    assert "TakeOrderedAndProject(limit=6" in plan
