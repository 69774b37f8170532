"""Physical plans: no Python in the hot path, filters reach the scan,
no nested-loop joins outside the pattern lookup."""

from __future__ import annotations

import pytest

from hearth.operators import loading, markets, properties, quality, sales
from hearth.operators import withdrawals as W
from hearth.sources.tables import Tables

WEEK = "2025-04-25"

PLANS = {
    "withdrawn_listings": lambda t: W.withdrawn_listings(t.listings, t.pendings, WEEK),
    "withdrawal_history": lambda t: W.withdrawal_history(t.listings, t.pendings),
    "withdrawal_state_stats": lambda t: W.withdrawal_state_stats(
        t.listings, t.pendings, t.zip_metros, WEEK),
    "solds_summary": lambda t: sales.monthly_summary(t.solds, t.zip_metros),
    "common_properties": lambda t: properties.common_properties(
        t.listings, t.pendings, t.solds, WEEK),
    "find_address": lambda t: properties.find_address(t.listings, t.pendings, t.solds, "oak"),
    "weekly_market_snapshot": lambda t: markets.weekly_market_snapshot(
        t.listings, t.pendings, t.zip_metros),
    "listing_outcomes": lambda t: properties.listing_outcomes(t.listings, t.pendings, t.solds),
    "relisted_properties": lambda t: properties.relisted_properties(t.listings),
    "type_changes": lambda t: properties.type_changes(t.listings),
    "daily_counts": lambda t: quality.daily_counts(
        {"listing_snaps": t.listings, "pending_snaps": t.pendings}),
    "feed_rejects": lambda t: loading.feed_rejects(t.feed_lines, "2025-07-05"),
    "new_listings_by_week": lambda t: properties.new_listings_by_week(t.listings, t.pendings),
    "weekly_inventory_flow": lambda t: properties.weekly_inventory_flow(t.listings, t.pendings),
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(PLANS))
def test_no_python_and_no_nested_loops(spark, sf_small, name):
    plan = plan_text(PLANS[name](Tables(spark, sf_small)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_single_week_filters_reach_the_scan(spark, sf_small):
    plan = plan_text(PLANS["withdrawn_listings"](Tables(spark, sf_small)))
    assert "EqualTo(date,2025-04-18)" in plan
    assert "EqualTo(date,2025-04-25)" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_text(sales.sold_date_coverage(Tables(spark, sf_small).solds))
    assert "ReadSchema: struct<date:date,listed_on:string,pending_on:string>" in plan


def test_week_filter_prunes_warehouse_partitions(spark, sf_tiny, tmp_path):
    from pyspark.sql import functions as F

    from hearth.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create("listing_snaps", Tables(spark, sf_tiny).listings)
    df = wh.read("listing_snaps").where(F.col("date") == F.lit("2025-04-18").cast("date"))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(date" in plan and "= 2025-04-18" in plan
    assert df.count() == Tables(spark, sf_tiny).listings.where("date = '2025-04-18'").count()
