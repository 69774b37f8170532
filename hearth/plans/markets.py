"""Per-metro market snapshot jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import comparables
from hearth.operators import markets as M
from hearth.sources.tables import Tables


def weekly_market_snapshot(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.weekly_market_snapshot(t.listings, t.pendings, t.zip_metros)


def days_on_market_by_metro(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.days_on_market_by_metro(t.pendings, t.zip_metros)


def price_per_sqft_by_metro(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.price_per_sqft_by_metro(t.listings, t.zip_metros)


def state_price_trend(spark: SparkSession, base: str) -> DataFrame:
    return M.state_price_trend(Tables(spark, base).listings)


def pending_conversion_by_metro(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.pending_conversion_by_metro(t.pendings, t.solds, t.zip_metros)


def inventory_age_by_metro(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.inventory_age_by_metro(t.listings, t.zip_metros)


def price_cut_share_by_metro(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.price_cut_share_by_metro(t.listings, t.zip_metros)


def agent_office_conversion(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.agent_office_conversion(t.pendings, t.solds)


def months_of_supply(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.months_of_supply(t.listings, t.solds, t.zip_metros)


def comparable_sales_value(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return comparables.comparable_sales_value(t.listings, t.solds)
