"""Property lookup and history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import address_index as A
from hearth.operators import properties as P
from hearth.session import work_dir
from hearth.sources.sinks import report, work_table
from hearth.sources.tables import Tables

TARGET_WEEK = "2025-04-25"


def common_properties(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                      single_family: bool = False, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = P.common_properties(t.listings, t.pendings, t.solds, week, single_family)
    return report(spark, df, "common_properties", output_dir)


def common_properties_sold_only(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                                single_family: bool = False,
                                output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = P.common_properties(t.listings, t.pendings, t.solds, week, single_family, sold_only=True)
    return report(spark, df, "common_properties_sold_only", output_dir)


def find_address(spark: SparkSession, base: str, text: str = "juniper",
                 output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return report(spark, P.find_address(t.listings, t.pendings, t.solds, text), "found_addresses",
                  output_dir)


def search_addresses(spark: SparkSession, base: str, text: str = "juniper",
                     index: str | None = None) -> DataFrame:
    """The rows that ``find_address`` returns, read through an address index.  ``index``
    is the folder of one that exists already; without it the stored tables get a new one."""
    sources = ["listings", "pendings", "solds"]
    if index is None:
        t, index = Tables(spark, base), work_dir(spark, "address-index")
        A.build_address_index(dict(zip(sources, (t.listings, t.pendings, t.solds))), index)
    return A.search_address_index(spark, index, sources, text)


def property_timeline(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.property_timeline(t.listings, t.pendings, t.solds)


def relisted_properties(spark: SparkSession, base: str) -> DataFrame:
    return P.relisted_properties(Tables(spark, base).listings)


def listing_outcomes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.listing_outcomes(t.listings, t.pendings, t.solds)


def type_changes(spark: SparkSession, base: str) -> DataFrame:
    return P.type_changes(Tables(spark, base).listings)


def listing_price_changes(spark: SparkSession, base: str) -> DataFrame:
    return P.listing_price_changes(Tables(spark, base).listings)


def new_listings_by_week(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.new_listings_by_week(t.listings, t.pendings)


def weekly_inventory_flow(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.weekly_inventory_flow(t.listings, t.pendings)


def listing_history(spark: SparkSession, base: str) -> DataFrame:
    """The change history of all listings, kept as a table of its own."""
    return work_table(P.listing_history(Tables(spark, base).listings), "listing_history")


def sale_histories(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.sale_histories(t.solds, t.listings, t.pendings)


def agent_office_sale_to_list(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.agent_office_sale_to_list(t.pendings, t.solds)
