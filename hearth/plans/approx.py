"""Approximate-aggregate jobs and property identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import approx as A
from hearth.operators.identity import property_groups, property_register as register_properties
from hearth.schemas import FACT_TABLES
from hearth.session import ensure_checkpoint_dir
from hearth.sources.sinks import work_table
from hearth.sources.tables import Tables


def approx_median_sold_price(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.approx_median_sold_price(t.solds, t.zip_metros)


def approx_distinct_properties_by_week(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.approx_distinct_properties_by_week({name: t[name] for name in FACT_TABLES})


def approx_listing_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.approx_listing_price_quantiles(t.listings, t.zip_metros)


def property_identity_resolution(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, base)
    return property_groups([t.listings, t.pendings, t.solds])


def property_register(spark: SparkSession, base: str) -> DataFrame:
    """The current record of every property, kept as a table of its own."""
    t = Tables(spark, base)
    groups = work_table(property_identity_resolution(spark, base), "property_groups")
    return work_table(register_properties(t.listings, t.pendings, t.solds, groups), "property_register")
