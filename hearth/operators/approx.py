"""Approximate aggregates for large groups.

Quantiles use Spark's ``percentile_approx`` (a mergeable sketch per group,
rank error at most ``n / accuracy``), and distinct counts a HyperLogLog
sketch that is exact for small groups, so no group ever needs its values in one
place and every table is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.metro import attach_metro, market_name
from hearth.operators.quality import tagged
from hearth.operators.sales import dated_sales

# Rank error at most n / ACCURACY, well inside one percent of the group.
ACCURACY = 10_000
# A sketch of 2 ** 14 registers is within one percent for most groups.
SKETCH_BITS = 14


def approx_median_sold_price(solds: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Monthly sales per market and type with an approximate median price."""
    rows = dated_sales(solds).select("sold_month", "zip", "type", "sold_price")
    rows = (attach_metro(rows, zip_metros, with_display=True)
            .where(F.col("type").isNotNull())
            .withColumn("market_name", market_name(F.col("display_name"), F.col("metro"))))
    return rows.groupBy("sold_month", "market_name", "type").agg(
        F.percentile_approx("sold_price", 0.5, ACCURACY).cast("double")
        .alias("approx_median_sold_price"),
        F.count("*").alias("sold_count"))


def approx_distinct_properties_by_week(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and estimated distinct property ids per table and date."""
    stacked = tagged(tables, "date", "property_id")
    sketch = F.hll_sketch_agg("property_id", F.lit(SKETCH_BITS))
    return stacked.groupBy("table_name", "date").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_properties"))


def approx_listing_price_quantiles(listings: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Per metro: joined listing rows and approximate 10th, 50th and 90th
    percentile asking prices."""
    rows = attach_metro(listings.select("zip", "price"), zip_metros)
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], ACCURACY)
    out = rows.groupBy("metro").agg(F.count("*").alias("listing_rows"), q.alias("_q"))
    return out.select("metro", "listing_rows", F.col("_q")[0].alias("p10"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
