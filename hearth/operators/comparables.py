"""Values listings from the nearest recent sales of similar homes.

Sales are indexed by a grid over type, size and place.  A listing first looks at the
cells close around it; only if these hold too few comparable sales does it look further
out, in wider cells.  A dense city is so compared at short range, and no listing is ever
compared with all sales.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.sources.sinks import work_table

EARTH_KM = 6371
# Distances within which comparable sales are searched for, one after the other.
REACH_KM = (0.6, 2.5, 10)
DAYS = 90
SIZE_RANGE = 0.2
NEAREST = 5
# Cells are this much larger than needed, so that rounding loses no sale.
SLACK = 1.001


def distance_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    north = F.sin(F.radians(other_lat - lat) / 2)
    east = F.sin(F.radians(other_long - long) / 2)
    a = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east * east
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _size_step(size: Column) -> Column:
    """Sizes that differ by at most the allowed range are at most one step apart
    downwards and one upwards."""
    return F.floor(F.log(size) / -math.log(1 - SIZE_RANGE))


def _cells(band: Column, degrees: float) -> Column:
    """How many cells a band of latitude is cut into.  They are wide enough for places
    in the bands beside it too."""
    edge = F.least((F.greatest(F.abs(band), F.abs(band + 1)) + 1) * degrees, F.lit(90.0))
    return F.greatest(F.lit(1), F.floor(F.cos(F.radians(edge)) * 360 / degrees))


def _cell(long: Column, cells: Column) -> Column:
    return F.floor((long + 180) / 360 * cells)


def within_reach(listings: DataFrame, sales: DataFrame, reach: float) -> DataFrame:
    """Each listing with every comparable sale at most ``reach`` km away."""
    degrees = math.degrees(reach / EARTH_KM) * SLACK
    band = F.floor(F.col("geo_lat") / degrees)
    cells = _cells(band, degrees)
    sold = sales.select(
        "type", _size_step(F.col("floor_size")).alias("step"), band.alias("band"),
        F.pmod(_cell(F.col("geo_long"), cells), cells).alias("cell"),
        F.struct("sold_price", "floor_size", "geo_lat", "geo_long").alias("sale"))
    near = listings.withColumn("step", F.explode(F.sequence(
        _size_step(F.col("floor_size") * ((1 - SIZE_RANGE) / SLACK)),
        _size_step(F.col("floor_size") * ((1 + SIZE_RANGE) * SLACK)))))
    near = near.withColumn("band", F.explode(F.sequence(band - 1, band + 1)))
    cells = _cells(F.col("band"), degrees)
    cell = _cell(F.col("geo_long"), cells)
    near = near.withColumn("cell", F.explode(F.array_distinct(F.transform(
        F.sequence(cell - 1, cell + 1), lambda c: F.pmod(c, cells)))))
    size = F.abs(F.col("sale.floor_size") - F.col("floor_size"))
    away = distance_km(F.col("geo_lat"), F.col("geo_long"),
                       F.col("sale.geo_lat"), F.col("sale.geo_long"))
    return (near.join(sold, ["type", "step", "band", "cell"])
            .where(size <= SIZE_RANGE * F.col("floor_size"))
            .withColumn("km", away).where(F.col("km") <= reach)
            .select("listing_id", "km",
                    (F.col("sale.sold_price") / F.col("sale.floor_size")).alias("per_sqft")))


def comparable_sales_value(listings: DataFrame, solds: DataFrame) -> DataFrame:
    """Every listing of the latest date with the median price per square foot of its
    nearest comparable sales (five, and any exactly as far as the fifth), the value this
    gives it, and its asking price in relation to that value."""
    latest = F.lit(listings.agg(F.max("date")).first()[0]).cast("date")
    active = listings.where(F.col("date") == latest)
    recent = (solds.where(F.col("date").between(F.date_sub(latest, DAYS), latest))
              .dropDuplicates([c for c in solds.columns if c != "load_date"])
              .where((F.col("sold_price") > 0) & (F.col("floor_size") > 0)))
    places = ["type", "floor_size", "geo_lat", "geo_long"]
    sales = work_table(recent.select("sold_price", *places).dropna(), "comparable-sales")
    waiting = active.select("listing_id", *places).dropna().where("floor_size > 0")
    by_distance = Window.partitionBy("listing_id").orderBy("km")
    found = None
    for reach in REACH_KM:
        near = within_reach(waiting, sales, reach)
        nearest = near.withColumn("place", F.rank().over(by_distance)).where(
            F.col("place") <= NEAREST)
        valued = work_table(nearest.groupBy("listing_id").agg(
            F.count("*").alias("comparable_sales"),
            F.median("per_sqft").alias("median_price_per_sqft")), "comparable-values")
        if reach != REACH_KM[-1]:
            valued = valued.where(F.col("comparable_sales") >= NEAREST)
            waiting = waiting.join(valued, "listing_id", "left_anti")
        found = valued if found is None else found.union(valued)
    value = F.col("median_price_per_sqft") * F.col("floor_size")
    return active.join(found, "listing_id", "left").select(
        "listing_id", "property_id", "price",
        F.coalesce("comparable_sales", F.lit(0).cast("long")).alias("comparable_sales"),
        "median_price_per_sqft", value.alias("comparable_value"),
        F.try_divide("price", value).alias("asking_ratio"))
