"""Per-metro market snapshots over the weekly listing and pending tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.joins import left_join_keyed
from hearth.operators.median import group_medians
from hearth.operators.metro import attach_metro, market_name
from hearth.operators.sales import dated_sales, distinct_sales


def weekly_market_snapshot(listings: DataFrame, pendings: DataFrame,
                           zip_metros: DataFrame) -> DataFrame:
    """Per date and metro: active listings, their exact median price, pending
    listings and the pending-to-active ratio (rows multiply over mapping rows)."""
    active = group_medians(attach_metro(listings.select("date", "zip", "price"), zip_metros),
                           ["date", "metro"], [F.count("*").alias("active_listings")],
                           {"median_list_price": F.col("price")})
    pending = (attach_metro(pendings.select("date", "zip"), zip_metros)
               .groupBy("date", "metro").agg(F.count("*").alias("pending_listings")))
    out = active.join(pending, ["date", "metro"], "full")
    active_n = F.coalesce("active_listings", F.lit(0)).cast("bigint")
    pending_n = F.coalesce("pending_listings", F.lit(0)).cast("bigint")
    return out.select("date", "metro", active_n.alias("active_listings"), "median_list_price",
                      pending_n.alias("pending_listings"),
                      F.try_divide(pending_n.cast("double"), active_n).alias("pending_ratio"))


def days_on_market_by_metro(pendings: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Per month and metro of each contract's first pending row: new contracts
    and their median days on market."""
    first = pendings.groupBy("pending_id").agg(
        F.min_by(F.struct("date", "zip", "days_on_market"), F.col("date")).alias("_f"))
    rows = first.select("_f.*").withColumn("month", F.date_format("date", "yyyy-MM"))
    out = group_medians(attach_metro(rows, zip_metros), ["month", "metro"],
                        [F.count("*").alias("new_pendings")],
                        {"median_days_on_market": F.col("days_on_market")})
    return out.select("month", "metro", "new_pendings", "median_days_on_market")


def price_per_sqft_by_metro(listings: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Per date and metro: listings with a price and floor size, and the exact
    median asking price per square foot."""
    rows = (listings.where(F.col("price").isNotNull() & (F.col("floor_size") > 0))
            .select("date", "zip", (F.col("price") / F.col("floor_size")).alias("_v")))
    out = group_medians(attach_metro(rows, zip_metros), ["date", "metro"],
                        [F.count("*").alias("listings")], {"median_price_per_sqft": F.col("_v")})
    return out.select("date", "metro", "listings", "median_price_per_sqft")


def state_price_trend(listings: DataFrame) -> DataFrame:
    """Per snapshot date and state (NULL is a group): single-family listings,
    their exact median asking price, the median of exactly seven days earlier
    and the change in percent (NULL without a previous week or when it was 0)."""
    rows = listings.where(F.col("type") == "single_family").select("date", "state", "price")
    weekly = group_medians(rows, ["date", "state"], [F.count("*").alias("listings")],
                           {"median_price": F.col("price")})
    previous = weekly.select(F.date_add("date", 7).alias("_date"), F.col("state").alias("_state"),
                             F.col("median_price").alias("previous_median_price"))
    cond = (weekly["date"] == previous["_date"]) & weekly["state"].eqNullSafe(previous["_state"])
    out = weekly.join(previous, cond, "left")
    change = F.try_divide(F.col("median_price") - F.col("previous_median_price"),
                          F.col("previous_median_price")) * 100.0
    return out.select("date", "state", "listings", "median_price", "previous_median_price",
                      change.alias("change_pct"))


def contract_outcomes(pendings: DataFrame, solds: DataFrame) -> DataFrame:
    """One row per contract (``pending_id``) from its first pending row:
    ``date``, ``zip``, ``property_id``, ``agent_office`` and ``days_to_sale``,
    the days until the property's next sale delivery on or after that day
    (NULL if none)."""
    from pyspark.sql import Window

    first = pendings.groupBy("pending_id").agg(
        F.min_by(F.struct("date", "zip", "property_id", "agent_office"), F.col("date")).alias("_f"))
    starts = first.select("pending_id", "_f.*")
    # Next sale delivery on or after each start day, per property: one row per
    # distinct start day and sale day, at most two per snapshot date.
    days = (starts.where(F.col("property_id").isNotNull())
            .select("property_id", F.unix_date("date").alias("_t")).distinct()
            .withColumn("_start", F.lit(True))
            .unionByName(solds.where(F.col("property_id").isNotNull())
                         .select("property_id", F.unix_date("date").alias("_t")).distinct()
                         .withColumn("_start", F.lit(False))))
    ahead = Window.partitionBy("property_id").orderBy("_t").rangeBetween(0, Window.unboundedFollowing)
    nxt = (days.withColumn("_sale", F.min(F.when(~F.col("_start"), F.col("_t"))).over(ahead))
           .where(F.col("_start"))
           .select("property_id", F.date_from_unix_date("_t").alias("date"),
                   (F.col("_sale") - F.col("_t")).alias("days_to_sale")))
    return left_join_keyed(starts, nxt, ["property_id", "date"])


def pending_conversion_by_metro(pendings: DataFrame, solds: DataFrame,
                                zip_metros: DataFrame) -> DataFrame:
    """Per month of each contract's first pending row and metro: new
    contracts, those whose property shows up in the sale records on or after
    that day, the conversion rate and the median days until that delivery."""
    rows = contract_outcomes(pendings, solds).withColumn("month", F.date_format("date", "yyyy-MM"))
    rows = attach_metro(rows, zip_metros)
    out = group_medians(rows, ["month", "metro"],
                        [F.count("*").alias("new_pendings"),
                         F.count("days_to_sale").alias("converted")],
                        {"median_days_to_sale": F.col("days_to_sale")})
    return out.select("month", "metro", "new_pendings", "converted",
                      (F.col("converted") / F.col("new_pendings")).alias("conversion_rate"),
                      "median_days_to_sale")


def agent_office_conversion(pendings: DataFrame, solds: DataFrame) -> DataFrame:
    """Per agent office of each contract's first pending row (NULL is a
    group): contracts, those whose property later shows up in the sale
    records, the conversion rate and the median days until that delivery."""
    rows = contract_outcomes(pendings, solds)
    out = group_medians(rows, ["agent_office"],
                        [F.count("*").alias("contracts"),
                         F.count("days_to_sale").alias("converted")],
                        {"median_days_to_sale": F.col("days_to_sale")})
    return out.select("agent_office", "contracts", "converted",
                      (F.col("converted") / F.col("contracts")).alias("conversion_rate"),
                      "median_days_to_sale")


AGE_BUCKETS = (("1", 1, 1), ("2-4", 2, 4), ("5-12", 5, 12), ("13+", 13, None))


def inventory_age_by_metro(listings: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Per snapshot date, metro and age bucket (weeks this listing id has been
    in the snapshots so far: 1, 2-4, 5-12, 13+): active listing rows."""
    from pyspark.sql import Window

    spell = Window.partitionBy("listing_id").orderBy("date")
    weeks = F.row_number().over(spell)
    bucket = None
    for name, low, high in AGE_BUCKETS:
        cond = (weeks >= low) if high is None else weeks.between(low, high)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    rows = listings.select("date", "zip", bucket.alias("age_bucket"))
    return (attach_metro(rows, zip_metros).groupBy("date", "metro", "age_bucket")
            .agg(F.count("*").alias("listings")))


def price_cut_share_by_metro(listings: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Per snapshot date and metro: listings whose listing id also had a
    price exactly seven days earlier (both prices non-NULL), how many of them
    cut the price, that share, and the median cut in percent of the old price."""
    cur = listings.select("date", "listing_id", "zip", "price")
    prev = listings.select(F.date_add("date", 7).alias("date"), "listing_id",
                           F.col("price").alias("_prev"))
    rows = (cur.join(prev, ["date", "listing_id"])
            .where(F.col("price").isNotNull() & F.col("_prev").isNotNull())
            .withColumn("_cut", F.when(F.col("price") < F.col("_prev"),
                                       F.try_divide((F.col("_prev") - F.col("price")).cast("double"),
                                                    F.col("_prev")) * 100.0)))
    rows = attach_metro(rows, zip_metros)
    out = group_medians(rows, ["date", "metro"],
                        [F.count("*").alias("comparable_listings"),
                         F.count_if(F.col("price") < F.col("_prev")).alias("price_cuts")],
                        {"median_cut_pct": F.col("_cut")})
    return out.select("date", "metro", "comparable_listings", "price_cuts",
                      (F.col("price_cuts") / F.col("comparable_listings")).alias("cut_share"),
                      "median_cut_pct")


def week_by_market(listings: DataFrame, pendings: DataFrame, solds: DataFrame,
                   zip_metros: DataFrame, week: str | None = None) -> DataFrame:
    """One week (default: that of the latest listings) per market: listings, contracts
    and sales dated that day, listings withdrawn since seven days earlier (NULL ids
    ignored), and the median prices of listings and sales."""
    day = F.lit(week or listings.agg(F.max("date")).first()[0]).cast("date")

    def tagged(df: DataFrame, kind: str) -> DataFrame:
        price = {"listing": F.col("price"), "sale": F.col("sold_price")}.get(kind, F.lit(None))
        return df.select("zip", F.lit(kind).alias("kind"), price.cast("bigint").alias("price"))

    now, waiting = listings.where(F.col("date") == day), pendings.where(F.col("date") == day)
    active = now.select("property_id").union(waiting.select("property_id")).distinct()
    gone = (listings.where((F.col("date") == F.date_sub(day, 7)) & F.col("property_id").isNotNull())
            .join(active, "property_id", "left_anti"))
    rows = reduce(DataFrame.unionByName, [
        tagged(now, "listing"), tagged(waiting, "pending"), tagged(gone, "withdrawn"),
        tagged(solds.where(F.col("date") == day), "sale")])
    rows = attach_metro(rows, zip_metros, with_display=True).withColumn(
        "market_name", market_name(F.col("display_name"), F.col("metro")))

    def count(kind: str) -> F.Column:
        return F.count_if(F.col("kind") == kind)

    return group_medians(
        rows, ["market_name"],
        [count("listing").alias("active_listings"), count("pending").alias("pending_listings"),
         count("withdrawn").alias("withdrawn"), count("sale").alias("sales")],
        {"median_list_price": F.when(F.col("kind") == "listing", F.col("price")),
         "median_sold_price": F.when(F.col("kind") == "sale", F.col("price"))}).select(
        day.alias("date"), "market_name", "active_listings", "median_list_price",
        "pending_listings", "withdrawn", "sales", "median_sold_price")


def months_of_supply(listings: DataFrame, solds: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Per month with listings and market: listings on the month's latest date, sales
    of the month (a reloaded sale counts once), and how many months the listings
    would last at that pace."""
    last_days = listings.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.max("date").alias("date"))
    # One row per calendar month.
    last_days = F.broadcast(last_days)
    stock = listings.select("date", "zip").join(last_days, "date").select(
        "month", "zip", F.lit(1).alias("_listed"))
    sales = dated_sales(distinct_sales(solds))
    sold = sales.withColumnRenamed("sold_month", "month").join(
        last_days, "month", "left_semi").select("month", "zip", F.lit(0).alias("_listed"))
    rows = attach_metro(stock.unionByName(sold), zip_metros, with_display=True).withColumn(
        "market_name", market_name(F.col("display_name"), F.col("metro")))
    return rows.groupBy("month", "market_name").agg(
        F.count_if(F.col("_listed") == 1).alias("active_listings"),
        F.count_if(F.col("_listed") == 0).alias("sales")).withColumn(
        "months_of_supply", F.try_divide("active_listings", "sales"))
