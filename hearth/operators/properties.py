"""Property-level views across the listing, pending and sale tables.

Sequences per property (relistings, type changes, pending outcomes) are
computed with windows over per-listing or per-day aggregates, never by
pairing every row of a property with every other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numbers import sale_to_list_ratio
from hearth.functions.text import contains_like
from hearth.operators.joins import left_join_keyed
from hearth.operators.median import group_medians
from hearth.operators.sales import distinct_sales
from hearth.operators.withdrawals import only_type
from hearth.schemas import columns

COMMON_KEYS = ("date", "property_id", "county_fips_code", "street_address", "city", "state", "zip")
# Buckets that share out the pairs of NULL property ids with NULL-id sales.
NULL_SALT = 64


def common_properties(listings: DataFrame, pendings: DataFrame, solds: DataFrame, week: str,
                      single_family: bool = False, sold_only: bool = False) -> DataFrame:
    """One week's listings and pendings side by side (a full outer join on the
    property and address keys, NULL matching NULL), then every sale of the
    property (NULL ids match each other).  ``sold_only`` keeps only rows with
    at least one sale."""
    t = F.to_date(F.lit(week))
    left = only_type(listings.where(F.col("date") == t), single_family).select(
        *[F.col(k).alias(f"l_{k}") for k in COMMON_KEYS], "listing_id",
        F.col("price").alias("listing_price"))
    right = only_type(pendings.where(F.col("date") == t), single_family).select(
        *[F.col(k).alias(f"p_{k}") for k in COMMON_KEYS], "pending_id",
        F.col("price").alias("pending_price"), "days_in_contract")
    cond = reduce(lambda a, b: a & b,
                  [left[f"l_{k}"].eqNullSafe(right[f"p_{k}"]) for k in COMMON_KEYS])
    sides = left.join(right, cond, "full").select(
        *[F.coalesce(f"l_{k}", f"p_{k}").alias(k) for k in COMMON_KEYS],
        "listing_id", "pending_id", "listing_price", "pending_price", "days_in_contract")
    sales = solds.select(F.col("property_id").alias("_sale_pid"), "sold_date", "sold_price")
    how = "inner" if sold_only else "left"
    # NULL ids match every NULL-id sale: that group is salted so its pairs
    # are produced by NULL_SALT tasks instead of one.  Each NULL-id row goes
    # to one bucket (a hash of its values), every NULL-id sale to all buckets,
    # and whatever has an id to bucket 0.
    bucket = F.pmod(F.xxhash64(*COMMON_KEYS, "listing_id", "pending_id", "listing_price",
                               "pending_price", "days_in_contract"), F.lit(NULL_SALT)).cast("int")
    sides = sides.withColumn("_salt", F.when(F.col("property_id").isNull(), bucket).otherwise(0))
    buckets = F.when(F.col("_sale_pid").isNull(), F.sequence(F.lit(0), F.lit(NULL_SALT - 1)))
    sales = sales.withColumn("_sale_salt", F.explode(F.coalesce(buckets, F.array(F.lit(0)))))
    joined = sides.join(sales, (F.col("_salt") == F.col("_sale_salt"))
                        & F.col("property_id").eqNullSafe(F.col("_sale_pid")), how)
    return joined.select("date", "property_id", "listing_id", "pending_id", "county_fips_code",
                         "street_address", "city", "state", "zip", "listing_price",
                         "pending_price", "days_in_contract", "sold_date", "sold_price")


def find_address(listings: DataFrame, pendings: DataFrame, solds: DataFrame,
                 text: str) -> DataFrame:
    """Rows of all three tables whose street address contains ``text`` (LIKE
    wildcards, ASCII case folded), united by column name with a ``source`` tag."""
    parts = [df.where(contains_like(F.col("street_address"), text))
             .select(F.lit(tag).alias("source"), *df.columns)
             for tag, df in (("listings", listings), ("pendings", pendings), ("solds", solds))]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True)


def property_timeline(listings: DataFrame, pendings: DataFrame, solds: DataFrame) -> DataFrame:
    """Per property id: listing span, weeks and listings; pending span and
    weeks; sale rows and last delivery.  Each table is aggregated per id,
    then the (at most three) partial rows per id are merged."""
    pid = F.col("property_id")
    lst = listings.where(pid.isNotNull()).groupBy("property_id").agg(
        F.min("date").alias("first_listed"), F.max("date").alias("last_listed"),
        F.count_distinct("date").alias("listed_weeks"),
        F.count_distinct("listing_id").alias("listings"))
    pnd = pendings.where(pid.isNotNull()).groupBy("property_id").agg(
        F.min("date").alias("first_pending"), F.max("date").alias("last_pending"),
        F.count_distinct("date").alias("pending_weeks"))
    sld = solds.where(pid.isNotNull()).groupBy("property_id").agg(
        F.count("*").alias("sale_rows"), F.max("date").alias("last_delivery"))
    merged = lst.unionByName(pnd, allowMissingColumns=True).unionByName(
        sld, allowMissingColumns=True)
    zero = F.lit(0).cast("bigint")
    return merged.groupBy("property_id").agg(
        F.max("first_listed").alias("first_listed"), F.max("last_listed").alias("last_listed"),
        F.coalesce(F.max("listed_weeks"), zero).alias("listed_weeks"),
        F.coalesce(F.max("listings"), zero).alias("listings"),
        F.max("first_pending").alias("first_pending"), F.max("last_pending").alias("last_pending"),
        F.coalesce(F.max("pending_weeks"), zero).alias("pending_weeks"),
        F.coalesce(F.max("sale_rows"), zero).alias("sale_rows"),
        F.max("last_delivery").alias("last_delivery"))


def listing_spells(listings: DataFrame) -> DataFrame:
    """Per ``(property_id, listing_id)``: first and last date and the price on each."""
    return listings.where(F.col("property_id").isNotNull()).groupBy("property_id", "listing_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("price", "date").alias("first_price"),
        F.max_by("price", "date").alias("last_price"))


def relisted_properties(listings: DataFrame) -> DataFrame:
    """Listings that follow an ended listing of the same property.

    The answer for a listing depends only on its property and first date,
    and the candidates only on their property and last date, so both sides
    are first reduced to one row per property and day (the best ending spell
    of each day: latest, then smallest id).  Per property, days merge into one
    ordered stream (starts before ends on the same day, since the earlier
    spell must end strictly before); a running maximum over ends gives each
    start day its previous spell.  A window thus holds at most two rows per
    snapshot date, however many listings a property has; the answers join
    back to the listings on ``(property_id, first_date)``.
    """
    spells = listing_spells(listings)
    end_type = "struct<d:date,low_id:bigint,id:bigint,price:bigint>"
    ends = (spells.groupBy("property_id", F.col("last_date").alias("_t"))
            .agg(F.max(F.struct(F.col("last_date").alias("d"),
                                F.bitwise_not("listing_id").alias("low_id"),
                                F.col("listing_id").alias("id"),
                                F.col("last_price").alias("price"))).alias("_end"))
            .withColumn("_kind", F.lit(1)))
    starts = (spells.select("property_id", F.col("first_date").alias("_t")).distinct()
              .withColumn("_kind", F.lit(0))
              .withColumn("_end", F.lit(None).cast(end_type)))
    w = (Window.partitionBy("property_id").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    previous = (starts.unionByName(ends).withColumn("_prev", F.max("_end").over(w))
                .where((F.col("_kind") == 0) & F.col("_prev").isNotNull())
                .select("property_id", F.col("_t").alias("first_date"), "_prev"))
    found = spells.join(previous, ["property_id", "first_date"])
    return found.select(
        "property_id", "listing_id", "first_date",
        F.col("_prev.id").alias("previous_listing_id"),
        F.col("_prev.d").alias("previous_last_date"),
        F.datediff("first_date", F.col("_prev.d")).alias("gap_days"),
        (F.col("first_price") - F.col("_prev.price")).alias("price_change"))


def listing_outcomes(listings: DataFrame, pendings: DataFrame, solds: DataFrame) -> DataFrame:
    """Per listing id: span, weeks listed, outcome (active, pending, gone) and
    whether the property later sold."""
    latest = listings.agg(F.max("date")).first()[0]
    per = listings.groupBy("listing_id").agg(
        F.max(F.when(F.col("property_id").isNotNull(), F.struct("date", "property_id")))
        .getField("property_id").alias("property_id"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("weeks_listed"))
    # Earliest pending day on or after each start day, from one ordered
    # stream per property of distinct start days and distinct pending days
    # (at most two rows per snapshot date, however many listings it has).
    starts = (per.where(F.col("property_id").isNotNull())
              .select("property_id", F.unix_date("first_date").alias("_t")).distinct()
              .withColumn("_start", F.lit(True)))
    pdays = (pendings.where(F.col("property_id").isNotNull())
             .select("property_id", F.unix_date("date").alias("_t")).distinct()
             .withColumn("_start", F.lit(False)))
    ahead = (Window.partitionBy("property_id").orderBy("_t")
             .rangeBetween(0, Window.unboundedFollowing))
    nxt = (starts.unionByName(pdays)
           .withColumn("_next_pending", F.min(F.when(~F.col("_start"), F.col("_t"))).over(ahead))
           .where(F.col("_start"))
           .select("property_id", F.date_from_unix_date("_t").alias("first_date"),
                   F.date_from_unix_date("_next_pending").alias("_next_pending")))
    sold = (solds.where(F.col("property_id").isNotNull()).groupBy("property_id")
            .agg(F.max("date").alias("_last_sale")))
    out = left_join_keyed(left_join_keyed(per, nxt, ["property_id", "first_date"]), sold,
                          ["property_id"])
    outcome = (F.when(F.col("last_date") == F.lit(latest), "active")
               .when(F.col("_next_pending") <= F.date_add("last_date", 7), "pending")
               .otherwise("gone"))
    return out.select("listing_id", "property_id", "first_date", "last_date", "weeks_listed",
                      outcome.alias("outcome"),
                      F.coalesce(F.col("_last_sale") >= F.col("first_date"), F.lit(False))
                      .alias("sold"))


def type_changes(listings: DataFrame) -> DataFrame:
    """Listing days where a property shows a type it did not have on its
    previous listing day."""
    days = listings.where(F.col("property_id").isNotNull()).groupBy("property_id", "date").agg(
        F.collect_set("type").alias("_types"), F.min("type").alias("_min_type"))
    w = Window.partitionBy("property_id").orderBy("date")
    seq = days.select("property_id", "date", "_types",
                      F.lag("date").over(w).alias("previous_date"),
                      F.lag("_types").over(w).alias("_prev_types"),
                      F.lag("_min_type").over(w).alias("previous_type"))
    rows = seq.where(F.col("previous_date").isNotNull()).select(
        "property_id", "date", F.explode("_types").alias("type"), "previous_date",
        "_prev_types", "previous_type")
    return rows.where(~F.array_contains("_prev_types", F.col("type"))).select(
        "property_id", "date", "type", "previous_date", "previous_type")


def listing_price_changes(listings: DataFrame) -> DataFrame:
    """Asking-price changes of the same listing id from one week to the next."""
    cur = listings.select("date", "listing_id", "property_id", "price")
    prev = listings.select(F.date_add("date", 7).alias("date"), "listing_id",
                           F.col("price").alias("previous_price"))
    out = cur.join(prev, ["date", "listing_id"]).where(
        F.col("price").isNotNull() & F.col("previous_price").isNotNull()
        & (F.col("price") != F.col("previous_price")))
    change = F.try_divide((F.col("price") - F.col("previous_price")).cast("double"),
                          F.col("previous_price")) * 100.0
    return out.select("date", "listing_id", "property_id", "previous_price", "price",
                      change.alias("change_pct"))


def _weeks_with_prior(listings: DataFrame) -> DataFrame:
    """Listing dates T whose T - 7 also has listing rows (one row per date)."""
    dates = listings.select("date").distinct()
    prior = dates.select(F.date_add("date", 7).alias("date"))
    return dates.join(prior, "date", "left_semi")


def new_listings_by_week(listings: DataFrame, pendings: DataFrame) -> DataFrame:
    """Per week and state: listings, and those whose property was neither
    listed nor pending the week before."""
    weeks = F.broadcast(_weeks_with_prior(listings))
    cur = listings.join(weeks, "date", "left_semi").select("date", "state", "property_id")
    seen = (listings.select(F.date_add("date", 7).alias("date"), "property_id")
            .unionByName(pendings.select(F.date_add("date", 7).alias("date"), "property_id"))
            .where(F.col("property_id").isNotNull()).distinct().withColumn("_seen", F.lit(True)))
    out = left_join_keyed(cur, seen, ["date", "property_id"])
    is_new = F.col("property_id").isNotNull() & F.col("_seen").isNull()
    return out.groupBy("date", "state").agg(F.count("*").alias("current_listings"),
                                            F.count_if(is_new).alias("new_listings"))


def weekly_inventory_flow(listings: DataFrame, pendings: DataFrame) -> DataFrame:
    """Per week and state: where last week's listings went (still listed,
    pending, withdrawn, or NULL id)."""
    weeks = F.broadcast(_weeks_with_prior(listings))
    prior = (listings.select(F.date_add("date", 7).alias("date"), "state", "property_id")
             .join(weeks, "date", "left_semi"))
    now = (listings.select("date", "property_id", F.lit(1).alias("_l"), F.lit(0).alias("_p"))
           .unionByName(pendings.select("date", "property_id", F.lit(0).alias("_l"),
                                        F.lit(1).alias("_p")))
           .where(F.col("property_id").isNotNull())
           .groupBy("date", "property_id").agg(F.max("_l").alias("_l"), F.max("_p").alias("_p")))
    out = left_join_keyed(prior, now, ["date", "property_id"])
    null_id = F.col("property_id").isNull()
    listed = ~null_id & (F.col("_l") == 1)
    pending = ~null_id & ~F.coalesce(F.col("_l") == 1, F.lit(False)) & (F.col("_p") == 1)
    withdrawn = ~null_id & F.col("_l").isNull()
    return out.groupBy("date", "state").agg(
        F.count("*").alias("prior_week_listings"), F.count_if(listed).alias("listed"),
        F.count_if(pending).alias("pending"), F.count_if(withdrawn).alias("withdrawn"),
        F.count_if(null_id).alias("null_id"))


def listing_history(listings: DataFrame) -> DataFrame:
    """One row per listing and period in which none of its values changed, with the
    names of those that changed at its start."""
    values = [c for c in listings.columns if c not in ("date", "listing_id", "load_date")]
    spell = Window.partitionBy("listing_id").orderBy("date")
    rows = listings.select("listing_id", "date", F.struct(*values).alias("_now")).withColumn(
        "_before", F.lag("_now").over(spell))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]))
    first = F.col("_before").isNull()
    rows = rows.withColumn("_changed", F.when(first, F.array().cast("array<string>")).otherwise(changed))
    starts = (first | (F.size("_changed") > 0)).cast("int")
    return (rows.withColumn("version", F.sum(starts).over(spell).cast("int"))
            .groupBy("listing_id", "version")
            .agg(F.min("date").alias("valid_from"), F.max("date").alias("valid_to"),
                 F.count("*").alias("snapshots"),
                 F.min_by("_changed", "date").alias("changed_columns"),
                 F.min_by("_now", "date").alias("_now"))
            .select("listing_id", "version", "valid_from", "valid_to", "snapshots",
                    "changed_columns", "_now.*"))


def spells_before_sales(sales: DataFrame, spells: DataFrame) -> DataFrame:
    """For each property and day of ``sales`` the spell (``property_id``, ``start``,
    ``id``) that led to it: the latest that started before that day and not before the
    property's previous sale day, then the one with the smallest id.

    Sale days and start days of a property merge into one ordered stream, so a window
    holds at most two rows per day, however many spells there are.  A spell leads to
    one sale day at most.
    """
    starts = spells.groupBy("property_id", F.col("start").alias("_t")).agg(
        F.struct(F.first("start").alias("start"), F.min("id").alias("id")).alias("_spell"))
    days = sales.where(F.col("property_id").isNotNull()).select(
        "property_id", F.col("date").alias("_t")).distinct()
    # Sales come first on a shared day: the spell must have started before.
    earlier = (Window.partitionBy("property_id").orderBy("_t", "_kind")
               .rowsBetween(Window.unboundedPreceding, -1))
    merged = days.withColumn("_kind", F.lit(0)).unionByName(
        starts.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    found = merged.select(
        "property_id", F.col("_t").alias("date"), "_kind", F.max("_spell").over(earlier).alias("_last"),
        F.max(F.when(F.col("_kind") == 0, F.col("_t"))).over(earlier).alias("_previous"))
    return found.where((F.col("_kind") == 0) & F.col("_last").isNotNull()
                       & (F.col("_previous").isNull() | (F.col("_last.start") >= F.col("_previous")))
                       ).select("property_id", "date", "_last.id", "_last.start")


def _starts(snaps: DataFrame, id_column: str) -> DataFrame:
    return snaps.where(F.col("property_id").isNotNull()).groupBy(
        "property_id", F.col(id_column).alias("id")).agg(F.min("date").alias("start"))


def sale_histories(solds: DataFrame, listings: DataFrame, pendings: DataFrame) -> DataFrame:
    """Every sale with the listing and the contract that led to it, and the listing's
    prices before the sale.  A reloaded sale counts once."""
    sales = distinct_sales(solds).select("date", "property_id", "sold_date", "sold_price")
    found = spells_before_sales(sales, _starts(listings, "listing_id")).select(
        "property_id", F.col("date").alias("_sale_day"), F.col("id").alias("listing_id"),
        F.col("start").alias("first_listed"))
    order = Window.partitionBy("property_id", "listing_id").orderBy("date")
    prices = (listings.select("property_id", "listing_id", "date", "price")
              .join(found, ["property_id", "listing_id"]).where(F.col("date") < F.col("_sale_day"))
              .withColumn("_cut", F.col("price") < F.lag("price").over(order))
              .groupBy("property_id", F.col("_sale_day").alias("date"), "listing_id", "first_listed")
              .agg(F.min_by("price", "date").alias("first_price"),
                   F.max_by("price", "date").alias("last_price"),
                   F.count_if("_cut").alias("price_cuts")))
    contracts = spells_before_sales(sales, _starts(pendings, "pending_id")).select(
        "property_id", "date", F.col("id").alias("pending_id"), F.col("start").alias("first_pending"))
    keys = ["property_id", "date"]
    return left_join_keyed(left_join_keyed(sales, prices, keys), contracts, keys).select(
        "date", "property_id", "sold_date", "sold_price", "listing_id", "first_listed",
        "first_price", "last_price", "price_cuts", "pending_id", "first_pending")


def agent_office_sale_to_list(pendings: DataFrame, solds: DataFrame) -> DataFrame:
    """Per agent office (NULL is a group) of the contract that led to a sale: such
    sales and their exact median sale-to-list ratio."""
    sales = distinct_sales(solds.where(F.col("property_id").isNotNull()))
    contracts = spells_before_sales(sales, _starts(pendings, "pending_id"))
    offices = pendings.select("property_id", F.col("pending_id").alias("id"),
                              F.col("date").alias("start"), F.col("agent_office").alias("_office"))
    led = contracts.join(offices, ["property_id", "id", "start"]).select(
        "property_id", "date", "_office")
    rows = sales.join(led, ["property_id", "date"]).select(
        F.col("_office").alias("agent_office"),
        sale_to_list_ratio(F.col("sold_price"), F.col("list_price_final")).alias("_ratio"))
    return group_medians(rows, ["agent_office"], [F.count("*").alias("sales")],
                         {"median_sale_to_list_ratio": F.col("_ratio")})
