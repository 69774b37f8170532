"""Property identity resolution: connected groups of property ids.

Two ids link when rows of theirs share a parcel key (county FIPS + parcel
number) or an address key (ZIP + street address), after normalizing both.
Each key links its ids as a star around the key's smallest id, so a key
shared by many ids yields one edge per id, never all pairs.

The groups are the connected components of those links, and every id gets the
smallest id of its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.codes import normalize_code
from hearth.operators.components import connected_components


def clean_address(c: F.Column) -> F.Column:
    """An address in comparable form: trimmed, upper-case, single spaces."""
    return F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def link_keys(df: DataFrame) -> DataFrame:
    """``(key, property_id)`` of a table's rows: parcel and address keys."""
    fips = normalize_code(F.col("county_fips_code"))
    zipc = normalize_code(F.col("zip"))
    parcel = F.upper(F.trim(F.regexp_replace(F.col("parcel_number"), r"(?U)^\s+|\s+$", "")))
    address = clean_address(F.col("street_address"))
    # concat is NULL when any part is NULL, so each normalized value is used
    # once and a missing code or empty text yields no key.
    parcel_key = F.concat(F.lit("P|"), fips, F.lit("|"), F.nullif(parcel, F.lit("")))
    address_key = F.concat(F.lit("A|"), zipc, F.lit("|"), F.nullif(address, F.lit("")))
    return (df.where(F.col("property_id").isNotNull())
            .select("property_id", F.explode(F.array(parcel_key, address_key)).alias("key"))
            .where(F.col("key").isNotNull()))


def star_edges(keyed: DataFrame) -> DataFrame:
    """One edge ``(u, v)`` from each id of a key to the key's smallest id."""
    pairs = keyed.distinct()
    centers = pairs.groupBy("key").agg(F.min("property_id").alias("v"))
    return (pairs.join(centers, "key").where(F.col("property_id") != F.col("v"))
            .select(F.col("property_id").alias("u"), "v").distinct())


def property_groups(tables: list[DataFrame]) -> DataFrame:
    """``property_id, group_id, group_size`` for every non-NULL id."""
    keyed = None
    nodes = None
    for df in tables:
        k = link_keys(df)
        n = df.where(F.col("property_id").isNotNull()).select("property_id")
        keyed = k if keyed is None else keyed.unionByName(k)
        nodes = n if nodes is None else nodes.unionByName(n)
    nodes = nodes.distinct()
    roots = connected_components(star_edges(keyed))
    grouped = nodes.join(roots, nodes["property_id"] == roots["node"], "left").select(
        "property_id", F.coalesce("root", "property_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("property_id", "group_id", "group_size")


def property_register(listings: DataFrame, pendings: DataFrame, solds: DataFrame,
                      groups: DataFrame) -> DataFrame:
    """One current record per group of property ids, as ``property_groups`` finds them.

    ``listed`` and ``pending`` tell whether the property is in the latest snapshot.
    The address is the comparable form that most rows have; the asking price is the
    lowest of the latest date with one, and the sold price the highest of the latest
    date with a sale.  Sales that were delivered twice count once.

    Rows are first reduced to one per id and address, so that a group of very many
    rows costs no more than others when ids are replaced by groups.
    """
    address = F.nullif(clean_address(F.col("street_address")), F.lit(""))
    zipc = normalize_code(F.col("zip"))
    whole = address.isNotNull() & zipc.isNotNull()
    place = (F.when(whole, address).alias("street_address"), F.when(whole, zipc).alias("zip"))

    def rows(df: DataFrame, kind: str) -> DataFrame:
        priced = F.when(F.col("price").isNotNull(), F.struct(-F.unix_date("date"), "price"))
        return df.select("property_id", *place, F.col("date").alias("seen"),
                         F.col("date").alias(kind), priced.alias("asked"))

    sales = solds.drop("load_date").distinct().groupBy("property_id").agg(
        F.count("*").alias("sales"), F.max(F.struct("date", "sold_price")).alias("sale"))
    seen = rows(listings, "listed").unionByName(rows(pendings, "pending"), allowMissingColumns=True)
    seen = seen.unionByName(solds.select("property_id", *place, F.col("date").alias("seen")),
                            allowMissingColumns=True)
    latest = [F.max(c).alias(c) for c in ("seen", "listed", "pending")] + [F.min("asked").alias("asked")]
    facts = seen.groupBy("property_id", "street_address", "zip").agg(F.count("*").alias("n"), *latest)
    facts = facts.unionByName(sales, allowMissingColumns=True).join(groups, "property_id")

    totals = [F.sum("sales").alias("sales"), F.max("sale").alias("sale")]
    by_address = facts.groupBy("group_id", "street_address", "zip").agg(
        F.sum("n").alias("n"), F.collect_set("property_id").alias("ids"), *latest, *totals)
    main = F.min(F.when(F.col("zip").isNotNull(), F.struct(-F.col("n"), "street_address", "zip")))
    register = by_address.groupBy("group_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("property_ids"),
        main.alias("main"), *latest, *totals)

    def current(df: DataFrame, kind: str) -> F.Column:
        return F.coalesce(F.col(kind) == df.select(F.max("date")).scalar(), F.lit(False)).alias(kind)

    return register.select(
        "group_id", "property_ids", "main.street_address", "main.zip", current(listings, "listed"),
        current(pendings, "pending"), F.col("seen").alias("last_seen"),
        F.col("asked.price").alias("asking_price"), F.coalesce("sales", F.lit(0)).alias("sales"),
        F.col("sale.date").alias("last_sale"), F.col("sale.sold_price").alias("last_sold_price"))
