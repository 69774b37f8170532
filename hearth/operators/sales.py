"""Completed-sale statistics: monthly summaries, ratios, date coverage.

Sale records keep their event dates as delivered text; reports parse them
with :func:`hearth.functions.sale_month` and drop what does not read as a
date.  Medians are exact (:mod:`hearth.operators.median`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.dates import sale_date, sale_month
from hearth.functions.numbers import bounded_ratio, sale_to_list_ratio
from hearth.functions.text import contains_like
from hearth.operators.median import group_medians
from hearth.operators.metro import attach_metro, market_name, mapping_side
from hearth.schemas import columns


def dated_sales(solds: DataFrame) -> DataFrame:
    """Sales whose ``sold_date`` reads as a date, with ``sold_month`` added."""
    return (solds.withColumn("sold_month", sale_month(F.col("sold_date")))
            .where(F.col("sold_month").isNotNull()))


def distinct_sales(solds: DataFrame) -> DataFrame:
    """Sales without the repeats that loading a file again leaves behind: rows
    equal in all columns but ``load_date`` are one sale."""
    return solds.dropDuplicates([c for c in solds.columns if c != "load_date"])


def _ratio() -> F.Column:
    return sale_to_list_ratio(F.col("sold_price"), F.col("list_price_final"))


def monthly_summary(solds: DataFrame, zip_metros: DataFrame, keep_unmapped: bool = True,
                    top50: bool = False, ratio: str | None = "bounded",
                    count_first: bool = False) -> DataFrame:
    """Sales per ``(sold_month, market_name, type)``.

    ``keep_unmapped`` groups ZIPs without a mapping row as ``UNKNOWN``
    (otherwise they drop); ``top50`` keeps only rows whose joined display
    name is non-empty; ``ratio`` is ``"bounded"`` (mean of ratios within
    0.5..2.0), ``"unbounded"`` or ``None`` (no ratio column).
    """
    rows = dated_sales(solds).select("sold_month", "zip", "type", "sold_price", "list_price_final")
    rows = attach_metro(rows, zip_metros, with_display=True,
                        how="left" if keep_unmapped and not top50 else "inner")
    if top50:
        rows = rows.where(F.col("display_name").isNotNull() & (F.col("display_name") != ""))
    rows = (rows.where(F.col("type").isNotNull())
            .withColumn("market_name", market_name(F.col("display_name"), F.col("metro"))))
    aggs = [F.count("*").alias("sold_count")]
    if ratio == "bounded":
        aggs.append(F.avg(bounded_ratio(_ratio())).alias("average_sale_to_list_ratio"))
    elif ratio == "unbounded":
        aggs.append(F.avg(_ratio()).alias("average_sale_to_list_ratio"))
    keys = ["sold_month", "market_name", "type"]
    out = group_medians(rows, keys, aggs, {"median_sold_price": F.col("sold_price")})
    order = ["sold_count", "median_sold_price"] if count_first else ["median_sold_price", "sold_count"]
    if ratio:
        order.append("average_sale_to_list_ratio")
    return out.select(*keys, *order)


def monthly_counts(solds: DataFrame, zip_metros: DataFrame, top50: bool = False) -> DataFrame:
    """Sales per month after the metro join (rows multiply over mapping rows;
    unmatched rows count once; ``top50`` counts only rows with a display name)."""
    rows = attach_metro(dated_sales(solds).select("sold_month", "zip"), zip_metros,
                        with_display=True)
    if top50:
        rows = rows.where(F.col("display_name").isNotNull() & (F.col("display_name") != ""))
    return rows.groupBy("sold_month").agg(F.count("*").alias("sold_count"))


def solds_by_metro(solds: DataFrame, zip_metros: DataFrame, text: str) -> DataFrame:
    """Sales joined to every mapping row whose metro contains ``text`` (LIKE
    wildcards, ASCII case folded), with the unbounded sale-to-list ratio."""
    if text == "":
        raise ValueError("an empty metro text would select every sale; give a metro name")
    side = mapping_side(zip_metros.where(contains_like(F.col("metro"), text)), "metro")
    rows = solds.join(side, solds["zip"] == side["_zipcode"], "inner").drop("_zipcode")
    return rows.select(*columns("sold_records"), "metro",
                       _ratio().alias("sale_to_list_price_ratio"))


def date_text_histogram(solds: DataFrame, col: str) -> DataFrame:
    """Sales per exact date text of ``col``, without NULL and empty text."""
    return (solds.where(F.col(col).isNotNull() & (F.col(col) != ""))
            .groupBy(col).agg(F.count("*").alias("count")))


def sold_date_coverage(solds: DataFrame) -> DataFrame:
    """Per delivery date, sales carrying a (non-NULL) listing and pending date."""
    return solds.groupBy("date").agg(F.count("listed_on").alias("listed_on_count"),
                                     F.count("pending_on").alias("pending_on_count"))


def sale_to_list_by_state_month(solds: DataFrame) -> DataFrame:
    """Per sale month and state: sales with a defined ratio, its exact median
    and the share sold above list."""
    rows = dated_sales(solds).withColumn("_r", _ratio()).where(F.col("_r").isNotNull())
    out = group_medians(rows, ["sold_month", "state"],
                        [F.count("*").alias("sales"),
                         F.avg(F.when(F.col("_r") > 1, 1.0).otherwise(0.0)).alias("above_list_share")],
                        {"median_ratio": F.col("_r")})
    return out.select("sold_month", "state", "sales", "median_ratio", "above_list_share")


def sold_reload_check(solds: DataFrame) -> DataFrame:
    """Per delivery date: rows, distinct rows ignoring ``load_date``, the
    repeats a reload left behind, and the distinct load dates."""
    cols = [c for c in solds.columns if c != "load_date"]
    distinct = (solds.groupBy(*cols).agg(F.count("*").alias("_n"))
                .groupBy("date").agg(F.sum("_n").alias("rows"),
                                     F.count("*").alias("distinct_rows")))
    loads = solds.groupBy("date").agg(F.count_distinct("load_date").alias("load_dates"))
    return (distinct.join(loads, "date")
            .select("date", F.col("rows").cast("bigint").alias("rows"), "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                    "load_dates"))


def estimate_accuracy_by_metro(solds: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Per sale month and metro: how far the estimated value was from the
    sold price, as the median absolute percentage error and the share within 5%."""
    rows = (dated_sales(solds)
            .where(F.col("estimated_value").isNotNull() & (F.col("sold_price") > 0))
            .select("sold_month", "zip", "estimated_value", "sold_price"))
    rows = attach_metro(rows, zip_metros).withColumn(
        "_e", F.abs(F.col("estimated_value") - F.col("sold_price")) / F.col("sold_price") * 100.0)
    out = group_medians(rows, ["sold_month", "metro"],
                        [F.count("*").alias("sales"),
                         F.avg(F.when(F.col("_e") <= 5, 1.0).otherwise(0.0)).alias("within_5pct_share")],
                        {"median_abs_pct_error": F.col("_e")})
    return out.select("sold_month", "metro", "sales", "median_abs_pct_error", "within_5pct_share")


def time_to_sale_by_market(solds: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Per sale month and market: median days from listing and from going
    pending to the sale, over sales whose three dates all read as dates."""
    rows = (solds.select(sale_date(F.col("sold_date")).alias("_sold"),
                         sale_date(F.col("listed_on")).alias("_listed"),
                         sale_date(F.col("pending_on")).alias("_pending"), "zip")
            .where(F.col("_sold").isNotNull() & F.col("_listed").isNotNull()
                   & F.col("_pending").isNotNull())
            .withColumn("sold_month", F.date_format("_sold", "yyyy-MM")))
    rows = attach_metro(rows, zip_metros, with_display=True).withColumn(
        "market_name", market_name(F.col("display_name"), F.col("metro")))
    out = group_medians(rows, ["sold_month", "market_name"], [F.count("*").alias("sales")],
                        {"median_days_listed_to_sold": F.datediff("_sold", "_listed"),
                         "median_days_pending_to_sold": F.datediff("_sold", "_pending")})
    return out.select("sold_month", "market_name", "sales", "median_days_listed_to_sold",
                      "median_days_pending_to_sold")


def agent_office_activity(pendings: DataFrame, solds: DataFrame) -> DataFrame:
    """Per agent office (NULL is a group) of either table: distinct contracts,
    sale rows, median sold price and distinct agents, in one aggregation."""
    p = pendings.select("agent_office", "agent_name", "pending_id",
                        F.lit(None).cast("bigint").alias("sold_price"),
                        F.lit(0).alias("_sale"))
    s = solds.select("agent_office", "agent_name", F.lit(None).cast("bigint").alias("pending_id"),
                     "sold_price", F.lit(1).alias("_sale"))
    out = group_medians(p.unionByName(s), ["agent_office"],
                        [F.count_distinct("pending_id").alias("pending_listings"),
                         F.sum("_sale").cast("bigint").alias("sale_rows"),
                         F.count_distinct("agent_name").alias("agents")],
                        {"median_sold_price": F.col("sold_price")})
    return out.select("agent_office", "pending_listings", "sale_rows", "median_sold_price", "agents")
