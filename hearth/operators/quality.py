"""Data-quality checks over the stored tables.

Checks that look at several fact tables stack them with a ``table_name``
tag and aggregate once, instead of scanning each table per statistic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.codes import normalize_code
from hearth.functions.text import is_blank
from hearth.operators.metro import attach_metro, bounded_broadcast
from hearth.schemas import DECLARED_NOT_NULL, SINGLE_FAMILY


def tagged(tables: dict[str, DataFrame], *cols: str) -> DataFrame:
    """Stack the named columns of several tables under a ``table_name`` tag."""
    parts = [df.select(F.lit(name).alias("table_name"), *cols) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _table_names(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame([(name,) for name in tables], "table_name string")


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Total and single-family rows of each table (0 for an empty table)."""
    counts = tagged(tables, "type").groupBy("table_name").agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("type") == SINGLE_FAMILY).alias("single_family_rows"))
    return (_table_names(spark, tables).join(F.broadcast(counts), "table_name", "left")
            .select("table_name",
                    F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                    F.coalesce("single_family_rows", F.lit(0)).cast("bigint")
                    .alias("single_family_rows")))


def daily_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Total and single-family rows per table and snapshot day."""
    return (tagged(tables, "date", "type").groupBy("table_name", F.col("date").alias("day"))
            .agg(F.count("*").alias("total_day"),
                 F.count_if(F.col("type") == SINGLE_FAMILY).alias("single_family_day")))


def latest_dates(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Latest snapshot date per table, NULL for an empty table."""
    latest = tagged(tables, "date").groupBy("table_name").agg(F.max("date").alias("most_recent"))
    return _table_names(spark, tables).join(F.broadcast(latest), "table_name", "left")


def missing_parcels(listings: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Listing rows (after the metro join) without a usable parcel number,
    per date and metro; only non-zero groups appear."""
    rows = attach_metro(listings.where(is_blank(F.col("parcel_number"))).select("date", "zip"),
                        zip_metros)
    return rows.groupBy("date", "metro").agg(F.count("*").alias("missing_parcel_count"))


def sample_rows(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The ``n`` rows smallest in ``order`` (a distributed top-k)."""
    return df.orderBy(*order).limit(n)


def unmapped_zips(listings: DataFrame, zip_metros: DataFrame) -> DataFrame:
    """Listing ZIPs no mapping row knows, and whether the normalized form would match."""
    per_zip = (listings.where(F.col("zip").isNotNull()).groupBy("zip")
               .agg(F.count("*").alias("listing_rows"), F.min("date").alias("first_date"),
                    F.max("date").alias("last_date")))
    known = bounded_broadcast(zip_metros.select(F.col("zipcode").alias("zip")).distinct())
    fixable = bounded_broadcast(zip_metros.select(normalize_code(F.col("zipcode")).alias("_norm"))
                                .distinct().withColumn("fixable", F.lit(True)))
    out = per_zip.join(known, "zip", "left_anti").withColumn("_norm", normalize_code(F.col("zip")))
    out = out.join(fixable, "_norm", "left")
    return out.select("zip", "listing_rows", "first_date", "last_date",
                      F.coalesce("fixable", F.lit(False)).alias("fixable"))


def zips_in_many_metros(zip_metros: DataFrame, listings: DataFrame) -> DataFrame:
    """Mapping ZIPs assigned to more than one metro, with the listing rows they multiply."""
    zips = (zip_metros.groupBy("zipcode")
            .agg(F.sort_array(F.collect_set("metro")).alias("metros"),
                 F.count("*").alias("mapping_rows"))
            .where(F.size("metros") > 1))
    hits = (listings.join(bounded_broadcast(zips.select(F.col("zipcode").alias("zip"))), "zip",
                          "left_semi")
            .groupBy(F.col("zip").alias("zipcode")).agg(F.count("*").alias("listing_rows")))
    return (zips.join(hits, "zipcode", "left")
            .select("zipcode", "metros", "mapping_rows",
                    F.coalesce("listing_rows", F.lit(0)).cast("bigint").alias("listing_rows")))


def code_form(c: F.Column) -> F.Column:
    """Textual form of a ZIP or FIPS value (untrimmed)."""
    return (F.when(c.isNull(), "null")
            .when(c.rlike(r"^[0-9]{5}\z"), "five_digits")
            .when(c.rlike(r"^[0-9]{1,4}\z"), "short_digits")
            .when(c.rlike(r"^[0-9]+\.0\z"), "decimal_suffix")
            .when(c.rlike(r"^[0-9]{5}-[0-9]{4}\z"), "zip_plus4")
            .otherwise("other"))


def code_format_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of ``zip`` and ``county_fips_code`` counted by form, per table,
    with the smallest example of each form."""
    stacked = tagged(tables, "zip", "county_fips_code").select(
        "table_name",
        F.explode(F.array(
            F.struct(F.lit("zip").alias("column_name"), F.col("zip").alias("value")),
            F.struct(F.lit("county_fips_code").alias("column_name"),
                     F.col("county_fips_code").alias("value")))).alias("_c"))
    stacked = stacked.select("table_name", "_c.column_name", "_c.value").withColumn(
        "form", code_form(F.col("value")))
    return stacked.groupBy("table_name", "column_name", "form").agg(
        F.count("*").alias("row_count"), F.min("value").alias("example"))


def null_property_ids_by_week(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and date with any NULL ``property_id``: NULL ids and all rows."""
    return (tagged(tables, "date", "property_id").groupBy("table_name", "date")
            .agg(F.count_if(F.col("property_id").isNull()).alias("null_ids"),
                 F.count("*").alias("rows"))
            .where(F.col("null_ids") > 0))


def snapshot_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing weekly dates (first + 7k up to the last date, without rows) and
    dates off the weekly cycle, per table."""
    daily = tagged(tables, "date").groupBy("table_name", "date").agg(F.count("*").alias("rows"))
    bounds = daily.groupBy("table_name").agg(F.min("date").alias("_first"),
                                             F.max("date").alias("_last"))
    # One row per table: the weekly calendar between its first and last date.
    calendar = bounds.where(F.col("_last") >= F.date_add("_first", 7)).select(
        "table_name", F.explode(F.sequence(F.date_add("_first", 7), F.col("_last"),
                                           F.expr("INTERVAL 7 DAYS"))).alias("date"))
    missing = (calendar.join(daily, ["table_name", "date"], "left_anti")
               .select("table_name", "date", F.lit("missing").alias("issue"),
                       F.lit(0).cast("bigint").alias("rows")))
    off = (daily.join(F.broadcast(bounds), "table_name")
           .where(F.datediff("date", "_first") % 7 != 0)
           .select("table_name", "date", F.lit("off_cycle").alias("issue"), "rows"))
    return missing.unionByName(off)


def table_schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Each column's type, declared nullability and NULL count; ``conforms``
    is false where a declared NOT NULL column holds NULLs."""
    meta, counts = [], None
    for name, df in tables.items():
        declared = DECLARED_NOT_NULL.get(name, ())
        for pos, field in enumerate(df.schema.fields):
            meta.append((name, pos, field.name, field.dataType.simpleString(),
                         field.name in declared))
        # One pass per table: every column's NULL count, then one row per column.
        wide = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in df.schema.fields])
        long = wide.select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("null_count"))
            for f in df.schema.fields])).alias("_c")).select("table_name", "_c.*")
        counts = long if counts is None else counts.unionByName(long)
    meta_df = spark.createDataFrame(
        meta, "table_name string, position int, column_name string, data_type string,"
              " declared_not_null boolean")
    out = meta_df.join(counts, ["table_name", "column_name"], "left")
    return out.select("table_name", "position", "column_name", "data_type", "declared_not_null",
                      "null_count",
                      (~(F.col("declared_not_null") & (F.col("null_count") > 0))).alias("conforms"))


def top_zips_by_listings(listings: DataFrame, k: int) -> DataFrame:
    """The ``k`` ZIPs with the most listing rows (ties by ZIP), with their
    share of all rows and distinct properties."""
    from pyspark.sql import Window

    total = listings.count()
    per_zip = (listings.where(F.col("zip").isNotNull()).groupBy("zip")
               .agg(F.count("*").alias("listing_rows"),
                    F.count_distinct("property_id").alias("distinct_properties")))
    top = per_zip.orderBy(F.desc("listing_rows"), "zip").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("listing_rows"), "zip"))
    return top.select(rank.alias("rank"), "zip", "listing_rows",
                      (F.col("listing_rows") / F.lit(float(total))).alias("share"),
                      "distinct_properties")


def table_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table its columns in order, rows, first and last date, and for the ZIP
    mapping how many rows have a display name (NULL where a table lacks them)."""
    parts = []
    for name, df in tables.items():
        day = F.col("date") if "date" in df.columns else F.lit(None).cast("date")
        named = (F.count("display_name") if "display_name" in df.columns
                 else F.lit(None).cast("bigint"))
        parts.append(df.agg(F.count("*").alias("row_count"), F.min(day).alias("first_date"),
                            F.max(day).alias("last_date"), named.alias("named_rows")).select(
            F.lit(name).alias("table_name"), F.array(*map(F.lit, df.columns)).alias("column_names"),
            "row_count", "first_date", "last_date", "named_rows"))
    return reduce(DataFrame.unionByName, parts)
