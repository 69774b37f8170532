"""Data-quality check jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import quality as Q
from hearth.schemas import FACT_TABLES
from hearth.sources.sinks import report
from hearth.sources.tables import Tables


def _facts(t: Tables) -> dict[str, DataFrame]:
    return {name: t[name] for name in FACT_TABLES}


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    return Q.table_counts(spark, _facts(Tables(spark, base)))


def daily_counts(spark: SparkSession, base: str) -> DataFrame:
    return Q.daily_counts(_facts(Tables(spark, base)))


def latest_dates(spark: SparkSession, base: str) -> DataFrame:
    return Q.latest_dates(spark, _facts(Tables(spark, base)))


def missing_parcels(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return report(spark, Q.missing_parcels(t.listings, t.zip_metros), "missing_parcels", output_dir)


def listing_sample(spark: SparkSession, base: str, n: int = 5,
                   output_dir: str | None = None) -> DataFrame:
    df = Q.sample_rows(Tables(spark, base).listings, n, "date", "listing_id")
    return report(spark, df, "listing_sample", output_dir)


def unmapped_zips(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return Q.unmapped_zips(t.listings, t.zip_metros)


def zips_in_many_metros(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return Q.zips_in_many_metros(t.zip_metros, t.listings)


def code_format_audit(spark: SparkSession, base: str) -> DataFrame:
    return Q.code_format_audit(_facts(Tables(spark, base)))


def null_property_ids_by_week(spark: SparkSession, base: str) -> DataFrame:
    return Q.null_property_ids_by_week(_facts(Tables(spark, base)))


def snapshot_gaps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return Q.snapshot_gaps({"listing_snaps": t.listings, "pending_snaps": t.pendings})


def table_schema_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return Q.table_schema_report(spark, {name: t[name] for name in (*FACT_TABLES, "zip_metros")})


def top_zips_by_listings(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return Q.top_zips_by_listings(Tables(spark, base).listings, k)


def pending_sample(spark: SparkSession, base: str, n: int = 5,
                   output_dir: str | None = None) -> DataFrame:
    df = Q.sample_rows(Tables(spark, base).pendings, n, "date", "pending_id")
    return report(spark, df, "pending_sample", output_dir)
