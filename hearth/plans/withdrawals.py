"""Weekly withdrawal analysis jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hearth.operators import survival
from hearth.operators import withdrawals as W
from hearth.sources.sinks import report
from hearth.sources.tables import Tables

TARGET_WEEK = "2025-04-25"


def withdrawn_listings(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                       single_family: bool = True) -> DataFrame:
    t = Tables(spark, base)
    return W.withdrawn_listings(t.listings, t.pendings, week, single_family)


def withdrawn_by_market(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                        single_family: bool = True, market: str = "",
                        output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = W.withdrawn_by_market(t.listings, t.pendings, t.zip_metros, week, single_family, market)
    return report(spark, df, "withdrawn_listings", output_dir)


def listings_by_state(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                      single_family: bool = True) -> DataFrame:
    return W.listings_by_state(Tables(spark, base).listings, week, single_family)


def listings_by_metro(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                      single_family: bool = True) -> DataFrame:
    t = Tables(spark, base)
    return W.listings_by_metro(t.listings, t.zip_metros, week, single_family)


def withdrawal_state_stats(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                           single_family: bool = True, market: str = "",
                           output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = W.withdrawal_state_stats(t.listings, t.pendings, t.zip_metros, week, single_family, market)
    return report(spark, df, "state_stats", output_dir)


def withdrawal_metro_stats(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                           single_family: bool = True, market: str = "",
                           output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = W.withdrawal_metro_stats(t.listings, t.pendings, t.zip_metros, week, single_family, market)
    return report(spark, df, "metro_stats", output_dir)


def withdrawal_top50_metro_stats(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                                 single_family: bool = True,
                                 output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = W.withdrawal_top50_metro_stats(t.listings, t.pendings, t.zip_metros, week, single_family)
    return report(spark, df, "metro_stats", output_dir)


def withdrawal_history(spark: SparkSession, base: str, single_family: bool = True,
                       output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = W.withdrawal_history(t.listings, t.pendings, single_family)
    return report(spark, df, "withdrawal_history", output_dir)


def withdrawal_history_null_tolerant(spark: SparkSession, base: str,
                                     single_family: bool = True) -> DataFrame:
    t = Tables(spark, base)
    return W.withdrawal_history(t.listings, t.pendings, single_family, null_tolerant=True)


def withdrawal_history_by_metro(spark: SparkSession, base: str,
                                single_family: bool = True) -> DataFrame:
    t = Tables(spark, base)
    return W.withdrawal_history_by_metro(t.listings, t.pendings, t.zip_metros, single_family)


def withdrawal_report(spark: SparkSession, base: str, week: str = TARGET_WEEK,
                      single_family: bool = True, market: str = "",
                      output_dir: str | None = None) -> DataFrame:
    """Write the withdrawn rows, state rates and metro rates of one week and
    market as three CSV reports; return the rows written per report."""
    from hearth.operators.metro import market_kind
    from hearth.session import work_dir
    from hearth.sources.sinks import write_csv

    t = Tables(spark, base)
    out = output_dir or work_dir(spark, "withdrawal-report")
    # The withdrawn rows feed all three reports: compute them once.
    withdrawn = W.withdrawn_by_market(t.listings, t.pendings, t.zip_metros, week, single_family,
                                      market).persist(StorageLevel.MEMORY_AND_DISK)
    states = W.withdrawal_state_stats(t.listings, t.pendings, t.zip_metros, week, single_family,
                                      market, withdrawn)
    if market_kind(market) == "top50":
        metros = W.withdrawal_top50_metro_stats(t.listings, t.pendings, t.zip_metros, week,
                                                single_family, withdrawn)
    else:
        metros = W.withdrawal_metro_stats(t.listings, t.pendings, t.zip_metros, week,
                                          single_family, market, withdrawn)
    counts = [("withdrawn_listings", write_csv(withdrawn, f"{out}/withdrawn_listings")),
              ("state_stats", write_csv(states, f"{out}/state_stats")),
              ("metro_stats", write_csv(metros, f"{out}/metro_stats"))]
    withdrawn.unpersist()
    return spark.createDataFrame(counts, "report string, rows bigint")


def time_until_withdrawal(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return survival.time_until_withdrawal(t.listings, t.pendings, t.solds)


def withdrawn_listings_by_week(spark: SparkSession, base: str) -> DataFrame:
    """The withdrawn listings of every snapshot week."""
    t = Tables(spark, base)
    return W.withdrawn_by_week(t.listings, t.pendings)
