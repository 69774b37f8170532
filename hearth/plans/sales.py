"""Monthly sales analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import prices
from hearth.operators import sales as S
from hearth.session import work_dir
from hearth.sources.sinks import report, work_table, write_csv
from hearth.sources.tables import Tables


def solds_summary(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = S.monthly_summary(t.solds, t.zip_metros, keep_unmapped=True, ratio="bounded")
    return report(spark, df, "solds_summary", output_dir)


def solds_summary_top50(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = S.monthly_summary(t.solds, t.zip_metros, top50=True, ratio=None)
    return report(spark, df, "solds_summary_top50", output_dir)


def solds_summary_mapped(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    df = S.monthly_summary(t.solds, t.zip_metros, keep_unmapped=False, ratio="unbounded",
                           count_first=True)
    return report(spark, df, "solds_summary_mapped", output_dir)


def sold_monthly_counts(spark: SparkSession, base: str, top50: bool = False,
                        output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return report(spark, S.monthly_counts(t.solds, t.zip_metros, top50), "monthly_counts",
                  output_dir)


def solds_by_metro(spark: SparkSession, base: str, text: str = "ford",
                   output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return report(spark, S.solds_by_metro(t.solds, t.zip_metros, text), "solds_by_metro",
                  output_dir, skip_empty=True)


def listed_on_histogram(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    df = S.date_text_histogram(Tables(spark, base).solds, "listed_on")
    return report(spark, df, "listed_on_histogram", output_dir)


def pending_on_histogram(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    df = S.date_text_histogram(Tables(spark, base).solds, "pending_on")
    return report(spark, df, "pending_on_histogram", output_dir)


def sold_date_coverage(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    df = S.sold_date_coverage(Tables(spark, base).solds)
    return report(spark, df, "sold_date_coverage", output_dir)


def sale_to_list_by_state_month(spark: SparkSession, base: str) -> DataFrame:
    return S.sale_to_list_by_state_month(Tables(spark, base).solds)


def sold_reload_check(spark: SparkSession, base: str) -> DataFrame:
    return S.sold_reload_check(Tables(spark, base).solds)


def estimate_accuracy_by_metro(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.estimate_accuracy_by_metro(t.solds, t.zip_metros)


def time_to_sale_by_market(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.time_to_sale_by_market(t.solds, t.zip_metros)


def agent_office_activity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.agent_office_activity(t.pendings, t.solds)


def sales_summary_report(spark: SparkSession, base: str, top50: bool = False,
                         ratio: bool = False, output_dir: str | None = None) -> DataFrame:
    """Write the monthly sale counts and the per-market summary as CSV
    reports; return the rows written per report."""
    t = Tables(spark, base)
    out = output_dir or work_dir(spark, "sales-report")
    counts = S.monthly_counts(t.solds, t.zip_metros, top50)
    summary = S.monthly_summary(t.solds, t.zip_metros, keep_unmapped=True, top50=top50,
                                ratio="bounded" if ratio else None)
    written = [("monthly_counts", write_csv(counts, f"{out}/monthly_counts")),
               ("summary", write_csv(summary, f"{out}/summary"))]
    return spark.createDataFrame(written, "report string, rows bigint")


def repeat_sales_index(spark: SparkSession, base: str) -> DataFrame:
    return prices.repeat_sales_index(Tables(spark, base).solds)


def rolling_median_sold_price(spark: SparkSession, base: str) -> DataFrame:
    """Median price per market and type over the 13 weeks up to each delivery.  The price
    summaries behind it are stored and answer any other period too."""
    t = Tables(spark, base)
    return prices.rolling_median_sold_price(
        work_table(prices.price_summaries(t.solds, t.zip_metros), "price-summaries"))
