"""Column functions and sale statistics on literal rows (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearth.functions import (bounded_ratio, contains_like, is_blank, normalize_code, rate_percent,
                              sale_month, sale_to_list_ratio)
from hearth.operators import sales as S
from tests.rows import day, table


def test_sale_month_reads_iso_time_and_us_forms(spark):
    texts = ["2025-04-05", "2025-04-05 00:00:00", "4/5/2025", "04/05/2025", " 2025-04-05",
             "2025-02-30", "unknown", "", None, "13/1/2025"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(sale_month(F.col("t")).alias("m")).collect()]
    assert got == ["2025-04", "2025-04", "2025-04", "2025-04", "2025-04", None, None, None, None,
                   None]


def test_ratio_bounds_and_rounding(spark):
    df = spark.createDataFrame([(50, 100), (200, 100), (49, 100), (201, 100), (100, 0),
                                (None, 100)], "s bigint, l bigint")
    r = sale_to_list_ratio(F.col("s"), F.col("l"))
    got = [x.b for x in df.select(bounded_ratio(r).alias("b")).collect()]
    assert got == [0.5, 2.0, None, None, None, None]
    pct = spark.createDataFrame([(1, 32), (23, 4000), (0, 0)], "n bigint, d bigint")
    assert [x.p for x in pct.select(rate_percent(F.col("n"), F.col("d")).alias("p")).collect()] == \
        [3.12, 0.57, 0.0]


def test_median_skips_null_prices_but_counts_the_rows(spark):
    solds = table(spark, "sold_records", [
        {"date": day("2025-04-04"), "sold_date": "2025-04-01", "sold_price": p, "zip": "75001",
         "type": "single_family", "load_date": day("2025-04-05")} for p in (1, 2, 3, 10, None)])
    zips = table(spark, "zip_metros", [])
    row = S.monthly_summary(solds, zips).first()
    assert (row.market_name, row.median_sold_price, row.sold_count) == ("UNKNOWN", 2.5, 5)


def test_search_text_wildcards_and_literal_backslash(spark):
    df = spark.createDataFrame([("12 Oak%Rd",), ("12 OakXRd",), ("a\\b",), ("ab",), (None,)],
                               "s string")

    def hits(text):
        return [r.s for r in df.where(contains_like(F.col("s"), text)).collect()]

    assert hits("oak%rd") == ["12 Oak%Rd", "12 OakXRd"]
    assert hits("OAK_RD") == ["12 Oak%Rd", "12 OakXRd"]
    assert hits("a\\b") == ["a\\b"]
    assert hits("") == ["12 Oak%Rd", "12 OakXRd", "a\\b", "ab"]


def test_blank_parcels_and_code_normal_forms(spark):
    df = spark.createDataFrame([(None,), ("",), ("\t",), (" ",), (" ",), ("P1",)], "p string")
    assert [r.b for r in df.select(is_blank(F.col("p")).alias("b")).collect()] == \
        [True, True, True, True, True, False]
    codes = spark.createDataFrame([("501",), (" 501.0",), ("12345-6789",), ("123456",)], "c string")
    assert [r.n for r in codes.select(normalize_code(F.col("c")).alias("n")).collect()] == \
        ["00501", "00501", "12345", "123456"]
