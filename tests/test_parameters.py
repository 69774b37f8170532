"""Non-default parameters against DuckDB statements."""

from __future__ import annotations

import pytest

from hearth.operators import properties as P
from hearth.operators import sales as S
from hearth.plans import sql_statement
from hearth.sources.tables import Tables
from tests.compare import assert_same

SALE_MONTH = """strftime(CASE
  WHEN regexp_full_match(trim(sold_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
    THEN try_cast(substr(trim(sold_date), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(sold_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_cast(split_part(trim(sold_date), '/', 3) || '-' || lpad(split_part(trim(sold_date), '/', 1), 2, '0')
                  || '-' || lpad(split_part(trim(sold_date), '/', 2), 2, '0') AS DATE)
END, '%Y-%m')"""


def test_monthly_counts_in_top_markets(spark, sf_small):
    t = Tables(spark, sf_small)
    sql = f"""
        WITH s AS (SELECT *, {SALE_MONTH} AS sold_month FROM sold_records)
        SELECT sold_month, COUNT(*)::BIGINT AS sold_count
        FROM s JOIN zip_metros z ON z.zipcode = s.zip
        WHERE sold_month IS NOT NULL AND z.display_name IS NOT NULL AND z.display_name <> ''
        GROUP BY 1"""
    assert_same(S.monthly_counts(t.solds, t.zip_metros, top50=True), sf_small, sql)


def test_top_market_summary_with_bounded_ratio(spark, sf_small):
    t = Tables(spark, sf_small)
    sql = f"""
        WITH s AS (SELECT *, {SALE_MONTH} AS sold_month,
                          1 + (sold_price - list_price_final) / NULLIF(list_price_final, 0) AS r
                   FROM sold_records)
        SELECT sold_month, z.display_name AS market_name, type,
               median(sold_price) AS median_sold_price, COUNT(*)::BIGINT AS sold_count,
               avg(CASE WHEN r BETWEEN 0.5 AND 2.0 THEN r END) AS average_sale_to_list_ratio
        FROM s JOIN zip_metros z ON z.zipcode = s.zip
        WHERE sold_month IS NOT NULL AND type IS NOT NULL
          AND z.display_name IS NOT NULL AND z.display_name <> ''
        GROUP BY 1, 2, 3"""
    df = S.monthly_summary(t.solds, t.zip_metros, top50=True, ratio="bounded")
    assert_same(df, sf_small, sql)


def test_common_properties_single_family(spark, sf_small):
    t = Tables(spark, sf_small)
    sql = sql_statement("common_properties").replace(
        "WITH l AS (SELECT * FROM listing_snaps WHERE date = DATE '2025-04-25'),",
        "WITH l AS (SELECT * FROM listing_snaps WHERE date = DATE '2025-04-25' AND type = 'single_family'),"
    ).replace(
        "p AS (SELECT * FROM pending_snaps WHERE date = DATE '2025-04-25'),",
        "p AS (SELECT * FROM pending_snaps WHERE date = DATE '2025-04-25' AND type = 'single_family'),")
    df = P.common_properties(t.listings, t.pendings, t.solds, "2025-04-25", single_family=True)
    assert_same(df, sf_small, sql)


@pytest.mark.parametrize("text", ["PARK_B", "1%Oak", "", "\\"])
def test_address_search_texts(spark, sf_small, text):
    t = Tables(spark, sf_small)
    pattern = "%" + text.lower().replace("\\", "\\\\") + "%"
    sql = sql_statement("find_address").replace(
        "lower(street_address) LIKE '%juniper%'",
        f"lower(street_address) LIKE '{pattern}' ESCAPE '\\'")
    assert_same(P.find_address(t.listings, t.pendings, t.solds, text), sf_small, sql)


def test_sales_in_metros_by_other_text(spark, sf_small):
    t = Tables(spark, sf_small)
    sql = sql_statement("solds_by_metro").replace("LIKE '%ford%'", "LIKE '%dale-%'")
    assert_same(S.solds_by_metro(t.solds, t.zip_metros, "DALE-"), sf_small, sql)
    with pytest.raises(ValueError):
        S.solds_by_metro(t.solds, t.zip_metros, "")
