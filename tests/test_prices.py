"""Price index and rolling medians (sales made up for the tests, or stored ones)."""

from __future__ import annotations

import datetime as dt
import math
import random

import duckdb
import numpy as np
import pytest
from hearth.plans.sales import rolling_median_sold_price
from tests.rows import day, table


def sale(home, month, price, **more):
    return {"date": day("2025-06-27"), "property_id": home, "sold_date": f"{month}-15",
            "sold_price": round(price), "list_price_final": round(price), **more}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_medians_are_close(spark, sf_small, folder):
    base = sf_small.replace("sf0.01", folder)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rolling_median_sold_price(spark, base).collect()}
    con = duckdb.connect()
    want = con.execute(f"""
        WITH s AS (SELECT DISTINCT * EXCLUDE (load_date) FROM '{base}/sold_records.parquet' WHERE type IS NOT NULL),
        j AS (SELECT s.date AS day, type, sold_price,
                     coalesce(nullif(z.display_name, ''), z.metro, 'UNKNOWN') AS market
              FROM s LEFT JOIN '{base}/zip_metros.parquet' z ON z.zipcode = s.zip)
        SELECT d.date, market, type, count(*), list_sort(list(sold_price) FILTER (sold_price IS NOT NULL))
        FROM (SELECT DISTINCT date FROM '{base}/sold_records.parquet') d
        JOIN j ON j.day BETWEEN d.date - 90 AND d.date GROUP BY ALL""").fetchall()
    assert len(found) == len(want)
    for date, market, kind, sales, prices in want:
        got_sales, median = found[date, market, kind]
        assert got_sales == sales
        if not prices:
            assert median is None
            continue
        ranks = [i + 1 for i, p in enumerate(prices) if p == median]
        assert min(abs(r - (len(prices) + 1) / 2) for r in ranks) <= max(1, 0.01 * len(prices))
