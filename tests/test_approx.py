"""Approximate aggregates stay within their promised error of the exact answer."""

from __future__ import annotations

import math

from hearth.plans import approx
from tests.compare import duck


def _ranks_ok(values, got, target_rank):
    values = sorted(values)
    n = len(values)
    if n == 0:
        return got is None
    slack = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target_rank) <= slack for r in ranks)


def test_listing_quantiles_within_one_percent_of_rank(spark, sf_small):
    got = {r.metro: r for r in approx.approx_listing_price_quantiles(spark, sf_small).collect()}
    con = duck(sf_small)
    rows = con.execute("""
        SELECT COALESCE(z.metro, 'UNKNOWN'), COUNT(*), list(l.price) FILTER (WHERE l.price IS NOT NULL)
        FROM listing_snaps l LEFT JOIN zip_metros z ON z.zipcode = l.zip GROUP BY 1""").fetchall()
    assert len(rows) == len(got)
    for metro, count, values in rows:
        values = values or []
        r = got[metro]
        assert r.listing_rows == count
        n = len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _ranks_ok(values, v, math.ceil(q * n)), (metro, q)


def test_distinct_properties_within_five_percent(spark, sf_small):
    got = {(r.table_name, r.date): r
           for r in approx.approx_distinct_properties_by_week(spark, sf_small).collect()}
    con = duck(sf_small)
    rows = con.execute("""
        SELECT 'listing_snaps', date, COUNT(*), COUNT(DISTINCT property_id) FROM listing_snaps GROUP BY 2
        UNION ALL SELECT 'pending_snaps', date, COUNT(*), COUNT(DISTINCT property_id) FROM pending_snaps GROUP BY 2
        UNION ALL SELECT 'sold_records', date, COUNT(*), COUNT(DISTINCT property_id) FROM sold_records GROUP BY 2
    """).fetchall()
    assert len(rows) == len(got)
    for table, date, count, distinct in rows:
        r = got[(table, date)]
        assert r.rows == count
        if distinct < 100:
            assert r.approx_properties == distinct
        else:
            assert abs(r.approx_properties - distinct) <= 0.05 * distinct
