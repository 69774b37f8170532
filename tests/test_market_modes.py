"""Every market mode of the weekly withdrawal reports against DuckDB statements."""

from __future__ import annotations

import pytest

from hearth.operators import withdrawals as W
from hearth.sources.tables import Tables
from tests.compare import assert_same

BASE = """
WITH l AS (SELECT * FROM listing_snaps WHERE type = 'single_family'),
p AS (SELECT * FROM pending_snaps WHERE type = 'single_family'),
active AS (SELECT property_id FROM l WHERE date = DATE '2025-04-25'
           UNION ALL SELECT property_id FROM p WHERE date = DATE '2025-04-25'),
w AS (SELECT * FROM l WHERE date = DATE '2025-04-18'
      AND property_id NOT IN (SELECT property_id FROM active)),
wm AS (SELECT w.*, COALESCE(z.metro, 'UNKNOWN') AS metro, z.display_name
       FROM w LEFT JOIN zip_metros z ON z.zipcode = w.zip),
tops AS (SELECT DISTINCT metro FROM zip_metros WHERE display_name IS NOT NULL),
rows AS (SELECT * FROM wm WHERE {row_filter}),
sden AS (SELECT state, COUNT(*) AS n FROM l WHERE date = DATE '2025-04-18' GROUP BY state),
mden AS (SELECT COALESCE(z.metro, 'UNKNOWN') AS metro, COUNT(*) AS n
         FROM l LEFT JOIN zip_metros z ON z.zipcode = l.zip
         WHERE l.date = DATE '2025-04-18' GROUP BY 1)
"""

MODES = {
    "": ("TRUE", "TRUE", "TRUE"),
    "tx": ("upper(state) = 'TX'", "upper(sden.state) = 'TX'", "TRUE"),
    "TOP50": ("metro IN (SELECT metro FROM tops)",
              "sden.state IS NOT DISTINCT FROM ANY (SELECT state FROM rows)", None),
    "dale|FORD": ("regexp_matches(metro, 'dale|FORD', 'i')", "TRUE",
                  "regexp_matches(mden.metro, 'dale|FORD', 'i')"),
}


def _sql(market, what):
    row_filter, state_filter, metro_filter = MODES[market]
    head = BASE.format(row_filter=row_filter)
    if what == "rows":
        return head + "SELECT * EXCLUDE (metro, display_name), metro, display_name FROM rows"
    rate = "round_even(COALESCE(num.c, 0) / den.n * 100 * 100, 0) / 100"
    if what == "states":
        return head + f"""
, num AS (SELECT state, COUNT(*) AS c FROM rows WHERE state IS NOT NULL GROUP BY state),
den AS (SELECT * FROM sden WHERE {state_filter})
SELECT den.state, den.n::BIGINT AS prior_week_listings, COALESCE(num.c, 0)::BIGINT AS withdrawn_count,
       {rate} AS withdrawal_percentage
FROM den LEFT JOIN num ON den.state = num.state"""
    return head + f"""
, num AS (SELECT metro, COUNT(*) AS c FROM rows GROUP BY metro),
den AS (SELECT * FROM mden WHERE {metro_filter})
SELECT den.metro, den.n::BIGINT AS prior_week_listings, COALESCE(num.c, 0)::BIGINT AS withdrawn_count,
       {rate} AS withdrawal_percentage
FROM den LEFT JOIN num ON den.metro = num.metro"""


@pytest.mark.parametrize("market", list(MODES))
def test_withdrawn_rows_and_state_rates(spark, sf_small, market):
    t = Tables(spark, sf_small)
    rows = W.withdrawn_by_market(t.listings, t.pendings, t.zip_metros, "2025-04-25", True, market)
    assert_same(rows, sf_small, _sql(market, "rows"))
    states = W.withdrawal_state_stats(t.listings, t.pendings, t.zip_metros, "2025-04-25", True,
                                      market)
    sql = _sql(market, "states")
    if market == "TOP50":
        sql = sql.replace("WHERE sden.state IS NOT DISTINCT FROM ANY (SELECT state FROM rows)",
                          "WHERE EXISTS (SELECT 1 FROM rows r WHERE r.state IS NOT DISTINCT FROM sden.state)")
    assert_same(states, sf_small, sql)


@pytest.mark.parametrize("market", ["", "tx", "dale|FORD", "TOP50"])
def test_metro_rates(spark, sf_small, market):
    t = Tables(spark, sf_small)
    metros = W.withdrawal_metro_stats(t.listings, t.pendings, t.zip_metros, "2025-04-25", True,
                                      market)
    sql = _sql(market, "metros")
    if market == "TOP50":
        sql = sql.replace("WHERE None", "WHERE mden.metro IN (SELECT metro FROM tops)")
    assert_same(metros, sf_small, sql)
