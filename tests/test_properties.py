"""Common properties with NULL ids (rows made up for the tests)."""

from __future__ import annotations

from hearth.operators.properties import common_properties
from tests.rows import day, table

D = day("2025-04-25")


def _listing(pid, lid, address):
    return {"date": D, "property_id": pid, "listing_id": lid, "street_address": address,
            "price": 100 + lid, "type": "single_family"}


def _pending(pid, pend, address):
    return {"date": D, "property_id": pid, "pending_id": pend, "street_address": address,
            "price": 200 + pend, "days_in_contract": 7}


def _sale(pid, price):
    return {"date": D, "property_id": pid, "sold_date": "2025-04-20", "sold_price": price}


def test_null_ids_pair_with_every_null_id_sale(spark):
    listings = table(spark, "listing_snaps", [_listing(None, i, f"{i} Elm St") for i in range(1, 41)]
                     + [_listing(7, 99, "7 Oak Rd")])
    pendings = table(spark, "pending_snaps", [_pending(None, 1, "1 Elm St"), _pending(7, 2, "7 Oak Rd")])
    solds = table(spark, "sold_records", [_sale(None, 10), _sale(None, 20), _sale(None, 20),
                                          _sale(7, 30), _sale(8, 40)])
    rows = common_properties(listings, pendings, solds, "2025-04-25").collect()
    null_rows = [r for r in rows if r.property_id is None]
    # 40 listing rows (one matched with its pending row) times three NULL-id sales.
    assert len(null_rows) == 40 * 3
    assert sorted({r.listing_id for r in null_rows}) == list(range(1, 41))
    matched = [r for r in null_rows if r.listing_id == 1]
    assert {r.pending_id for r in matched} == {1} and len(matched) == 3
    assert [(r.listing_id, r.pending_id, r.sold_price) for r in rows if r.property_id == 7] == \
        [(99, 2, 30)]
    sold_only = common_properties(listings, pendings, solds, "2025-04-25", sold_only=True)
    assert sold_only.count() == 40 * 3 + 1


def test_null_ids_stay_once_without_null_id_sales(spark):
    listings = table(spark, "listing_snaps", [_listing(None, 1, "1 Elm St"), _listing(None, 2, "2 Elm St")])
    pendings = table(spark, "pending_snaps", [])
    solds = table(spark, "sold_records", [_sale(5, 10)])
    rows = common_properties(listings, pendings, solds, "2025-04-25").collect()
    assert sorted((r.listing_id, r.sold_price) for r in rows) == [(1, None), (2, None)]
    assert common_properties(listings, pendings, solds, "2025-04-25", sold_only=True).count() == 0
