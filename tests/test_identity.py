"""Property identity groups against a brute-force union-find (rows made up for the tests)."""

from __future__ import annotations

from hearth.operators.identity import link_keys, property_groups, property_register
from tests.rows import day, table


def brute_force(frames):
    keyed, nodes = set(), set()
    for df in frames:
        keyed |= {(r.key, r.property_id) for r in link_keys(df).collect()}
        nodes |= {r.property_id for r in df.collect() if r.property_id is not None}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for key, pid in keyed:
        by_key.setdefault(key, []).append(pid)
    for pids in by_key.values():
        for p in pids[1:]:
            a, b = find(pids[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_chain_through_parcels_and_addresses(spark):
    d = day("2025-04-04")
    rows = [
        # 50 - 40 share a parcel (FIPS written two ways); 40 - 30 share an address
        # (case and spacing differ); 30 - 20 share a parcel; 20 - 10 an address.
        {"date": d, "property_id": 50, "listing_id": 1, "parcel_number": "p-1",
         "county_fips_code": "1001.0", "zip": "75001", "street_address": "1 A St"},
        {"date": d, "property_id": 40, "listing_id": 2, "parcel_number": " P-1 ",
         "county_fips_code": "01001", "zip": "75002", "street_address": "9  Elm   Rd"},
        {"date": d, "property_id": 30, "listing_id": 3, "parcel_number": "Q-7",
         "county_fips_code": "02002", "zip": "75002-1234", "street_address": "9 ELM RD"},
        {"date": d, "property_id": 20, "listing_id": 4, "parcel_number": "q-7",
         "county_fips_code": "2002", "zip": "75009", "street_address": "5 Oak Ave"},
        {"date": d, "property_id": 10, "listing_id": 5, "parcel_number": None,
         "county_fips_code": None, "zip": "75009", "street_address": " 5 oak ave"},
        # alone: blank parcel, missing ZIP
        {"date": d, "property_id": 60, "listing_id": 6, "parcel_number": " ",
         "county_fips_code": "01001", "zip": None, "street_address": "1 A St"},
        {"date": d, "property_id": None, "listing_id": 7, "parcel_number": "p-1",
         "county_fips_code": "01001", "zip": "75001", "street_address": "1 A St"},
    ]
    listings = table(spark, "listing_snaps", rows)
    sales = table(spark, "sold_records", [
        {"date": d, "property_id": 70, "parcel_number": "X", "county_fips_code": "9",
         "zip": "1", "street_address": "2 B St"},
        {"date": d, "property_id": 80, "parcel_number": "x", "county_fips_code": "00009",
         "zip": "2", "street_address": "3 B St"}])
    pendings = table(spark, "pending_snaps", [])
    got = {r.property_id: (r.group_id, r.group_size)
           for r in property_groups([listings, pendings, sales]).collect()}
    assert got == brute_force([listings, pendings, sales])
    assert got[50] == (10, 5) and got[60] == (60, 1) and got[80] == (70, 2)


def test_matches_brute_force_on_sample_tables(spark, sf_small):
    from hearth.sources.tables import Tables
    t = Tables(spark, sf_small)
    frames = [t.listings, t.pendings, t.solds]
    got = {r.property_id: (r.group_id, r.group_size) for r in property_groups(frames).collect()}
    assert got == brute_force(frames)


def test_register_takes_the_latest_facts(spark):
    old, new = day("2025-04-04"), day("2025-04-11")
    home = {"zip": "75001", "street_address": "1 A St"}
    listings = table(spark, "listing_snaps", [
        {"date": old, "property_id": 5, "listing_id": 1, "price": 300, **home},
        {"date": new, "property_id": 5, "listing_id": 1, "price": None, **home},
        {"date": old, "property_id": 9, "listing_id": 2, "price": 200, "zip": "75001", "street_address": "1  a st"},
        {"date": old, "property_id": 7, "listing_id": 3, "price": 50, "zip": None, "street_address": "2 B St"},
        {"date": new, "property_id": None, "listing_id": 4, "price": 10, **home}])
    pendings = table(spark, "pending_snaps", [])
    sale = {"property_id": 9, "date": old, "sold_price": 250, **home}
    solds = table(spark, "sold_records", [
        {**sale, "load_date": old}, {**sale, "load_date": new}, {**sale, "sold_price": None},
        {**sale, "date": day("2025-03-07"), "sold_price": 900}])
    groups = property_groups([listings, pendings, solds])
    got = {r.group_id: tuple(r)[1:] for r in property_register(listings, pendings, solds, groups).collect()}
    assert got == {
        5: ([5, 9], "1 A ST", "75001", True, False, new, 200, 3, old, 250),
        7: ([7], None, None, False, False, old, 50, 0, None, None)}
