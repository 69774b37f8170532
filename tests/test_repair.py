"""Missing property ids and replaced weeks (addresses and rows made up for the tests)."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from hearth.operators import loading as L
from hearth.operators.repair import find_property_ids, nearest_ids, repair_tables
from hearth.sources.warehouse import Warehouse
from tests.rows import day, feed, table


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row = [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
        last = row
    return last[-1]


def misspelt(rng, text):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "X", "É"]) + text[at + rng.randrange(2):]
    return text


def test_nearest_address_equals_comparing_all(spark):
    rng = random.Random(6)
    known = [(("00501", f"{rng.randrange(3)} {rng.choice(['OAK', 'OAKS', 'A', 'MAPLE'])} {rng.choice(['ST', 'DR'])}"),
              rng.randrange(30)) for _ in range(60)] + [(("00501", "A"), 99), (("1", "OAK ST"), 98)]
    missing = [(("00501", misspelt(rng, rng.choice(known)[0][1])),) for _ in range(300)]
    missing = [m for m in missing if m[0][1]]
    kind = "place struct<zip:string,street:string>"
    got = {r.place.street: (r.found_id, r.edits) for r in nearest_ids(
        spark.createDataFrame(missing, kind), spark.createDataFrame(known, f"{kind}, property_id long")).collect()}
    want = {}
    for (place,) in missing:
        near = [(edits(place[1], street), i) for (zipcode, street), i in known if zipcode == place[0]
                and re.sub("[^0-9]", "", street) == re.sub("[^0-9]", "", place[1])]
        near = [x for x in near if x[0] <= 2 and x[0] == min(near)[0]]
        if len({i for _, i in near}) == 1:
            want[place[1]] = near[0][::-1]
    assert got == want and len({e for _, e in want.values()}) == 3


def test_repaired_tables(spark, tmp_path):
    home = {"zip": "501.0", "street_address": "12  Oak st"}
    listings = [
        {"date": day("2025-06-20"), "listing_id": 1, "property_id": 7, **home},
        {"date": day("2025-06-27"), "listing_id": 1, "property_id": None, "price": 5},
        {"date": day("2025-06-27"), "listing_id": 2, "property_id": None, "zip": "00501", "street_address": "12 oak str"},
        {"date": day("2025-06-27"), "listing_id": 3, "property_id": None, "zip": "00501", "street_address": "13 oak st"},
        {"date": day("2025-06-13"), "listing_id": 4, "property_id": 8},
        {"date": day("2025-06-20"), "listing_id": 4, "property_id": 9},
        {"date": day("2025-06-27"), "listing_id": 4, "property_id": None}]
    solds = [{"date": day("2025-06-27"), "property_id": None, **home, "sold_price": n} for n in (1, 1, 2)]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for name, rows in (("listing_snaps", listings), ("pending_snaps", []), ("sold_records", solds)):
        wh.create(name, table(spark, name, rows))
    L.load_kind(wh, feed(spark, {"solds_a.csv": ["date,sold_price", "2025-06-27,3"]}), "solds", "2025-07-05")
    found = sorted((tuple(r) for r in repair_tables(wh).collect()), key=str)
    week = day("2025-06-27")
    assert found == sorted([
        ("listing_snaps", week, 1, 7, "record", None), ("listing_snaps", week, 2, 7, "address", 1),
        ("listing_snaps", week, 3, None, None, None), ("listing_snaps", week, 4, None, None, None),
        *[("sold_records", week, None, 7, "address", 0)] * 3, ("sold_records", week, None, None, None, None)], key=str)
    ids = {(r.date.day, r.listing_id): (r.property_id, r.price) for r in wh.read("listing_snaps").collect()}
    assert ids == {(20, 1): (7, None), (27, 1): (7, 5), (27, 2): (7, None), (27, 3): (None, None),
                   (13, 4): (8, None), (20, 4): (9, None), (27, 4): (None, None)}
    sales = sorted(((r.property_id, r.sold_price) for r in wh.read("sold_records").collect()), key=str)
    assert sales == [(7, 1), (7, 1), (7, 2), (None, 3)]
    # A corrected file still replaces its own rows.
    L.load_kind(wh, feed(spark, {"solds_a.csv": ["date,sold_price", "2025-06-27,4"]}), "solds", "2025-07-05")
    assert sorted(r.sold_price for r in wh.read("sold_records").collect()) == [1, 1, 2, 4]


def test_stored_tables_with_planted_typos(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/listing_snaps.parquet").where("property_id is not null")
    few = rows.where("listing_id % 40 = 0 and length(street_address) > 9")
    typo = few.withColumns({"property_id": F.lit(None).cast("long"), "listing_id": -F.col("listing_id"),
                            "street_address": F.expr("overlay(street_address placing 'Q' from 7 for 0)")})
    found = find_property_ids({"listing_snaps": rows.union(typo)}).where("record_id < 0")
    truth = few.select((-F.col("listing_id")).alias("record_id"), F.col("property_id").alias("own")).distinct()
    right = found.join(truth, "record_id").agg(F.avg((F.col("own") == F.col("property_id")).cast("int")),
                                               F.count("property_id")).first()
    assert right[0] > 0.95 and right[1] > 100


def test_reloaded_weeks(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create("listing_snaps", table(spark, "listing_snaps", [
        {"date": day(d), "listing_id": i} for d, i in (("2025-06-27", 1), ("2025-06-27", 2), ("2025-06-20", 1))]))
    wh.create("pending_snaps", table(spark, "pending_snaps", []))
    wh.create("sold_records", table(spark, "sold_records", [{"date": day("2025-06-27"), "sold_price": 1}] * 2))
    lines = feed(spark, {
        "listings_a.csv": ["date,listing_id,price", "2025-06-27,2,5", "2025-06-27,2,6", "2025-07-04,3,7", "x,1,1"],
        "solds_a.csv": ["date,sold_price", "2025-06-27,3", "2025-06-27,3"]})
    week, new = day("2025-06-27"), day("2025-07-04")
    first = {tuple(r) for r in L.reload_weeks(wh, lines, "2025-07-05").collect()}
    assert first == {("listing_snaps", week, 2, 1, 1), ("listing_snaps", new, 0, 1, 0), ("sold_records", week, 2, 2, None)}
    again = {tuple(r) for r in L.reload_weeks(wh, lines, "2025-07-05").collect()}
    assert again == {("listing_snaps", week, 1, 1, 0), ("listing_snaps", new, 1, 1, 0), ("sold_records", week, 2, 2, None)}
    assert sorted((r.date, r.listing_id, r.price) for r in wh.read("listing_snaps").collect()) == [
        (day("2025-06-20"), 1, None), (week, 2, 6), (new, 3, 7)]
    assert [r.sold_price for r in wh.read("sold_records").collect()] == [3, 3]
    assert L.read_rejects(wh).count() == 1
