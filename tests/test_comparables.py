"""Comparable sales against a comparison with every sale (homes made up for the tests)."""

from __future__ import annotations

import math
import random
import statistics

from hearth.operators.comparables import comparable_sales_value
from tests.rows import day, table


def km(a, b):
    lat, long, lat2, long2 = (math.radians(x) for x in (*a, *b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((long2 - long) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_equal_to_comparing_all(spark):
    rng = random.Random(5)
    centres = [(40, -75), (-0.02, 0), (64.1, 179.99), (89.7, 10)]

    def home():
        lat, long = rng.choice(centres)
        long += rng.gauss(0, 0.06) / math.cos(math.radians(lat))
        return {"type": rng.choice(["a", "a", "b"]), "floor_size": rng.randrange(700, 1500, 20),
                "geo_lat": lat + rng.gauss(0, 0.05), "geo_long": (long + 180) % 360 - 180}

    sales = [{**home(), "date": day("2025-06-01"), "property_id": i, "sold_price": rng.randrange(1, 9) * 1000}
             for i in range(1500)]
    sales += [{**sales[0], "property_id": -i} for i in range(1, 9)]
    listings = [{**home(), "date": day("2025-06-27"), "listing_id": i, "price": 500} for i in range(300)]
    listings += [{**sales[0], "date": day("2025-06-27"), "listing_id": 300, "price": None}]
    left_out = [{**sales[0], "load_date": day("2025-06-09")}, {**sales[0], "date": day("2025-01-01")},
                {**sales[0], "floor_size": 0}, {**sales[0], "geo_lat": None}, {**sales[0], "sold_price": None}]
    got = comparable_sales_value(table(spark, "listing_snaps", listings + [
        {**listings[0], "date": day("2025-06-20")}]), table(spark, "sold_records", sales + left_out)).collect()
    assert len(got) == len(listings)
    for row in got:
        own = listings[row.listing_id]
        place = own["geo_lat"], own["geo_long"]
        near = sorted((km(place, (s["geo_lat"], s["geo_long"])), s["sold_price"] / s["floor_size"])
                      for s in sales if s["type"] == own["type"]
                      and 5 * abs(s["floor_size"] - own["floor_size"]) <= own["floor_size"])
        near = [x for x in near if x[0] <= 10]
        near = [x for x in near if x[0] <= near[min(4, len(near) - 1)][0] + 1e-9]
        assert row.comparable_sales == len(near)
        if near:
            assert math.isclose(row.median_price_per_sqft, statistics.median(x[1] for x in near))
            assert math.isclose(row.comparable_value, row.median_price_per_sqft * own["floor_size"])
        else:
            assert row.median_price_per_sqft is None and row.asking_ratio is None
    assert got and max(r.comparable_sales for r in got) >= 9


def test_without_listings(spark):
    empty = table(spark, "listing_snaps", []), table(spark, "sold_records", [])
    assert comparable_sales_value(*empty).collect() == []
