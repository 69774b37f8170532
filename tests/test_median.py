"""Exact medians that spread over ranges equal Spark's own median."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hearth.operators.median import exact_median, group_medians
from hearth.sources.tables import Tables


def _as_dict(df, keys, col):
    return {tuple(r[k] for k in keys): r[col] for r in df.collect()}


def test_equals_plain_median(spark, sf_small):
    listings = Tables(spark, sf_small).listings
    rows = listings.select("state", "type", (F.col("price") / F.col("floor_size")).alias("v"))
    keys = ["state", "type"]
    plain = _as_dict(rows.groupBy(*keys).agg(F.median("v").alias("m")), keys, "m")
    expected = {k: v for k, v in plain.items() if v is not None}
    got = _as_dict(exact_median(rows, keys, "v"), keys, "median")
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-12) for k in got)


def test_group_over_many_ranges_ties_and_null_keys(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Group "w" has an even number of values and spans every range.
        data = [("w", v / 7) for v in range(2000)] + [("a", float(v)) for v in [5] * 500 + [1] * 3 + [9] * 2]
        data += [(None, float(v)) for v in range(1001)] + [("b", None), ("c", 2.0), ("c", 4.0)]
        rows = spark.createDataFrame(data, "k string, v double")
        got = _as_dict(exact_median(rows, ["k"], "v"), ["k"], "median")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert math.isclose(got.pop(("w",)), 999.5 / 7)
    assert got == {("a",): 5.0, (None,): 500.0, ("c",): 3.0}


def test_group_medians_of_both_kinds_and_empty_groups(spark):
    rows = spark.createDataFrame([("x", 1.5, 1), ("x", 3.5, 4), ("y", None, None)],
                                 "k string, v double, n int")
    out = group_medians(rows, ["k"], [F.count("*").alias("rows")],
                        {"fraction": F.col("v"), "whole": F.col("n")})
    assert {tuple(r) for r in out.collect()} == {("x", 2, 2.5, 2.5), ("y", 1, None, None)}
