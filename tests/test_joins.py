"""Left joins that keep NULL-key rows out of the shuffle (rows made up for the tests)."""

from __future__ import annotations

from hearth.operators.joins import left_join_keyed


def test_same_rows_as_a_plain_left_join(spark):
    left = spark.createDataFrame([(1, "a", 10), (None, "b", 20), (2, "c", None), (None, "d", None)],
                                 "k bigint, tag string, j bigint")
    right = spark.createDataFrame([(1, 10, "x"), (1, 10, "y"), (2, 30, "z"), (None, 20, "n")],
                                  "k bigint, j bigint, val string")
    got = sorted(tuple(r[c] for c in ("tag", "val")) for r in
                 left_join_keyed(left, right, ["k", "j"]).collect())
    want = sorted(tuple(r[c] for c in ("tag", "val")) for r in
                  left.join(right, ["k", "j"], "left").collect())
    assert got == want == [("a", "x"), ("a", "y"), ("b", None), ("c", None), ("d", None)]
