"""Withdrawal rules on hand-built weeks."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearth.operators import withdrawals as W
from tests.rows import day, table

SF = "single_family"


def listing(d, pid, lid, state="TX", type_=SF, zip_="75001"):
    return {"date": day(d), "property_id": pid, "listing_id": lid, "state": state,
            "type": type_, "zip": zip_, "load_date": day(d)}


def pending(d, pid, pend, type_=SF):
    return {"date": day(d), "property_id": pid, "pending_id": pend, "type": type_,
            "load_date": day(d)}


def test_absent_target_week_withdraws_every_prior_row(spark):
    lst = table(spark, "listing_snaps", [listing("2025-04-18", 1, 10),
                                         listing("2025-04-18", None, 11)])
    pnd = table(spark, "pending_snaps", [])
    out = W.withdrawn_listings(lst, pnd, "2025-04-25")
    assert sorted(r.listing_id for r in out.collect()) == [10, 11]


def test_null_active_id_empties_the_week_unless_null_tolerant(spark):
    lst = table(spark, "listing_snaps", [
        listing("2025-04-18", 1, 10), listing("2025-04-18", 2, 11),
        listing("2025-04-25", 2, 11), listing("2025-04-25", None, 12)])
    pnd = table(spark, "pending_snaps", [])
    assert W.withdrawn_listings(lst, pnd, "2025-04-25").count() == 0
    tolerant = W.withdrawn_listings(lst, pnd, "2025-04-25", null_tolerant=True)
    assert [r.listing_id for r in tolerant.collect()] == [10]


def test_null_prior_id_is_never_withdrawn_when_the_week_has_rows(spark):
    lst = table(spark, "listing_snaps", [listing("2025-04-18", None, 10),
                                         listing("2025-04-25", 5, 11)])
    pnd = table(spark, "pending_snaps", [])
    assert W.withdrawn_listings(lst, pnd, "2025-04-25").count() == 0


def test_going_pending_is_not_withdrawal_but_going_straight_to_sold_is(spark):
    lst = table(spark, "listing_snaps", [listing("2025-04-18", 1, 10),
                                         listing("2025-04-18", 2, 11),
                                         listing("2025-04-25", 3, 12)])
    pnd = table(spark, "pending_snaps", [pending("2025-04-25", 1, 90)])
    out = W.withdrawn_listings(lst, pnd, "2025-04-25")
    assert [r.property_id for r in out.collect()] == [2]


def test_retyped_property_counts_only_with_the_type_filter(spark):
    lst = table(spark, "listing_snaps", [listing("2025-04-18", 1, 10),
                                         listing("2025-04-25", 1, 10, type_="multi_family")])
    pnd = table(spark, "pending_snaps", [])
    assert W.withdrawn_listings(lst, pnd, "2025-04-25", single_family=True).count() == 1
    assert W.withdrawn_listings(lst, pnd, "2025-04-25", single_family=False).count() == 0


def test_history_skips_weeks_without_a_snapshot_seven_days_earlier(spark):
    lst = table(spark, "listing_snaps", [listing("2025-04-04", 1, 10),
                                         listing("2025-04-18", 2, 11)])
    pnd = table(spark, "pending_snaps", [])
    assert W.withdrawal_history(lst, pnd).count() == 0


def test_rate_rounds_half_to_even_and_null_state_counts_zero(spark):
    rows = [listing("2025-04-18", i, 100 + i) for i in range(32)]
    rows += [listing("2025-04-25", i, 100 + i) for i in range(1, 32)]
    rows += [listing("2025-04-18", 99, 500, state=None), listing("2025-04-25", 1000, 501)]
    lst = table(spark, "listing_snaps", rows)
    pnd = table(spark, "pending_snaps", [])
    hist = {r.state: r for r in W.withdrawal_history(lst, pnd).collect()}
    assert hist["TX"].withdrawn_count == 1 and hist["TX"].prior_week_listings == 32
    assert hist["TX"].withdrawal_percentage == 3.12
    assert hist[None].withdrawn_count == 0 and hist[None].withdrawal_percentage == 0.0


def test_history_equals_single_week_report(spark, sf_small):
    from hearth.sources.tables import Tables
    t = Tables(spark, sf_small)
    hist = W.withdrawal_history(t.listings, t.pendings).where(F.col("date") == "2025-04-04")
    week = W.withdrawal_state_stats(t.listings, t.pendings, t.zip_metros.limit(0), "2025-04-04")
    a = sorted((tuple(r)[1:] for r in hist.collect()), key=repr)
    b = sorted((tuple(r) for r in week.collect()), key=repr)
    assert a == b
