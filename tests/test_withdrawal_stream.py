"""Late rows correct the streamed withdrawn listings (rows made up for the tests)."""

from __future__ import annotations

from hearth.streaming.withdrawals import read_withdrawn_listings, run_withdrawn_listings_stream
from tests.rows import day, table


def test_late_rows_can_empty_a_week(spark, tmp_path):
    def land(name, kind, rows):
        rows = [{"type": "single_family", **r} for r in rows]
        table(spark, kind, rows).write.parquet(str(tmp_path / kind / name))

    def run():
        run_withdrawn_listings_stream(
            spark, str(tmp_path / "listing_snaps" / "*"), str(tmp_path / "pending_snaps" / "*"),
            str(tmp_path / "store"), str(tmp_path / "result"), str(tmp_path / "checkpoint"))
        rows = read_withdrawn_listings(spark, str(tmp_path / "result")).collect()
        return sorted((r.target_week.day, r.listing_id) for r in rows)

    land("a", "listing_snaps", [{"date": day("2025-06-06"), "property_id": 1, "listing_id": 1},
                                {"date": day("2025-06-13"), "property_id": 2, "listing_id": 2},
                                {"date": day("2025-06-20"), "property_id": 3, "listing_id": 3}])
    land("a", "pending_snaps", [{"date": day("2025-06-20"), "property_id": 9, "pending_id": 1}])
    assert run() == [(13, 1), (20, 2)]
    land("b", "pending_snaps", [{"date": day("2025-06-13"), "property_id": 1, "pending_id": 2}])
    assert run() == [(20, 2)]
    assert run() == [(20, 2)]
