"""Weekly loads on hand-built delivered files (all rows are made up for the tests)."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from hearth.operators import loading as L
from hearth.operators import mapping as M
from hearth.plans.loads import _replace_mapping, delete_snapshot_week, load_files
from hearth.sources import feed as feedmod
from hearth.sources.warehouse import Warehouse
from tests.rows import day, feed, table

HEADER = "date,property_id,listing_id,zip,county_fips_code,street_address,beds,price,type"


def fresh_warehouse(spark, listings=(), solds=()):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="hearth-wh-"))
    wh.create("listing_snaps", table(spark, "listing_snaps", list(listings)))
    wh.create("sold_records", table(spark, "sold_records", list(solds)))
    return wh


def stored(d, lid, price, pid=1):
    return {"date": day(d), "property_id": pid, "listing_id": lid, "price": price,
            "load_date": day(d)}


def rows_by_key(df):
    return {(r.date.isoformat(), r.listing_id): r for r in df.collect()}


def test_values_are_typed_and_codes_repaired(spark):
    lines = feed(spark, {"listings_2025-07-04_a.csv": [
        HEADER,
        '2025-07-04,-9007199254740993,1,501,1001.0,"1, 3 ""B"" Rd",4.0,"$349,900",single_family',
        "2025-07-04,,2,00501,53005,x,4.5,100,land_lot",
        "2025-07-04,7,3,501.0,12345-6789,y,,200,",
        "2025-07-04,8,4,12345-6789,,z,3,300,land_lot",
    ]})
    rows = {r.listing_id: r for r in feedmod.parse(lines, "listings", "2025-07-05").collect()}
    assert rows[1].property_id == -9007199254740993
    assert rows[1].zip == "00501" and rows[1].county_fips_code == "01001"
    assert rows[1].street_address == '1, 3 "B" Rd'
    assert rows[1].beds == 4 and rows[1].price is None
    assert rows[2].property_id is None and rows[2].beds is None and rows[2].zip == "00501"
    assert rows[3].zip == "00501" and rows[3].county_fips_code == "12345-6789"
    assert rows[3].type is None and rows[3].beds is None
    assert rows[4].zip == "12345-6789"
    assert all(r.reason is None for r in rows.values())
    assert all(r.load_date == day("2025-07-05") for r in rows.values())


def test_rejects_have_one_reason_each(spark):
    lines = feed(spark, {
        "listings_2025-07-04_a.csv": [
            HEADER,
            "2025-07-04,1.5e+17,1,1,1,a,1,1,single_family",   # exponent id
            "2025-07-04,1,1.5e+17,1,1,a,1,1,single_family",   # exponent key
            ",1,2,1,1,a,1,1,single_family",                    # missing date
            "2025-02-30,1,3,1,1,a,1,1,single_family",          # impossible date
            "2025-07-04,1,4,1,1,a,1,1",                        # one field short
            "2025-07-04,1,5,1,1,a,1,1,single_family",          # fine
        ],
        "listings_2025-07-04_b.csv": [HEADER + ",open_house", "2025-07-04,1,6,1,1,a,1,1,x,y"],
    })
    reasons = {(r.feed_file[-5], r.line_no): r.reason
               for r in L.feed_rejects(lines, "2025-07-05").collect()}
    assert reasons == {("a", 2): "bad_property_id", ("a", 3): "bad_key", ("a", 4): "bad_date",
                       ("a", 5): "bad_date", ("a", 6): "bad_shape", ("b", 2): "unknown_column"}


def test_upsert_replaces_keys_keeps_the_rest_and_is_idempotent(spark):
    wh = fresh_warehouse(spark, [stored("2025-06-27", 1, 100), stored("2025-06-27", 2, 200),
                                 stored("2025-06-27", 3, 300), stored("2025-06-20", 1, 90)])
    lines = feed(spark, {"listings_2025-06-27_a.csv": [
        "date,listing_id,price", "2025-06-27,2,250", "2025-06-27,2,260", "2025-06-27,4,400"]})
    stats = L.load_kind(wh, lines, "listings", "2025-07-05")
    assert (stats.files, stats.refused_files, stats.loaded_rows, stats.rejected_rows) == (1, 0, 3, 0)
    first = rows_by_key(wh.read("listing_snaps"))
    assert first[("2025-06-27", 2)].price == 260          # last line wins
    assert first[("2025-06-27", 2)].property_id is None   # replaced whole: absent column is NULL
    assert first[("2025-06-27", 1)].price == 100 and first[("2025-06-27", 3)].price == 300
    assert first[("2025-06-20", 1)].price == 90 and first[("2025-06-27", 4)].price == 400
    L.load_kind(wh, lines, "listings", "2025-07-05")
    again = rows_by_key(wh.read("listing_snaps"))
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in first.items()}


def test_file_with_unknown_column_is_refused_before_any_write(spark):
    wh = fresh_warehouse(spark, [stored("2025-06-27", 1, 100)])
    lines = feed(spark, {"listings_2025-06-27_x.csv": ["date,listing_id,price,open_house",
                                                       "2025-06-27,1,999,yes"]})
    stats = L.load_kind(wh, lines, "listings", "2025-07-05")
    assert (stats.files, stats.refused_files, stats.loaded_rows, stats.rejected_rows) == (1, 1, 0, 0)
    assert [r.price for r in wh.read("listing_snaps").collect()] == [100]


def test_sale_files_append_once_per_file(spark):
    wh = fresh_warehouse(spark, solds=[{"date": day("2025-06-27"), "sold_price": 5,
                                        "load_date": day("2025-06-28")}])
    body = ["date,sold_price,listed_price,pending_price", "2025-07-04,100,120,110"]
    lines = feed(spark, {"solds_2025-07-04_a.csv": body})
    L.load_kind(wh, lines, "solds", "2025-07-05")
    L.load_kind(wh, lines, "solds", "2025-07-05")          # the same file again
    L.load_kind(wh, feed(spark, {"solds_2025-07-04_b.csv": body}), "solds", "2025-07-05")
    rows = wh.read("sold_records").where(F.col("date") == "2025-07-04").collect()
    assert len(rows) == 2                                   # file a once, file b once
    assert {(r.list_price_initial, r.list_price_final) for r in rows} == {(120, 110)}


def test_delete_then_reload_restores_a_week(spark):
    wh = fresh_warehouse(spark, [stored("2025-06-27", 1, 100), stored("2025-06-20", 1, 90)])
    out = delete_snapshot_week(spark, "", "listing_snaps", "2025-06-27", warehouse=wh.root).first()
    assert out.deleted_rows == 1
    assert [r.date for r in wh.read("listing_snaps").collect()] == [day("2025-06-20")]
    none = delete_snapshot_week(spark, "", "listing_snaps", "2025-06-13", warehouse=wh.root)
    assert none.first().deleted_rows == 0
    with pytest.raises(ValueError):
        delete_snapshot_week(spark, "", "listing_snaps", "2025-6-27", warehouse=wh.root)
    with pytest.raises(ValueError):
        delete_snapshot_week(spark, "", "listings", "2025-06-27", warehouse=wh.root)
    lines = feed(spark, {"listings_2025-06-27_a.csv": ["date,property_id,listing_id,price",
                                                       "2025-06-27,1,1,100"]})
    L.load_kind(wh, lines, "listings", "2025-06-28")
    assert wh.read("listing_snaps").count() == 2


def test_duplicates_compare_trimmed_text(spark):
    lines = feed(spark, {
        "listings_2025-07-04_a.csv": ["date,property_id,listing_id,price",
                                      "2025-07-04, 5,9,100", "2025-07-04,,8,1"],
        "listings_2025-07-04_b.csv": ["listing_id,date,property_id",
                                      "9 ,2025-07-04,5", "8,2025-07-04,", "7,2025-07-04,1"]})
    out = {(r.feed_file[-5], r.line_no): (r.property_id, r.dupe, r.price)
           for r in L.feed_listing_duplicates(lines).collect()}
    assert out == {("a", 2): ("5", 1, "100"), ("b", 2): ("5", 2, None),
                   ("a", 3): ("", 1, "1"), ("b", 3): ("", 2, None)}


def test_display_names_last_match_wins_and_wildcards_apply(spark):
    zips = table(spark, "zip_metros", [
        {"metro": "St. Claire-Oakton, MO", "zipcode": "63001", "display_name": "Old"},
        {"metro": "Cedarville, TX", "zipcode": "75001"},
        {"metro": "Nowhere, KS", "zipcode": "67001", "display_name": "Kept"}])
    lines = feed(spark, {M.NAMES_FILE: ["MSA name,display name", "cedar,Cedar", "St_ Claire,Saint",
                                        "CEDARVILLE,", "zzz,None"]})
    patterns = M.name_patterns(lines)
    out = {r.zipcode: r.display_name for r in M.assign_display_names(zips, patterns).collect()}
    assert out == {"63001": "Saint", "75001": None, "67001": "Kept"}
    counts = {r.line_no: r.matched_rows for r in M.display_name_match_counts(zips, patterns).collect()}
    assert counts == {2: 1, 3: 1, 4: 1, 5: 0}


def test_mapping_import_strips_pads_and_keeps_repeats(spark):
    lines = feed(spark, {M.ZIP_FILE: ["market_area,zipcode", '" Austin, TX ", 501 ',
                                      '" Austin, TX ", 501 ', '"Reno, NV",89501']})
    rows = sorted(tuple(r) for r in M.mapping_from_file(lines).collect() if r.zipcode)
    assert rows[:2] == [("Austin, TX", "00501", None)] * 2


def test_duplicate_numbering_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(L, "DUPLICATE_CHUNK_LINES", 2)
    body = ["date,property_id,listing_id"] + ["2025-07-04,,"] * 5 + ["2025-07-04,1,2"]
    lines = feed(spark, {"listings_2025-07-04_a.csv": body,
                         "listings_2025-07-04_b.csv": body[:4]})
    out = sorted((r.feed_file[-5], r.line_no, r.dupe)
                 for r in L.feed_listing_duplicates(lines).collect())
    assert out == [("a", 2, 1), ("a", 3, 2), ("a", 4, 3), ("a", 5, 4), ("a", 6, 5),
                   ("b", 2, 6), ("b", 3, 7), ("b", 4, 8)]


def test_csv_files_become_numbered_feed_lines(spark, tmp_path):
    from hearth.plans.loads import load_files
    from hearth.sources.feed import read_feed_files

    rows = [f"2025-07-04,{i},{1000 + i}" for i in range(1, 2001)]
    big = tmp_path / "listings_2025-07-04_b0001.csv"
    big.write_text("\n".join(["date,property_id,listing_id"] + rows) + "\n")
    small = tmp_path / "solds_2025-07-04_b0001.csv"
    small.write_text('date,sold_price,street_address\n2025-07-04,100,"1, A ""B"" St"\n')
    # A tiny split size makes Spark read the larger file in many pieces.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_feed_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in lines:
        by_file.setdefault(r.feed_file, []).append((r.line_no, r.line))
    assert sorted(by_file[big.name]) == list(enumerate(["date,property_id,listing_id"] + rows, 1))
    assert sorted(by_file[small.name])[1][1] == '2025-07-04,100,"1, A ""B"" St"'
    wh = fresh_warehouse(spark)
    stats = {r.table_name: r for r in load_files(spark, wh.root, str(tmp_path), "2025-07-05").collect()}
    assert stats["listing_snaps"].loaded_rows == 2000
    assert wh.read("listing_snaps").count() == 2000
    sold = wh.read("sold_records").where(F.col("street_address") == '1, A "B" St')
    assert sold.count() == 1


def deliver(spark, wh, name, *rows):
    lines = feed(spark, {name: ["date,property_id,listing_id,price", *rows]})
    L.load_kind(wh, lines, "listings", "2025-07-05")


def prices(wh):
    return {k[1]: r.price for k, r in rows_by_key(wh.read("listing_snaps")).items()}


@pytest.mark.parametrize("stop_at", ["_swap", "_delete_own"])
def test_a_stopped_load_neither_loses_nor_restores_rows(spark, monkeypatch, stop_at):
    from hearth.sources import warehouse

    def stop(*_):
        raise KeyboardInterrupt

    wh = fresh_warehouse(spark, [stored("2025-06-27", 1, 100)])
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse if stop_at == "_swap" else warehouse, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            deliver(spark, wh, "listings_a.csv", "2025-06-27,1,1,111", "2025-06-27,1,2,222")
    deliver(spark, wh, "listings_b.csv", "2025-06-27,1,2,333", "2025-06-27,1,3,444")
    assert prices(wh) == {1: 111, 2: 333, 3: 444}
    deliver(spark, wh, "listings_a.csv", "2025-06-27,1,1,111", "2025-06-27,1,2,222")
    assert prices(wh) == {1: 111, 2: 222, 3: 444}


def test_a_corrected_file_clears_its_rejects(spark):
    wh = fresh_warehouse(spark)
    deliver(spark, wh, "listings_a.csv", "2025-06-27,1,,1", "2025-06-27,1,5,1")
    assert [r.reason for r in L.read_rejects(wh).collect()] == ["bad_key"]
    deliver(spark, wh, "listings_a.csv", "2025-06-27,1,4,1", "2025-06-27,1,5,1")
    assert L.read_rejects(wh).count() == 0


def test_long_and_oddly_quoted_fields(spark):
    long = "p; " * 60_000
    lines = [f'1,"{long}",x', '"Oak" St,"a ""b"", c",', '"open,2']
    fields = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(
        feedmod.split_fields(F.col("line"))).collect()]
    assert fields == [["1", long, "x"], ['"Oak" St', 'a "b", c', None], ['"open', "2"]]


def test_corrected_sale_file_leaves_no_row_of_its_older_version(spark):
    wh = fresh_warehouse(spark, solds=[{"date": day("2025-06-20"), "property_id": 1}])
    name = "solds_2025-07-04_it's.csv"
    for lines in (["2025-06-20,2", "2025-07-04,3"], ["2025-06-27,4", "2025-07-04,5"]):
        L.load_kind(wh, feed(spark, {name: ["date,property_id", *lines]}), "solds", "2025-07-05")
    assert sorted(r.property_id for r in wh.read("sold_records").collect()) == [1, 4, 5]


def test_line_ends_are_no_part_of_ids_and_dates(spark):
    lines = feed(spark, {"listings_2025-07-04_a.csv": [
        "date,listing_id,property_id", "2025-07-04,1,123\r", "2025-07-04,1\r,1", "2025-07-04\r,1,1"]})
    reasons = [r.reason for r in L.feed_rejects(lines, "2025-07-05").orderBy("line_no").collect()]
    assert reasons == ["bad_property_id", "bad_key", "bad_date"]


def test_delivery_without_a_mapping_keeps_the_stored_one(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create("zip_metros", table(spark, "zip_metros", [{"metro": "A", "zipcode": "00001"}]))
    assert _replace_mapping(wh, feed(spark, {"metros_msa.csv": ["MSA name,display name"]})).count() == 1
    renewed = _replace_mapping(wh, feed(spark, {"zip_market_areas.csv": ["market_area,zipcode"]}))
    assert renewed.count() == 0


def test_records_run_over_lines_and_file_parts(spark, monkeypatch):
    monkeypatch.setattr(feedmod, "CHUNK_LINES", 2)
    lines = feed(spark, {
        "a.csv": ["id,note", "", '1,"two', "", ' ""lines"", here"', "\r", "2,x\r", '3,"a,b"c,"', "left open"],
        "b.csv": ['"x"'], "c.csv": ["", "\r"]})
    found = feedmod.read_records(lines).withColumn("fields", feedmod.record_fields(F.col("record")))
    got = [(r.feed_file, r.record_no, r.first_line, r.last_line, r.fields)
           for r in found.orderBy("feed_file", "record_no").collect()]
    assert got == [("a.csv", 1, 1, 1, ["id", "note"]), ("a.csv", 2, 3, 5, ["1", 'two\n\n "lines", here']),
                   ("a.csv", 3, 7, 7, ["2", "x"]), ("a.csv", 4, 8, 9, ["3", '"a,b"c', '"\nleft open']),
                   ("b.csv", 1, 1, 1, ["x"])]


def test_delivered_file_with_line_breaks_loads_whole(spark, tmp_path):
    path = tmp_path / "listings_2025-07-04_a.csv"
    path.write_text("date,listing_id,street_address,price\n" + "".join(
        f'2025-07-04,{i},"{i} Main St\n\nUnit ""{i}""",{i}\n' for i in range(400)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        load_files(spark, str(tmp_path / "wh"), str(path), "2025-07-05")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = Warehouse(spark, str(tmp_path / "wh")).read("listing_snaps").collect()
    assert {(r.listing_id, r.street_address, r.price) for r in rows} == {
        (i, f'{i} Main St\n\nUnit "{i}"', i) for i in range(400)}


def test_redelivery_shows_what_it_would_change(spark):
    listings = table(spark, "listing_snaps", [
        {**stored("2025-06-27", 1, 100), "city": "A", "beds": 2}, {**stored("2025-06-27", 2, None), "city": "B"},
        stored("2025-06-20", 1, 90)])
    lines = feed(spark, {"listings_2025-06-27_a.csv": [
        "date,listing_id,price,city", "2025-06-27,1,100,a", "2025-06-27,2,5,B", "2025-06-27,2,7,B",
        "2025-06-27,3,1,C", "2025-06-20,x,1,C"]})
    found = {r.column_name: tuple(r)[2:] for r in L.redelivery_impact(listings, lines, "2025-07-05").collect()}
    assert len(found) == 16 and found["zip"] == (2, 0, 0, 0)
    assert found["price"] == (2, 0, 1, 0) and found["city"] == (2, 0, 0, 1) and found["beds"] == (2, 1, 0, 0)
    assert found["property_id"] == (2, 2, 0, 0)
