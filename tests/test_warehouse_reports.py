"""Loading into a warehouse, then reporting on it, as from the command line."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest

from hearth.__main__ import job_options, main
from hearth.plans import loads, quality
from hearth.schemas import FEED_LINES
from hearth.sources.sinks import write_csv
from hearth.sources.tables import Tables, read_table
from hearth.sources.warehouse import Warehouse
from hearth.streaming.feeds import run_feed_stream

# Deliveries made up for these tests.
LISTINGS = ["date,listing_id,property_id,zip,price",
            "2025-07-04,1,11,00501,100000", "2025-07-04,2,12,00501,300000",
            '2025-07-04,3,13,00502,"$200,000"']
SALES = ["date,property_id,sold_price", "2025-07-04,1,5", "2025-07-04,1,5", "2025-07-04,2,6"]


def test_init_load_and_report_on_one_folder(tmp_path, capsys):
    root = str(tmp_path / "store")
    for name, lines in (("listings_2025-07-04_1.csv", LISTINGS), ("solds_2025-07-04_1.csv", SALES),
                        ("areas.csv", ["market_area,zipcode", "Oakton,501", "Elmton,502"]),
                        ("names.csv", ["MSA name,display name", "oak,Oaks"])):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    assert main(["init", root]) == 0
    assert main(["load", root, str(tmp_path / "*_2025-07-04_1.csv"), "--load-day", "2025-07-05"]) == 0
    assert main(["mapping", root, str(tmp_path / "areas.csv")]) == 0
    assert main(["names", root, str(tmp_path / "names.csv")]) == 0
    out = str(tmp_path / "metros")
    assert main(["run", "listings_by_metro", root, "--week", "2025-07-11", "--no-single-family",
                 "--out", out]) == 0
    rows = [row for path in glob.glob(f"{out}/*.csv") for row in csv.DictReader(open(path))]
    assert sorted(tuple(r.values()) for r in rows) == [("Elmton", "1"), ("Oakton", "2")]
    assert main(["delete-week", root, "listing_snaps", "2025-07-04"]) == 0
    capsys.readouterr()
    assert main(["run", "table_counts", root]) == 0
    assert "|sold_records |3" in capsys.readouterr().out.replace("  ", " ").replace("  ", " ")


def test_job_parameters_are_options():
    options = vars(job_options("withdrawal_state_stats").parse_args(["--week", "2025-01-10"]))
    assert options == {"week": "2025-01-10", "single_family": True, "market": "", "output_dir": None}
    with pytest.raises(SystemExit):
        job_options("table_counts").parse_args(["--week", "2025-01-10"])


def test_changes_on_top_of_stored_tables(spark, sf_tiny, tmp_path):
    below = Tables(spark, sf_tiny)
    days = [r[0] for r in below.listings.select("date").distinct().orderBy("date").collect()]
    wh = Warehouse(spark, str(tmp_path / "top"), below=below)
    rows, sales = below.listings.count(), below.solds.count()
    kept = below.listings.where(f"date = '{days[3]}'").limit(2)
    wh.replace_dates("listing_snaps", kept, "one-date")
    gone = {d: below.listings.where(f"date = '{d}'").count() for d in days[3:5]}
    wh.drop_date("listing_snaps", str(days[4]))
    assert wh.read("listing_snaps").count() == rows - sum(gone.values()) + 2
    # Only the replaced date was written.
    assert len(glob.glob(f"{wh.root}/listing_snaps/date=*")) == 1
    assert wh.read("sold_records").count() == sales


def test_streamed_delivery_in_several_files_loads_whole(spark, tmp_path):
    wh = loads.create_empty_tables(spark, str(tmp_path / "store"))
    lines = [("solds_2025-07-04_1.csv", n, line) for n, line in enumerate(SALES, 1)]
    for attempt in range(2):
        # The header lands last, and a restarted stream finds nothing new.
        for part in (lines[3:], lines[1:3], lines[:1]) if attempt == 0 else ():
            spark.createDataFrame(part, FEED_LINES).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "landing"))
        run_feed_stream(spark, str(tmp_path / "landing"), wh.root, "solds", str(tmp_path / "state"))
        assert read_table(spark, wh.root, "sold_records").count() == 3


def _batches(checkpoint) -> int:
    return len([path for path in glob.glob(f"{checkpoint}/commits/*") if path.rsplit("/", 1)[1].isdigit()])


def test_stream_applies_waiting_deliveries_together(spark, tmp_path):
    wh = loads.create_empty_tables(spark, str(tmp_path / "store"))
    for n, price in enumerate((5, 6, 7)):
        lines = ["date,listing_id,price", f"2025-07-04,1,{price}", f"2025-07-04,{n + 2},{price}"]
        spark.createDataFrame([(f"listings_{n}.csv", i, line) for i, line in enumerate(lines, 1)],
                              FEED_LINES).write.parquet(str(tmp_path / f"landing/{n}"))
    run_feed_stream(spark, str(tmp_path / "landing/*"), wh.root, "listings", str(tmp_path / "state"))
    found = {r.listing_id: r.price for r in wh.read("listing_snaps").collect()}
    assert found == {1: 7, 2: 5, 3: 6, 4: 7}
    assert _batches(tmp_path / "state") == 1


def test_streamed_csv_file_delivered_again_applies_after_the_first(spark, tmp_path):
    wh = loads.create_empty_tables(spark, str(tmp_path / "store"))
    for n, (name, rows) in enumerate((("listings_a.csv", ["1,5", "2,5"]), ("listings_b.csv", ["3,5"]),
                                      ("listings_a.csv", ["1,6"]))):
        path = tmp_path / f"landing/{n}/{name}"
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(["date,listing_id,price", *[f"2025-07-04,{r}" for r in rows]]) + "\n")
        os.utime(path, (1_750_000_000 + n, 1_750_000_000 + n))
    run_feed_stream(spark, str(tmp_path / "landing/*"), wh.root, "listings", str(tmp_path / "state"),
                    landing_format="csv")
    found = {r.listing_id: r.price for r in wh.read("listing_snaps").collect()}
    assert found == {1: 6, 2: 5, 3: 5}
    assert _batches(tmp_path / "state") == 1


def test_first_start_and_market_report(spark, sf_tiny):
    held = {r.table_name: r for r in loads.initialize_store(spark, sf_tiny).collect()}
    accepted = {r.table_name: r.loaded_rows for r in loads.weekly_load(spark, sf_tiny).collect()}
    assert held["sold_records"].row_count == accepted["sold_records"]
    assert 0 < held["listing_snaps"].row_count <= accepted["listing_snaps"]
    assert 0 < held["zip_metros"].named_rows <= held["zip_metros"].row_count
    report = loads.delivery_to_market_report(spark, sf_tiny, week="2025-07-04").toPandas()
    assert set(report.date) == {dt.date(2025, 7, 4)}
    loaded = loads.load_listings_feed(spark, sf_tiny).where("date = '2025-07-04'").count()
    assert report.active_listings.sum() >= loaded


def test_written_csv_reads_back(spark, tmp_path):
    rows = [("a,b", None, 'say "hi"'), (" x ", 3, "")]
    write_csv(spark.createDataFrame(rows, "a string, b int, c string").coalesce(1), str(tmp_path / "out"))
    text = [line for path in glob.glob(f"{tmp_path}/out/*.csv") for line in csv.reader(open(path))]
    assert text == [["a", "b", "c"], ["a,b", "", 'say "hi"'], [" x ", "3", ""]]


def test_pending_sample_is_limited(spark, sf_tiny):
    assert quality.pending_sample(spark, sf_tiny, n=3).count() == 3
