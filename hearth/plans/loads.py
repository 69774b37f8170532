"""Load jobs: weekly feeds, snapshot deletion, the ZIP mapping and its names.

A job opens a warehouse (a root folder of date-partitioned tables).  Given
only a data folder, it opens a fresh warehouse under the session's checkpoint
folder on top of the stored tables, since the data folder itself is read-only
input.  Only what the load changes is written there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import loading as L
from hearth.operators import mapping as M
from hearth.operators import quality as Q
from hearth.operators import repair as R
from hearth.operators.markets import week_by_market
from hearth.schemas import FACT_TABLES, FEED_KINDS, SCHEMAS
from hearth.session import work_dir
from hearth.sources.feed import read_feed_files, read_records, record_fields
from hearth.sources.sinks import report, work_table
from hearth.sources.tables import Tables
from hearth.sources.warehouse import Warehouse, load_id

LOAD_DAY = "2025-07-05"


def open_warehouse(spark: SparkSession, base: str, root: str | None = None) -> Warehouse:
    """The warehouse at ``root``; without one, a new one on top of the stored
    tables of ``base``."""
    if root:
        return Warehouse(spark, root)
    return Warehouse(spark, work_dir(spark, "warehouse"), below=Tables(spark, base))


def load_listings_feed(spark: SparkSession, base: str, load_day: str = LOAD_DAY,
                       warehouse: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, base, warehouse)
    L.load_kind(wh, Tables(spark, base).feed_lines, "listings", load_day)
    return wh.read("listing_snaps")


def load_pendings_feed(spark: SparkSession, base: str, load_day: str = LOAD_DAY,
                       warehouse: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, base, warehouse)
    L.load_kind(wh, Tables(spark, base).feed_lines, "pendings", load_day)
    return wh.read("pending_snaps")


def load_solds_feed(spark: SparkSession, base: str, load_day: str = LOAD_DAY,
                    warehouse: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, base, warehouse)
    L.load_kind(wh, Tables(spark, base).feed_lines, "solds", load_day)
    return wh.read("sold_records")


def weekly_load(spark: SparkSession, base: str, load_day: str = LOAD_DAY,
                warehouse: str | None = None) -> DataFrame:
    """Load whichever kinds were delivered; one stats row per kind that ran."""
    return _load_all(open_warehouse(spark, base, warehouse), Tables(spark, base).feed_lines,
                     load_day)


def _load_all(wh: Warehouse, feed_lines: DataFrame, load_day: str) -> DataFrame:
    stats = [L.load_kind(wh, feed_lines, kind, load_day) for kind in FEED_KINDS]
    rows = [(s.table_name, s.files, s.refused_files, s.loaded_rows, s.rejected_rows)
            for s in stats if s is not None]
    return wh.spark.createDataFrame(rows, "table_name string, files bigint, refused_files bigint,"
                                          " loaded_rows bigint, rejected_rows bigint")


def load_files(spark: SparkSession, warehouse: str, paths: str | list[str],
               load_day: str | None = None) -> DataFrame:
    """Load delivered CSV files (any mix of listing, pending and sale files)
    into the warehouse at ``warehouse``; one stats row per kind loaded.
    ``load_day`` defaults to today."""
    feed_lines = read_feed_files(spark, paths).persist()
    stats = _load_all(Warehouse(spark, warehouse), feed_lines,
                      load_day or dt.date.today().isoformat())
    feed_lines.unpersist()
    return stats


def feed_rejects(spark: SparkSession, base: str, load_day: str = LOAD_DAY) -> DataFrame:
    """Every refused or rejected line, also kept as a table of its own."""
    return work_table(L.feed_rejects(Tables(spark, base).feed_lines, load_day), L.REJECTS_TABLE)


def reload_weeks(spark: SparkSession, base: str, load_day: str = LOAD_DAY,
                 warehouse: str | None = None) -> DataFrame:
    """Replace the delivered weeks whole, as when each is deleted and loaded again."""
    return L.reload_weeks(open_warehouse(spark, base, warehouse), Tables(spark, base).feed_lines,
                          load_day)


def repair_property_ids(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Fill in missing property ids of the stored tables; one row for each repaired
    or still unknown row."""
    return R.repair_tables(open_warehouse(spark, base, warehouse))


def feed_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the delivered files with its field values, also where a quoted
    field runs over several lines."""
    return read_records(Tables(spark, base).feed_lines).select(
        "feed_file", "record_no", "first_line", "last_line", record_fields(F.col("record")).alias("fields"))


def redelivery_impact(spark: SparkSession, base: str, load_day: str = LOAD_DAY) -> DataFrame:
    """What loading the delivered listing files would blank, fill or change."""
    t = Tables(spark, base)
    return L.redelivery_impact(t.listings, t.feed_lines, load_day)


def feed_file_audit(spark: SparkSession, base: str, load_day: str = LOAD_DAY) -> DataFrame:
    return L.feed_file_audit(Tables(spark, base).feed_lines, load_day)


def feed_listing_duplicates(spark: SparkSession, base: str,
                            output_dir: str | None = None) -> DataFrame:
    df = L.feed_listing_duplicates(Tables(spark, base).feed_lines)
    return report(spark, df, "listing_duplicates", output_dir)


def _valid_day(day: str) -> bool:
    try:
        return dt.date.fromisoformat(day).isoformat() == day
    except (TypeError, ValueError):
        return False


def delete_snapshot_week(spark: SparkSession, base: str, table: str = "listing_snaps",
                         day: str = "2025-05-23", warehouse: str | None = None) -> DataFrame:
    """Delete one date of a stored table; report the rows removed."""
    if table not in FACT_TABLES:
        raise ValueError(f"unknown table {table!r}; expected one of {', '.join(FACT_TABLES)}")
    if not isinstance(day, str) or len(day) != 10 or not _valid_day(day):
        raise ValueError(f"day must be a valid yyyy-mm-dd date, got {day!r}")
    wh = open_warehouse(spark, base, warehouse)
    wh.finish_open_swap(table)
    deleted = wh.read(table).where(F.col("date") == F.lit(day).cast("date")).count()
    if deleted:
        wh.drop_date(table, day)
    return spark.createDataFrame([(table, dt.date.fromisoformat(day), deleted)],
                                 "table_name string, day date, deleted_rows bigint")


def import_zip_metros(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored mapping with the delivered mapping file."""
    return _replace_mapping(open_warehouse(spark, base, warehouse), Tables(spark, base).feed_lines)


def _replace_mapping(wh: Warehouse, feed_lines: DataFrame) -> DataFrame:
    """The stored mapping, replaced if a mapping file was delivered."""
    wh.finish_open_swap("zip_metros")
    if not feed_lines.where(F.col("feed_file") == M.ZIP_FILE).isEmpty():
        wh.replace_whole("zip_metros", M.mapping_from_file(feed_lines),
                         load_id("zip_metros", M.ZIP_FILE))
    return wh.read("zip_metros")


def assign_display_names(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Set display names from the delivered pattern list and store the mapping."""
    return _name_metros(open_warehouse(spark, base, warehouse), Tables(spark, base).feed_lines)


def _name_metros(wh: Warehouse, feed_lines: DataFrame) -> DataFrame:
    wh.finish_open_swap("zip_metros")
    updated = M.assign_display_names(wh.read("zip_metros"), M.name_patterns(feed_lines))
    wh.replace_whole("zip_metros", updated, load_id("zip_metros", M.NAMES_FILE))
    return wh.read("zip_metros")


def import_mapping_file(spark: SparkSession, warehouse: str, path: str) -> DataFrame:
    """Replace the mapping of the warehouse at ``warehouse`` with a CSV file."""
    lines = read_feed_files(spark, path).withColumn("feed_file", F.lit(M.ZIP_FILE))
    return _replace_mapping(Warehouse(spark, warehouse), lines)


def assign_names_file(spark: SparkSession, warehouse: str, path: str) -> DataFrame:
    """Set the display names of the warehouse at ``warehouse`` from a CSV file."""
    lines = read_feed_files(spark, path).withColumn("feed_file", F.lit(M.NAMES_FILE))
    return _name_metros(Warehouse(spark, warehouse), lines)


def create_empty_tables(spark: SparkSession, warehouse: str) -> Warehouse:
    """A warehouse whose tables have their declared columns and types and no rows;
    a table that exists already is an error."""
    wh = Warehouse(spark, warehouse)
    for name, schema in SCHEMAS.items():
        wh.create(name, spark.createDataFrame([], schema))
    return wh


def initialize_store(spark: SparkSession, base: str, load_day: str = LOAD_DAY,
                     warehouse: str | None = None) -> DataFrame:
    """First start without old data: create the tables empty, load every delivered
    file into them, and report what each table holds."""
    wh = create_empty_tables(spark, warehouse or work_dir(spark, "warehouse"))
    feed_lines = Tables(spark, base).feed_lines
    _load_all(wh, feed_lines, load_day)
    _replace_mapping(wh, feed_lines)
    _name_metros(wh, feed_lines)
    return Q.table_contents({name: wh.read(name) for name in SCHEMAS})


def delivery_to_market_report(spark: SparkSession, base: str, load_day: str = LOAD_DAY,
                              week: str | None = None, warehouse: str | None = None,
                              output_dir: str | None = None) -> DataFrame:
    """Load everything delivered, then report one week per market from the tables so
    loaded; ``week`` defaults to the latest listing date."""
    wh = open_warehouse(spark, base, warehouse)
    feed_lines = Tables(spark, base).feed_lines
    _load_all(wh, feed_lines, load_day)
    _replace_mapping(wh, feed_lines)
    _name_metros(wh, feed_lines)
    found = week_by_market(wh.read("listing_snaps"), wh.read("pending_snaps"),
                           wh.read("sold_records"), wh.read("zip_metros"), week)
    return report(spark, found, "market_report", output_dir)


def display_name_match_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.display_name_match_counts(t.zip_metros, M.name_patterns(t.feed_lines))
