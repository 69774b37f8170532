"""Weekly loads of delivered feed files into the warehouse tables.

For each table kind the delivered files are parsed and validated together:

* a file whose header names a column the table lacks is refused whole, and
  nothing of it is written;
* every other line either loads or is set aside with one reason;
* listings and pendings keep, per snapshot key, the accepted line last in
  ``(feed_file, line_no)`` order, and replace the stored row of that key
  whole, rewriting only the dates the delivery touches;
* sales append, one ``load_batch`` partition per delivered file.

Rejected lines are kept in a side table ``feed_rejects`` next to the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.sources import feed
from hearth.sources.sinks import work_table
from hearth.sources.warehouse import BATCH, Warehouse, load_id
from hearth.schemas import FEED_KINDS, KEYS, columns

REJECTS_TABLE = "feed_rejects"


@dataclass
class LoadStats:
    table_name: str
    files: int
    refused_files: int
    loaded_rows: int
    rejected_rows: int


def last_per_key(rows: DataFrame, table: str) -> DataFrame:
    """The row last in ``(feed_file, line_no)`` order for each snapshot key
    (an aggregation, so repeated keys combine before the shuffle)."""
    cols = columns(table)
    latest = F.max_by(F.struct(*cols), F.struct("feed_file", "line_no"))
    return rows.groupBy(*KEYS[table]).agg(latest.alias("_row")).select("_row.*")


def upsert_snapshots(wh: Warehouse, table: str, rows: DataFrame, load: str,
                     dates: list | None = None) -> None:
    """Replace stored rows of the same key with ``rows`` (one per key); stored
    rows of other keys stay.  Only the dates present in ``rows`` (``dates``,
    when the caller already knows them) are rewritten."""
    keys = list(KEYS[table])
    wh.finish_open_swap(table)
    if dates is None:
        dates = [r[0] for r in rows.select("date").distinct().collect()]
    if not dates:
        return
    stored = wh.read(table).where(F.col("date").isin(dates)) if wh.exists(table) else None
    content = rows.select(*columns(table))
    if stored is not None:
        kept = stored.join(rows.select(*keys), keys, "left_anti")
        content = kept.unionByName(content)
    wh.replace_dates(table, content, load)


def write_rejects(wh: Warehouse, rejects: DataFrame, files: DataFrame) -> None:
    """Keep rejected lines per delivered file; reloading a file replaces its own.

    Every loaded file has a line without a number or reason, so that a corrected
    file without rejects replaces its old ones too."""
    loaded = files.select("feed_file", F.lit(None).cast("long").alias("line_no"),
                          F.lit(None).cast("string").alias("reason"))
    (rejects.select("feed_file", "line_no", "reason").unionByName(loaded).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("feed_file")
     .parquet(f"{wh.root}/{REJECTS_TABLE}"))


def read_rejects(wh: Warehouse) -> DataFrame:
    """The rejected lines of the last load of each file."""
    stored = wh.spark.read.parquet(f"{wh.root}/{REJECTS_TABLE}")
    return stored.select("feed_file", "line_no", "reason").where(F.col("reason").isNotNull())


def load_kind(wh: Warehouse, feed_lines: DataFrame, kind: str, load_day: str) -> LoadStats | None:
    """Load every delivered file of one kind; ``None`` when none was delivered."""
    table = FEED_KINDS[kind]
    heads = feed.headers(feed.files_of_kind(feed_lines, kind), kind).select(
        "feed_file", "unknown").collect()
    if not heads:
        return None
    refused = sorted(r["feed_file"] for r in heads if r["unknown"])
    accepted_files = sorted(r["feed_file"] for r in heads if not r["unknown"])
    parsed = feed.parse(feed_lines, kind, load_day, len(heads)).persist(
        StorageLevel.MEMORY_AND_DISK)
    # One pass for the counts, the (calendar-bounded) list of loaded dates and
    # an order-independent checksum of the accepted lines, which names the
    # load's staging: a redelivery under the same file names stages anew.
    ok = F.col("reason").isNull()
    fingerprint = F.xxhash64("feed_file", "line_no", *columns(table))
    counts = (parsed.where(~F.col("feed_file").isin(refused) if refused else F.lit(True))
              .agg(F.count_if(ok).alias("ok"),
                   F.count_if(~ok).alias("bad"),
                   F.collect_set(F.when(ok, F.col("date"))).alias("dates"),
                   F.bit_xor(F.when(ok, fingerprint)).alias("checksum"))
              .first())
    write_rejects(wh, parsed.where(F.col("reason").isNotNull()), wh.spark.createDataFrame(
        [(r["feed_file"],) for r in heads], "feed_file string"))
    good = parsed.where(F.col("reason").isNull())
    load = load_id(table, load_day, counts["checksum"], *accepted_files)
    if accepted_files:
        if KEYS[table]:
            upsert_snapshots(wh, table, last_per_key(good, table), load, sorted(counts["dates"]))
        else:
            wh.append_batch(table, good.withColumn(BATCH, F.col("feed_file")), accepted_files)
    parsed.unpersist()
    return LoadStats(table, len(heads), len(refused), int(counts["ok"]), int(counts["bad"]))


def reload_weeks(wh: Warehouse, feed_lines: DataFrame, load_day: str) -> DataFrame:
    """Replace every date that the delivered files hold with just their accepted lines.

    One row per table and date: ``deleted_rows``, ``loaded_rows`` and ``lost_keys``, the
    keys that only the deleted rows had (NULL for sales).  Loading the same files again
    leaves the same tables."""
    reports = []
    for kind, table in FEED_KINDS.items():
        wh.finish_open_swap(table)
        parsed = feed.parse(feed_lines, kind, load_day)
        write_rejects(wh, parsed.where(F.col("reason").isNotNull()),
                      feed.files_of_kind(feed_lines, kind).select("feed_file").distinct())
        good = parsed.where(F.col("reason").isNull())
        key = KEYS[table][1] if KEYS[table] else None
        new = work_table(last_per_key(good, table) if key else
                         good.withColumn(BATCH, F.col("feed_file")), f"reloaded-{table}")
        loaded = new.groupBy("date").agg(F.count("*").alias("loaded_rows"))
        dates = [r[0] for r in loaded.select("date").collect()]
        if not dates:
            continue
        old = wh.read(table).where(F.col("date").isin(dates))
        deleted = old.groupBy("date").agg(F.count("*").alias("deleted_rows"))
        if key:
            lost = old.join(new, ["date", key], "left_anti").groupBy("date").agg(
                F.count_distinct(key).alias("lost_keys"))
            deleted = deleted.join(lost, "date", "left")
        zero = F.lit(0).cast("long")
        reports.append(work_table(loaded.join(deleted, "date", "left").select(
            F.lit(table).alias("table_name"), "date",
            F.coalesce("deleted_rows", zero).alias("deleted_rows"), "loaded_rows",
            (F.coalesce("lost_keys", zero) if key else F.lit(None).cast("long")).alias("lost_keys")),
            f"reload-report-{table}"))
        wh.replace_dates(table, new, load_id(table, load_day, "reload", *dates))
    if not reports:
        return wh.spark.createDataFrame([], "table_name string, date date, deleted_rows long, "
                                            "loaded_rows long, lost_keys long")
    return reduce(DataFrame.union, reports)


def feed_rejects(feed_lines: DataFrame, load_day: str) -> DataFrame:
    """Every data line the loads refuse or reject, with its first reason."""
    parts = [feed.parse(feed_lines, kind, load_day).where(F.col("reason").isNotNull())
             .select("feed_file", "line_no", "reason") for kind in FEED_KINDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def redelivery_impact(listings: DataFrame, feed_lines: DataFrame, load_day: str) -> DataFrame:
    """Per date and column, how many of the stored listings that the delivered files
    replace would lose a value (``blanked``), gain one (``filled``) or get another one
    (``changed``).  A trial of the load: the new rows are compared with the stored
    ones in one pass, and no table changes."""
    keys = KEYS["listing_snaps"]
    compared = [c for c in columns("listing_snaps") if c not in (*keys, "load_date")]
    good = feed.parse(feed_lines, "listings", load_day).where(F.col("reason").isNull())
    new = last_per_key(good, "listing_snaps").select(*keys, F.struct(*compared).alias("new"))
    old = listings.select(*keys, F.struct(*compared).alias("old"))
    counts = []
    for c in compared:
        before, after = F.col(f"old.{c}"), F.col(f"new.{c}")
        counts.append(F.struct(F.lit(c).alias("column_name"), F.count("*").alias("replaced_rows"),
                               F.count_if(before.isNotNull() & after.isNull()).alias("blanked"),
                               F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
                               F.count_if(before != after).alias("changed")))
    found = old.join(new, list(keys)).groupBy("date").agg(F.array(*counts).alias("_columns"))
    return found.select("date", F.inline("_columns"))


def feed_file_audit(feed_lines: DataFrame, load_day: str) -> DataFrame:
    """One row per delivered weekly file: kind, date, header, line counts by
    outcome and distinct accepted keys (NULL for sale files)."""
    out = None
    for kind, table in FEED_KINDS.items():
        lines = feed.files_of_kind(feed_lines, kind)
        head = feed.headers(lines, kind).select("feed_file", "raw_header", "unknown")
        parsed = feed.parse(feed_lines, kind, load_day)
        ok = F.col("reason").isNull()
        keys = KEYS[table]
        distinct = (F.count_distinct(F.when(ok, F.struct(*keys))) if keys
                    else F.lit(None).cast("bigint"))
        per_file = parsed.groupBy("feed_file").agg(
            F.count("*").alias("data_rows"), F.count_if(ok).alias("accepted_rows"),
            F.count_if(~ok & (F.col("reason") != "unknown_column")).alias("rejected_rows"),
            distinct.alias("distinct_keys"))
        zero = F.lit(0).cast("bigint")
        rows = head.join(per_file, "feed_file", "left").select(
            "feed_file", F.lit(kind).alias("kind"),
            F.try_to_date(F.regexp_extract("feed_file", r"^[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                          "yyyy-MM-dd").alias("file_date"),
            F.col("raw_header").alias("header"),
            F.coalesce("data_rows", zero).alias("data_rows"),
            F.col("unknown").alias("refused"),
            F.coalesce("accepted_rows", zero).alias("accepted_rows"),
            F.coalesce("rejected_rows", zero).alias("rejected_rows"),
            (F.coalesce("distinct_keys", zero) if keys else F.col("distinct_keys"))
            .alias("distinct_keys"))
        out = rows if out is None else out.unionByName(rows)
    return out


DUPLICATE_CHUNK_LINES = 100_000


def feed_listing_duplicates(feed_lines: DataFrame) -> DataFrame:
    """Delivered listing lines whose trimmed (date, property_id, listing_id)
    text repeats on another line, numbered in (feed_file, line_no) order.

    A key group can be huge (every line without ids shares one key), so the
    numbering is built in three levels: line counts per (key, file, chunk of
    line numbers), running offsets of those chunks per key, then a row number
    inside each chunk.  No window ever holds more than one chunk of lines.
    """
    from pyspark.sql import Window

    rows = feed.bound_text(feed_lines, "listings", ["date", "property_id", "listing_id", "price"])

    def trimmed(c: str) -> F.Column:
        return F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"(?U)^\s+|\s+$", "")

    key = ["date", "property_id", "listing_id"]
    rows = rows.select("feed_file", "line_no", *[trimmed(c).alias(c) for c in key], "price",
                       F.floor(F.col("line_no") / DUPLICATE_CHUNK_LINES).alias("_chunk"))
    chunks = rows.groupBy(*key, "feed_file", "_chunk").agg(F.count("*").alias("_lines"))
    group = Window.partitionBy(*key)
    running = group.orderBy("feed_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (chunks.withColumn("_total", F.sum("_lines").over(group))
               .where(F.col("_total") > 1)
               .withColumn("_offset", F.coalesce(F.sum("_lines").over(running), F.lit(0)))
               .drop("_lines", "_total"))
    within = Window.partitionBy(*key, "feed_file", "_chunk").orderBy("line_no")
    numbered = rows.join(offsets, [*key, "feed_file", "_chunk"])
    return numbered.select("feed_file", "line_no", *key, "price",
                           (F.col("_offset") + F.row_number().over(within)).cast("int")
                           .alias("dupe"))
