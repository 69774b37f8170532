"""Delivered weekly CSV files, held as text lines, parsed into typed rows.

Each delivered file is a set of ``(feed_file, line_no, line)`` rows; line 1
is the header.  Parsing happens in the executors with built-in expressions:
a line is split on commas outside double quotes, fields are unquoted
(``""`` stands for ``"``) and an empty field is NULL.  Columns bind by header
name, so files may carry any subset of a table's columns in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType
from pyspark.sql.window import Window

from hearth.functions.codes import load_code
from hearth.operators.metro import bounded_broadcast
from hearth.schemas import FEED_KINDS, KEYS, SCHEMAS, SOLD_FEED_ALIASES, columns

# With a comma put in front of the line, every field is a comma followed by
# either a quoted run (with "" for a quote) or text without commas; one
# left-to-right scan finds them all.  A quoted run ends at a comma or the line's
# end, and its possessive groups never backtrack, so long fields cost no stack.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
# In a record a comma separates fields unless a quote is open before it; a quote
# that is never closed runs to the record's end.
_RECORD_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_PLAIN_INT = r"^-?[0-9]+\z"
_INT_WITH_POINT_ZERO = r"^-?[0-9]+(\.0)?\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Reasons a data line is set aside, in the order they are checked.
REASONS = ("unknown_column", "bad_shape", "bad_date", "bad_key", "bad_property_id")

# A mapping of every file ever delivered stays far below this many headers.
HEADER_BROADCAST_ROWS = 1_000_000

# Lines of a file that are counted together.
CHUNK_LINES = 100_000


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """CSV fields of one line: unquoted, with empty fields as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.nullif(unquote(f), F.lit("")))


def record_fields(record: Column) -> Column:
    """Fields of one record, which can hold line breaks: unquoted, empty ones as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_RECORD_FIELD), 1)
    return F.transform(raw, lambda f: F.nullif(unquote(f), F.lit("")))


def _running(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``, the total of ``value`` over the lines of the file up to
    and including this one.  Files are cut into chunks of lines: one small row per
    chunk carries the total of the earlier ones, so no task holds a whole file."""
    chunk = ["feed_file", "_chunk"]
    earlier = Window.partitionBy("feed_file").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (rows.groupBy(*chunk).agg(F.sum(value).alias("_sum"))
              .select(*chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*chunk).orderBy("line_no")
    return rows.join(bounded_broadcast(before), chunk).withColumn(
        name, F.col("_before") + F.sum(value).over(within)).drop("_before")


def read_records(feed_lines: DataFrame) -> DataFrame:
    """The records of delivered files: ``feed_file``, ``record_no`` (from 1),
    ``first_line``, ``last_line`` and ``record``, its lines joined by line feeds.

    A record goes on to the next line as long as a quote is open, wherever a file is
    split for reading.  A carriage return at its end is dropped, and an empty line
    between records is no record.
    """
    rows = feed_lines.select("feed_file", "line_no", "line",
                             F.floor(F.col("line_no") / CHUNK_LINES).alias("_chunk"),
                             (F.length("line") - F.length(F.replace("line", F.lit('"')))).alias("_own"))
    rows = _running(rows, F.col("_own"), "_quotes")
    begins = (F.col("_quotes") - F.col("_own")) % 2 == 0
    starts = begins & ~F.col("line").isin("", "\r")
    rows = _running(rows, starts.cast("long"), "record_no").where(starts | ~begins)
    whole = begins & (F.col("_own") % 2 == 0)
    record = ["feed_file", "record_no"]
    line = F.col("line_no")
    parts = rows.where(~whole).groupBy(*record).agg(
        F.min(line).alias("first_line"), F.max(line).alias("last_line"),
        F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"].alias("lines"))
    joined = parts.select(*record, "first_line", "last_line", F.array_join("lines", "\n").alias("record"))
    return rows.where(whole).select(*record, line.alias("first_line"), line.alias("last_line"),
                                    F.col("line").alias("record")).unionByName(joined).withColumn(
        "record", F.regexp_replace("record", r"\r\z", ""))


def files_of_kind(feed_lines: DataFrame, kind: str) -> DataFrame:
    """Lines of the files named ``<kind>_*.csv``."""
    name = F.col("feed_file")
    return feed_lines.where(name.startswith(f"{kind}_") & name.endswith(".csv"))


def table_header(names: Column, kind: str) -> Column:
    """Header names as table columns (sale files rename two list prices)."""
    if kind != "solds":
        return names

    def rename(h: Column) -> Column:
        out = h
        for old, new in SOLD_FEED_ALIASES.items():
            out = F.when(h == old, F.lit(new)).otherwise(out)
        return out

    return F.transform(names, rename)


def headers(lines: DataFrame, kind: str) -> DataFrame:
    """One row per file: ``feed_file``, ``raw_header``, ``header`` (table
    names), ``unknown`` (a name the table lacks) and each column's position."""
    table = FEED_KINDS[kind]
    allowed = F.array(*[F.lit(c) for c in columns(table)])
    head = lines.where(F.col("line_no") == 1).select(
        "feed_file", split_fields(F.col("line")).alias("raw_header"))
    head = head.withColumn("header", table_header(F.col("raw_header"), kind))
    head = head.withColumn(
        "unknown", F.exists("header", lambda h: h.isNull() | ~F.array_contains(allowed, h)))
    return head.select("feed_file", "raw_header", "header", "unknown",
                       *[F.array_position("header", c).cast("int").alias(f"_pos_{c}")
                         for c in columns(table)])


def _field(c: str) -> Column:
    pos = F.col(f"_pos_{c}")
    return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))


def _int_or_null(raw: Column) -> Column:
    return F.when(raw.rlike(_INT_WITH_POINT_ZERO),
                  F.regexp_replace(raw, r"\.0\z", "").try_cast("bigint"))


def _plain_int(raw: Column) -> Column:
    return F.when(raw.rlike(_PLAIN_INT), raw.try_cast("bigint"))


def _day(raw: Column) -> Column:
    return F.when(raw.rlike(_ISO_DAY), F.try_to_date(raw, "yyyy-MM-dd"))


def parse(feed_lines: DataFrame, kind: str, load_day: str,
          file_count: int | None = None) -> DataFrame:
    """Every data line of ``kind`` files with its typed table columns,
    ``feed_file``, ``line_no`` and ``reason`` (NULL when the line loads).

    ``file_count``, when the caller already counted the files, spares the
    size check before the (one row per file) header table is broadcast.
    """
    table = FEED_KINDS[kind]
    schema = SCHEMAS[table]
    lines = files_of_kind(feed_lines, kind)
    head = headers(lines, kind)
    if file_count is not None and file_count <= HEADER_BROADCAST_ROWS:
        head = F.broadcast(head)
    else:
        head = bounded_broadcast(head, HEADER_BROADCAST_ROWS)
    data = (lines.where(F.col("line_no") > 1)
            .join(head, "feed_file")
            .withColumn("_fields", split_fields(F.col("line"))))
    key = KEYS[table][1] if KEYS[table] else None
    typed = []
    for field in schema.fields:
        c = field.name
        raw = _field(c)
        if c == "load_date":
            value = F.to_date(F.lit(load_day))
        elif c == "date":
            value = _day(raw)
        elif c in ("property_id", key):
            value = _plain_int(raw)
        elif c in ("zip", "county_fips_code"):
            value = load_code(raw)
        elif isinstance(field.dataType, LongType):
            value = _int_or_null(raw)
        elif isinstance(field.dataType, DoubleType):
            value = raw.try_cast("double")
        else:
            value = raw
        typed.append(value.cast(field.dataType).alias(c))
    reason = (F.when(F.col("unknown"), "unknown_column")
              .when(F.size("_fields") != F.size("header"), "bad_shape")
              .when(F.col("date").isNull(), "bad_date"))
    if key:
        reason = reason.when(F.col(key).isNull(), "bad_key")
    reason = reason.when(_field("property_id").isNotNull() & F.col("property_id").isNull(),
                         "bad_property_id")
    out = data.select("feed_file", "line_no", "_fields", "header", "unknown",
                      *[F.col(f"_pos_{c}") for c in columns(table)], *typed)
    return out.withColumn("reason", reason).select(
        "feed_file", "line_no", *columns(table), "reason")


def bound_text(feed_lines: DataFrame, kind: str, names: list[str]) -> DataFrame:
    """Data lines of ``kind`` files with the named fields as text (bound by
    header name, not validated)."""
    lines = files_of_kind(feed_lines, kind)
    head = lines.where(F.col("line_no") == 1).select(
        "feed_file", table_header(split_fields(F.col("line")), kind).alias("header"))
    data = (lines.where(F.col("line_no") > 1)
            .join(bounded_broadcast(head, HEADER_BROADCAST_ROWS), "feed_file")
            .withColumn("_fields", split_fields(F.col("line"))))
    cols = []
    for c in names:
        pos = F.array_position("header", c).cast("int")
        cols.append(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)).alias(c))
    return data.select("feed_file", "line_no", *cols)


def line_columns() -> list[Column]:
    """File name, split start and text of each line of a text source."""
    return [F.col("_metadata.file_name").alias("feed_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line")]


def text_lines(spark, paths: str | list[str]) -> DataFrame:
    """Raw lines of text files with what :func:`number_lines` needs."""
    return spark.read.text(paths).select(*line_columns())


def number_lines(raw: DataFrame) -> DataFrame:
    """Feed lines (``feed_file``, 1-based ``line_no``, ``line``) from raw
    text lines of a file scan carrying ``feed_file`` and ``_block`` (split
    start), in read order.

    Within a split, lines keep their order and get consecutive ids; each
    split's first line number is the running total of the lines of the
    earlier splits of the same file (one small row per split), so numbering
    never needs a whole file in one task.
    """
    # Ids increase in read order within a split; taken right on the scan.
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    blocks = raw.groupBy("feed_file", "_block").agg(F.count("*").alias("_lines"),
                                                    F.min("_id").alias("_first_id"))
    earlier = Window.partitionBy("feed_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = raw.join(blocks.select("feed_file", "_block", "_first_id", "_offset"),
                        ["feed_file", "_block"])
    return numbered.select("feed_file",
                           (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1)
                           .cast("bigint").alias("line_no"),
                           "line")


def join_records(lines: DataFrame) -> DataFrame:
    """Feed lines with each record on one line."""
    return read_records(lines).select("feed_file", F.col("first_line").alias("line_no"),
                                      F.col("record").alias("line"))


def read_feed_files(spark, paths: str | list[str]) -> DataFrame:
    """Delivered CSV files as feed lines: ``feed_file`` (the file name),
    ``line_no`` (1-based) and ``line``; large files are read in parallel
    splits (see :func:`number_lines`).  A record with line breaks inside quotes is
    one line, numbered as its first."""
    return join_records(number_lines(text_lines(spark, paths)))
