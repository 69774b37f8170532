"""Replacing the ZIP-to-metro mapping and naming its top markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.text import contains_like_column
from hearth.operators.metro import bounded_broadcast
from hearth.sources.feed import split_fields

ZIP_FILE = "zip_market_areas.csv"
NAMES_FILE = "metros_msa.csv"

# Each delivered list names a few hundred metro patterns at most.
PATTERN_BROADCAST_ROWS = 100_000


def _strip(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def file_fields(feed_lines: DataFrame, file_name: str, names: list[list[str]]) -> DataFrame:
    """Data lines of one delivered file with fields bound by header name;
    each entry of ``names`` lists accepted header names for one output column
    (the first is the output name)."""
    lines = feed_lines.where(F.col("feed_file") == file_name)
    head = lines.where(F.col("line_no") == 1).select(
        "feed_file", split_fields(F.col("line")).alias("header"))
    # One header row: the file is named, so the table holds a single line.
    data = lines.where(F.col("line_no") > 1).join(F.broadcast(head), "feed_file")
    cols = []
    for options in names:
        found = [F.array_position("header", n) for n in options]
        pos = (found[0] if len(found) == 1 else F.greatest(*found)).cast("int")
        cols.append(F.when(pos > 0, F.try_element_at(split_fields(F.col("line")), pos))
                    .alias(options[0]))
    return data.select("line_no", *cols)


def mapping_from_file(feed_lines: DataFrame) -> DataFrame:
    """The delivered ZIP mapping as stored rows: ``market_area`` becomes
    ``metro``, both values stripped, short all-digit ZIPs zero-padded, repeats
    kept, ``display_name`` present and NULL."""
    rows = file_fields(feed_lines, ZIP_FILE, [["metro", "market_area"], ["zipcode"]])
    zipcode = _strip(F.col("zipcode"))
    zipcode = F.when(zipcode.rlike(r"^[0-9]{1,4}\z"), F.lpad(zipcode, 5, "0")).otherwise(zipcode)
    return rows.select(_strip(F.col("metro")).alias("metro"), zipcode.alias("zipcode"),
                       F.lit(None).cast("string").alias("display_name"))


def name_patterns(feed_lines: DataFrame) -> DataFrame:
    """The ordered list of metro name patterns and display names."""
    return file_fields(feed_lines, NAMES_FILE, [["msa_name", "MSA name"],
                                                ["display_name", "display name"]])


def _matches(metros: DataFrame, patterns: DataFrame) -> DataFrame:
    # A theta join: every metro against a bounded list of patterns, with the
    # list broadcast (it holds a few hundred entries at most).
    side = bounded_broadcast(patterns, PATTERN_BROADCAST_ROWS)
    return metros.join(side, contains_like_column(F.col("metro"), F.col("msa_name")), "inner")


def assign_display_names(zip_metros: DataFrame, patterns: DataFrame) -> DataFrame:
    """Each mapping row gets the display name of the last pattern (in list
    order) its metro matches; unmatched rows keep their stored name."""
    metros = zip_metros.select("metro").distinct()
    best = (_matches(metros, patterns).groupBy("metro")
            .agg(F.max_by(F.struct("display_name"), F.col("line_no")).alias("_best")))
    out = zip_metros.join(best, "metro", "left")
    name = F.when(F.col("_best").isNotNull(), F.col("_best.display_name")).otherwise(
        F.col("display_name"))
    return out.select("metro", "zipcode", name.alias("display_name"))


def display_name_match_counts(zip_metros: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per pattern line: mapping rows its pattern matches (repeats count)."""
    per_metro = zip_metros.groupBy("metro").agg(F.count("*").alias("_rows"))
    hits = _matches(per_metro, patterns).groupBy("line_no").agg(
        F.sum("_rows").alias("matched_rows"))
    return patterns.join(hits, "line_no", "left").select(
        "line_no", "msa_name", "display_name",
        F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"))
