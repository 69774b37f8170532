"""Gives stored rows without a property id the id of their property.

The other rows of the same listing or contract decide if they agree on an id.  Otherwise
the address does, also if it is misspelt: two edits leave at least one third of a known
address untouched, so a row looks up the pieces that such a third can be, and only
addresses that share one with it are compared letter by letter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.codes import normalize_code
from hearth.operators.identity import clean_address
from hearth.schemas import FACT_TABLES, KEYS, columns
from hearth.sources.sinks import work_table
from hearth.sources.warehouse import Warehouse, load_id

MAX_EDITS = 2
PIECES = MAX_EDITS + 1


def _piece(text: Column, length: Column, number: Column, shift: Column) -> Column:
    """The ``number``th piece of an address of ``length`` letters, taken from ``text``
    ``shift`` letters further on, with what names it; NULL if it would not fit."""
    start = F.floor(number * length / PIECES)
    size = F.floor((number + 1) * length / PIECES) - start
    start = (start + shift).cast("int")
    fits = (start >= 0) & (start + size <= F.length(text))
    return F.when(fits, F.struct(length.cast("int").alias("length"), number.cast("int").alias("number"),
                                 F.substring(text, start + 1, size.cast("int")).alias("letters")))


def known_pieces(street: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)),
                       lambda n: _piece(street, F.length(street), n, F.lit(0)))


def sought_pieces(street: Column) -> Column:
    """Every piece that an address within the allowed edits of ``street`` shares with it."""
    edits = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    found = F.transform(edits, lambda more: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda n: F.transform(
            edits, lambda shift: _piece(street, F.length(street) + more, n, shift)))))
    return F.array_distinct(F.array_compact(F.flatten(found)))


def addresses(rows: DataFrame) -> DataFrame:
    """``rows`` with their address in comparable form, NULL without a ZIP or street."""
    street = F.nullif(clean_address(F.col("street_address")), F.lit(""))
    place = F.struct(normalize_code(F.col("zip")).alias("zip"), street.alias("street"))
    return rows.withColumn("place", F.when(
        place["zip"].isNotNull() & place["street"].isNotNull(), place))


def nearest_ids(missing: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``place`` of ``missing`` the property id of the address in ``known`` that
    takes the fewest ``edits``, if these name only one."""
    def digits(c: str) -> Column:
        return F.regexp_replace(f"{c}.street", "[^0-9]", "")

    ids = known.groupBy("place").agg(F.min("property_id").alias("low"), F.max("property_id").alias("high"))
    index = ids.select("low", "high", F.col("place").alias("other"), F.col("place.zip"),
                       digits("place").alias("digits"),
                       F.explode(F.array_distinct(known_pieces(F.col("place.street")))).alias("piece"))
    sought = missing.select("place").distinct().select(
        "place", "place.zip", digits("place").alias("digits"),
        F.explode(sought_pieces(F.col("place.street"))).alias("piece"))
    edits = F.levenshtein(F.col("place.street"), F.col("other.street"), MAX_EDITS)
    near = sought.join(index, ["zip", "digits", "piece"]).withColumn("edits", edits).where("edits >= 0")
    best = near.groupBy("place").agg(F.min(F.struct("edits", "low")).alias("low"),
                                     F.max(F.struct(-F.col("edits"), "high")).alias("high"))
    return best.where(F.col("low.low") == F.col("high.high")).select("place", "low.edits", F.col(
        "low.low").alias("found_id"))


def find_property_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each row without a property id, with a ``row`` struct of all its
    columns as text, the id found, what it was ``found_by`` and the ``edits``."""
    known, missing = [], []
    for name, rows in tables.items():
        rows = addresses(rows)
        known.append(rows.where("property_id is not null and place is not null").select("place", "property_id"))
        record = KEYS[name][1] if KEYS[name] else None
        lost = rows.where("property_id is null").select(
            F.lit(name).alias("table_name"), "date",
            (F.col(record) if record else F.lit(None).cast("long")).alias("record_id"), "place")
        if record:
            own = rows.where("property_id is not null").groupBy(F.col(record).alias("record_id")).agg(
                F.min("property_id").alias("low"), F.max("property_id").alias("high")).where("low = high")
            lost = lost.join(own.select("record_id", F.col("low").alias("own_id")), "record_id", "left")
        else:
            lost = lost.withColumn("own_id", F.lit(None).cast("long"))
        missing.append(lost)
    lost = work_table(reduce(DataFrame.unionByName, missing), "rows-without-property")
    unknown = lost.where("own_id is null and place is not null")
    near = nearest_ids(unknown, reduce(DataFrame.union, known))
    by_record = F.col("own_id").isNotNull()
    return lost.join(near, "place", "left").select(
        "table_name", "date", "record_id", "place", F.coalesce("own_id", "found_id").alias("property_id"),
        F.when(by_record, "record").when(F.col("found_id").isNotNull(), "address").alias("found_by"),
        F.when(~by_record, F.col("edits")).alias("edits"))


def repair_tables(wh: Warehouse) -> DataFrame:
    """Write the found ids into the stored tables, and report each row that lacked one:
    ``table_name``, ``date``, ``record_id``, ``property_id``, ``found_by``, ``edits``.

    Only dates with a repaired row are written, and no other value changes.  Rows of one
    table, date, record and address get the same id, so no row needs a key."""
    for name in FACT_TABLES:
        wh.finish_open_swap(name)
    found = work_table(find_property_ids({name: wh.read(name) for name in FACT_TABLES}), "found-property-ids")
    for name in FACT_TABLES:
        key = KEYS[name][1] if KEYS[name] else None
        ids = found.where((F.col("table_name") == name) & F.col("property_id").isNotNull())
        dates = [r[0] for r in ids.select("date").distinct().collect()]
        if not dates:
            continue
        ids = ids.select(F.col("date").alias("_date"), F.col("record_id").alias("_record"),
                         F.col("place").alias("_place"), F.col("property_id").alias("_id")).distinct()
        rows = addresses(wh.read_batches(name).where(F.col("date").isin(dates)))
        record = F.col(key) if key else F.lit(None).cast("long")
        same = ((F.col("date") == F.col("_date")) & record.eqNullSafe(F.col("_record"))
                & F.col("place").eqNullSafe(F.col("_place")) & F.col("property_id").isNull())
        repaired = rows.join(ids, same, "left").withColumn(
            "property_id", F.coalesce("property_id", "_id")).drop("place", "_date", "_record", "_place", "_id")
        wh.replace_dates(name, repaired, load_id(name, "repair", *dates))
    return found.drop("place")
