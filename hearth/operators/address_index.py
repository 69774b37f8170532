"""A stored index for searches within street addresses.

Every address is listed under each run of three letters in it.  A search looks up the runs
of its own text, which leaves few addresses to compare, and then reads only those parts
of the stored rows that hold these addresses.  Repeated searches share one index.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.text import ascii_lower, contains_like, fold_ascii
from hearth.operators.metro import bounded_broadcast
from hearth.sources.sinks import work_table

LETTERS = 3
# Parts that the rows, and the runs of letters, are stored in.
PARTS = 64


def _part(c: Column) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(PARTS)).cast("int")


def build_address_index(tables: dict[str, DataFrame], folder: str) -> None:
    """Store the rows of ``tables`` (by source name) and their index under ``folder``,
    which must not exist."""
    addresses = None
    for source, rows in tables.items():
        rows = rows.where(F.col("street_address").isNotNull())
        (rows.withColumn("part", _part(F.col("street_address"))).repartition("part")
         .sortWithinPartitions("part", "street_address")
         .write.partitionBy("part").parquet(f"{folder}/rows/{source}"))
        own = rows.select("street_address")
        addresses = own if addresses is None else addresses.union(own)
    text = ascii_lower(F.col("street_address"))
    runs = F.transform(F.sequence(F.lit(1), F.length("street_address") - LETTERS + 1),
                       lambda at: F.substring(text, at, F.lit(LETTERS)))
    listed = addresses.distinct().where(F.length("street_address") >= LETTERS).select(
        F.explode(F.array_distinct(runs)).alias("letters"), "street_address")
    (listed.withColumn("part", _part(F.col("letters"))).repartition("part")
     .sortWithinPartitions("part", "letters")
     .write.partitionBy("part").parquet(f"{folder}/letters"))


def letter_runs(text: str) -> list[str]:
    """The runs of letters that every address matching ``text`` holds; wildcards part them."""
    pieces = re.split("[%_]", fold_ascii(text))
    return sorted({p[i:i + LETTERS] for p in pieces for i in range(len(p) - LETTERS + 1)})


def candidate_addresses(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """The distinct addresses that match ``text``, found through its runs of letters."""
    runs = letter_runs(text)
    wanted = spark.createDataFrame([(r,) for r in runs], "letters string")
    parts = [r[0] for r in wanted.select(_part(F.col("letters"))).distinct().collect()]
    found = spark.read.parquet(f"{folder}/letters").where(
        F.col("part").isin(parts) & F.col("letters").isin(runs))
    return (found.groupBy("street_address").count().where(F.col("count") == len(runs))
            .where(contains_like(F.col("street_address"), text)).select("street_address"))


def search_address_index(spark: SparkSession, folder: str, sources: list[str], text: str) -> DataFrame:
    """Rows whose street address contains ``text``, as :func:`find_address` returns them.
    A text without three letters in a row matches so much that all rows are read."""
    found, matches = None, None
    if letter_runs(text):
        matches = work_table(candidate_addresses(spark, folder, text), "matching-addresses")
        parts = [r[0] for r in matches.select(_part(F.col("street_address"))).distinct().collect()]
    for source in sources:
        rows = spark.read.parquet(f"{folder}/rows/{source}")
        names = [c for c in rows.columns if c != "part"]
        if matches is None:
            rows = rows.where(contains_like(F.col("street_address"), text))
        else:
            rows = rows.where(F.col("part").isin(parts)).join(
                bounded_broadcast(matches), "street_address", "left_semi")
        own = rows.select(F.lit(source).alias("source"), *names)
        found = own if found is None else found.unionByName(own, allowMissingColumns=True)
    return found
