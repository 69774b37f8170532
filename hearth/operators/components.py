"""Connected components of an edge list.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a few joins and aggregations over the edge list and the number
of rounds grows with the logarithm of the component size.  Every round's edges
are written to the shared work folder, so lineage stays short and a lost
executor repeats part of one round at most.  Rounds go on until the edges stop
changing; at the end every node points at the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(low, "u")
    out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        low.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node on an edge, root the smallest node of
    its component.  ``edges`` has whole-number columns ``u`` and ``v`` without
    NULLs; loops and repeated edges are ignored."""
    spark = edges.sparkSession
    work = work_dir(spark, "components")
    # Two runs of the rounds over equal edge sets give equal counts and sums;
    # hashes add up in a decimal, which cannot overflow.
    mark = (F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")))

    def settle(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{work}/{name}")
        stored = spark.read.parquet(f"{work}/{name}")
        return stored, tuple(stored.agg(*mark).first())

    current, before = settle(edges.select(F.greatest("u", "v").alias("u"),
                                          F.least("u", "v").alias("v"))
                             .where(F.col("u") != F.col("v")).distinct(), "edges")
    rounds = 0
    while before[0]:
        rounds += 1
        current, after = settle(_small_star(_large_star(current)), f"round-{rounds}")
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
