"""Exact medians that stay distributed for very large groups.

Spark's ``median`` merges one count per distinct value of a group in one task.
That suits whole numbers such as prices or day counts, which repeat a lot.  A
measure with fractions can have as many values as rows, so its median is found
in another way, whatever the size of the groups:

1. equal values of a group are counted, and the counts are sorted by group and
   value into ranges of about equal size;
2. running totals over the ranges of a group tell which one or two of them hold
   the middle ranks;
3. only in those, running totals over the values pick the middle ones.

A group may span any number of ranges, so no task ever holds a whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.sinks import work_table

WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")


def _keyed_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL (group keys may be NULL)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys], F.lit(True))
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` (mean of the two middle values) of the non-NULL
    ``value`` of each group that has one."""
    counts = (rows.select(*keys, F.col(value).cast("double").alias("_v"))
              .where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.count("*").alias("_count"))
              .repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id()))
    # Written down, so that every later step sees the same ranges.
    counts = work_table(counts, "value-counts")

    group = Window.partitionBy(*keys)
    up_to = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_held").over(group)
    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_count").alias("_held"))
              .select(*keys, "_range", "_held",
                      (F.sum("_held").over(up_to) - F.col("_held")).alias("_before"),
                      F.floor((total + 1) / 2).alias("_low"), F.ceil((total + 1) / 2).alias("_high"))
              .where((F.col("_before") < F.col("_high"))
                     & (F.col("_before") + F.col("_held") >= F.col("_low"))).drop("_held"))

    values = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = _keyed_join(counts, ranges, [*keys, "_range"], "inner").withColumn(
        "_rank", F.col("_before") + F.sum("_count").over(values))
    low, high = (F.min(F.when(F.col("_rank") >= F.col(rank), F.col("_v")))
                 for rank in ("_low", "_high"))
    return ranked.groupBy(*keys).agg(((low + high) / 2).alias("median"))


def group_medians(rows: DataFrame, keys: list[str], aggs: list[Column],
                  medians: dict[str, Column]) -> DataFrame:
    """``rows`` grouped by ``keys`` with ``aggs`` (at least one) and the exact median
    of each ``medians`` expression (NULL when a group has no value).

    Medians of whole numbers are part of the same aggregation; others come from
    :func:`exact_median` and are joined back (NULL keys match).
    """
    named = rows.select(*keys, *[expr.alias(f"_med_{i}") for i, expr in enumerate(medians.values())],
                        *[c for c in rows.columns if c not in keys])
    kinds = dict(named.dtypes)
    whole = [i for i in range(len(medians)) if kinds[f"_med_{i}"] in WHOLE_NUMBERS]
    names = list(medians)
    out = named.groupBy(*keys).agg(*aggs, *[F.median(f"_med_{i}").alias(names[i]) for i in whole])
    for i, name in enumerate(names):
        if i not in whole:
            found = exact_median(named, keys, f"_med_{i}").withColumnRenamed("median", name)
            out = _keyed_join(out, found, keys, "left")
    return out
