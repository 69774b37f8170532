"""Join helpers for skewed keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partitions that left rows without a key are spread over.
SPREAD_BUCKETS = 1024


def left_join_keyed(left: DataFrame, right: DataFrame, keys: list[str],
                    buckets: int = SPREAD_BUCKETS) -> DataFrame:
    """``left.join(right, keys, "left")`` that does not pile up left rows
    whose key has a NULL.

    Such rows can match nothing, yet a plain outer join hashes all of them to
    one partition; a missing id shared by a third of the rows would make that
    one task.  Here both sides join on one more column: 0 on the right and on
    keyed left rows, and for unkeyed left rows a bucket from a hash of the row
    (1 to ``buckets``), which spreads them over the shuffle while they still
    match nothing.  Both inputs are read once.
    """
    has_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets)) + 1
    spread = F.when(has_keys, F.lit(0).cast("long")).otherwise(bucket)
    joined = left.withColumn("_spread", spread).join(
        right.withColumn("_spread", F.lit(0).cast("long")), [*keys, "_spread"], "left")
    return joined.drop("_spread")
