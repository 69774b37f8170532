"""Mixing documents of many sources to target weights.

A source's documents are put in a random order, and its words are cut into blocks
of equal size; a target above the source's own size goes through the documents
again.  How many blocks each source gives is exact.  A splitting tree then deals
these quotas to the output shards: every node halves its shards and draws the left
half's blocks from a multivariate hypergeometric distribution, so each shard gets
a random sample without replacement of what the mix holds.  Within a source the
shards take disjoint runs of its permuted blocks, and every shard is shuffled.

All draws depend on a seed and on where the node stands, so any task can walk the
tree by itself, a repeated task gives the same rows, and nothing but one row per
source ever reaches the driver.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.operators.metro import bounded_broadcast

BLOCK_WORDS = 20_000
# The draws take fewer than a billion blocks, so those of a very large mix are larger.
MAX_BLOCKS = 500_000_000
SHARD_BLOCKS = 50
# A source's documents are ordered by a hash; slices of its range are added up
# apart, so that no task orders a whole source.  A large one has more of them.
SLICES = 1024
SLICE_WORDS = 1 << 26
MAX_EPOCHS = 3


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3),
                   max_epochs: int = MAX_EPOCHS) -> dict[str | None, float]:
    """How many words the mix takes of each source.

    Sources in order of their code points, None last, weigh ``weights`` in turn
    and share the total.  None may exceed ``max_epochs`` times its own size; what
    it leaves goes to the others by weight, until no source is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, open_sources = float(sum(sizes.values())), {}, order
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > max_epochs * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_sources}
        for s in full:
            targets[s] = float(max_epochs * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def block_words(total: float) -> int:
    """The words of a block in a mix of ``total`` words."""
    return max(BLOCK_WORDS, int(np.ceil(total / MAX_BLOCKS)))


@lru_cache(maxsize=100_000)
def left_quotas(quotas: tuple[int, ...], low: int, high: int, seed: int) -> tuple[int, ...]:
    """The blocks of each source that the left half of shards ``low`` to ``high``
    gets."""
    middle = (low + high) // 2
    wanted = round(sum(quotas) * (middle - low) / (high - low))
    rng = np.random.default_rng([seed, low, high])
    return tuple(rng.multivariate_hypergeometric(quotas, wanted, method="marginals").tolist())


def deal_blocks(quotas: tuple[int, ...], shards: int, seed: int, source: np.ndarray,
                block: np.ndarray) -> np.ndarray:
    """The shard of each block, named by the number of its source and its own."""
    out = np.empty(len(source), np.int64)
    todo = [(0, shards, quotas, np.arange(len(source)), block)]
    while todo:
        low, high, quota, rows, place = todo.pop()
        if not len(rows):
            continue
        if high - low == 1:
            out[rows] = low
            continue
        left = left_quotas(quota, low, high, seed)
        middle, given = (low + high) // 2, np.array(left)[source[rows]]
        goes = place < given
        todo.append((low, middle, left, rows[goes], place[goes]))
        todo.append((middle, high, tuple(q - n for q, n in zip(quota, left, strict=True)),
                     rows[~goes], (place - given)[~goes]))
    return out


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                size_column: str = "size", seed: int = 1) -> DataFrame:
    """``docs`` with the columns ``source_size``, ``target`` and ``draws``.

    ``draws`` has an element for each time the mix takes the document: its
    ``shard`` and ``place``, by which a shard's documents are ordered.  Whole
    documents are taken, up to ``MAX_EPOCHS`` times each, so a source's words come
    within one document of its target.  ``size_column`` holds whole numbers; NULL
    counts as 0.  NULL is a source of its own, repeated rows are drawn one by one,
    and columns of ``docs`` with the names of the new ones are replaced.
    """
    size = F.coalesce(F.col(size_column), F.lit(0)).cast("long")
    docs = docs.drop("source_size", "target", "draws").withColumn("_size", size)
    sizes = {r[0]: r[1] for r in docs.groupBy(source_column).agg(F.sum("_size")).collect()}
    targets = source_targets(sizes)
    block = block_words(sum(targets.values()))
    quotas = {s: int(np.ceil(t / block)) for s, t in targets.items()}
    shards = max(1, -(-sum(quotas.values()) // SHARD_BLOCKS))
    quota = tuple(quotas.values())
    named = docs.sparkSession.createDataFrame(
        [(s, i, sizes[s], targets[s]) for i, s in enumerate(quotas)],
        "_source string, _number int, source_size long, target double")

    slices = max(SLICES, 1 << (max(sizes.values(), default=0) // SLICE_WORDS).bit_length())
    key = F.xxhash64(F.lit(seed), id_column, "_size")
    docs = docs.withColumn("_key", key).withColumn(
        "_slice", F.shiftrightunsigned("_key", 64 - (slices - 1).bit_length()).cast("int"))
    parts = docs.groupBy(F.col(source_column).alias("_source"), F.col("_slice").alias("_part")).agg(
        F.sum("_size").alias("_words"))
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_part")) - F.col("_words")
    parts = parts.select("_source", "_part", before.alias("_before")).join(
        bounded_broadcast(named), parts["_source"].eqNullSafe(named["_source"])).select(
            named["_source"], "_part", "_before", "_number", "source_size", "target")
    docs = docs.join(bounded_broadcast(parts), docs[source_column].eqNullSafe(parts["_source"])
                     & (docs["_slice"] == parts["_part"])).drop("_source", "_part")
    order = Window.partitionBy(source_column, "_slice").orderBy("_key", id_column, "_size")
    start = F.col("_before") + F.sum("_size").over(
        order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")

    # A document is taken in every pass in which its middle lies before the target.
    middles = F.transform(F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1)), lambda epoch: (
        epoch * F.col("source_size") + F.col("_start") + F.col("_size") / 2))
    blocks = F.transform(F.filter(middles, lambda m: m < F.col("target")),
                         lambda m: F.floor(m / block).cast("long"))

    @F.arrow_udf("array<int>")
    def shard_of(source: pa.Array, taken: pa.Array) -> pa.Array:
        lengths = taken.value_lengths().to_numpy(zero_copy_only=False)
        found = deal_blocks(quota, shards, seed, np.repeat(source.to_numpy(), lengths),
                            taken.flatten().to_numpy())
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()),
                                        pa.array(found, pa.int32()))

    return (docs.withColumn("_start", start).withColumn("_blocks", blocks)
            .withColumn("_shards", shard_of("_number", "_blocks"))
            .withColumn("draws", F.transform("_shards", lambda s, epoch: F.struct(
                s.alias("shard"), F.xxhash64(F.col("_key"), epoch).alias("place"))))
            .drop("_size", "_key", "_slice", "_before", "_number", "_start", "_blocks", "_shards"))


def draw_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it was drawn, with ``shard``: one
    task writes a shard, in its shuffled order."""
    rest = [c for c in mixed.columns if c not in ("draws", "source_size", "target")]
    return (mixed.select(*rest, F.explode("draws").alias("_draw"))
            .withColumn("shard", F.col("_draw.shard")).repartition("shard")
            .sortWithinPartitions("shard", "_draw.place").drop("_draw"))
