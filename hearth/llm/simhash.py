"""Near-duplicate texts by SimHash.

A text's fingerprint has a bit set where more than half of the hashes of its
word shingles have it set.  Fingerprints that differ in few bits are linked, and
linked texts form groups.

Links are found by joining binary tries with themselves.  A trie node is a run
of sorted fingerprints that agree in their leading bits; the join walks down
pairs of nodes together, adds a bit to a pair's distance whenever the two sides
take different branches, and drops the pair once the distance exceeds the limit.

One trie over all fingerprints could not be spread over a cluster, so the
fingerprints are dealt to many small ones.  The 64 bits are cut into
``max_bits + 2`` blocks; two fingerprints within the limit agree in at least two
whole blocks, so every pair of blocks and its value names a trie in which the
pair meets.  Equal fingerprints are joined once as one.  A trie that holds very
many fingerprints is cut into parts, and every two parts are joined in a task of
their own, so no task holds an unbounded group and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.llm.tables import lower_words, stored
from hearth.operators.components import connected_components
from hearth.operators.metro import bounded_broadcast

HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints of one trie part, and node pairs walked at a time.
PART_SIZE = 4096
PAIRS_AT_ONCE = 1 << 20


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words."""
    words = lower_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        total = len(words) - shingle_words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = np.fromiter(hashes, ">u8", min(SHINGLES_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, column: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (long).  A NULL text counts as empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"",
                                          shingle_words) for t in texts.cast(pa.large_binary())],
                        pa.int64())

    return docs.withColumn("fingerprint", fingerprint(F.col(column).cast("string")))


def block_masks(max_bits: int) -> list[int]:
    """A mask for every two of ``max_bits + 2`` blocks that make up 64 bits."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def trie_pairs(values: np.ndarray, starts: np.ndarray, max_bits: int
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``values`` that differ in at most ``max_bits`` bits.

    ``values`` (unsigned, distinct within a trie) holds tries one after another,
    each sorted; ``starts`` holds their first positions and the end.  Node pairs
    are arrays of runs ``[a, a_end)`` and ``[b, b_end)`` with their distance.
    """
    a, a_end = starts[:-1], starts[1:]
    todo = [(0, a, a_end, a, a_end, np.zeros(len(a), np.int8))]
    set_before = {}
    while todo:
        level, a, a_end, b, b_end, distance = todo.pop()
        own = a == b
        open_pair = ~(own & (a_end - a == 1))
        single = open_pair & (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
            yield x[near], y[near]
        keep = open_pair & ~single
        a, a_end, b, b_end, distance, own = (
            c[keep] for c in (a, a_end, b, b_end, distance, own))
        if not len(a):
            continue
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            for part in (slice(half), slice(half, None)):
                todo.append((level, a[part], a_end[part], b[part], b_end[part], distance[part]))
            continue
        if level not in set_before:
            bit = (values >> np.uint64(63 - level)) & np.uint64(1)
            set_before[level] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        ones = set_before[level]
        a_mid = a_end - (ones[a_end] - ones[a])
        b_mid = b_end - (ones[b_end] - ones[b])
        # Both take branch 0, both take 1, or they part; a node paired with
        # itself parts only one way round.
        children = [(a, a_mid, b, b_mid, distance), (a_mid, a_end, b_mid, b_end, distance),
                    (a, a_mid, b_mid, b_end, distance + 1)]
        other = ~own
        children.append((a_mid[other], a_end[other], b[other], b_mid[other], distance[other] + 1))
        a, a_end, b, b_end, distance = (np.concatenate(c) for c in zip(*children, strict=True))
        alive = (a < a_end) & (b < b_end) & (distance <= max_bits)
        todo.append((level + 1, *(c[alive] for c in (a, a_end, b, b_end, distance))))


def smallest_linked(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` positions the smallest one that ``pairs`` lead to."""
    root = np.arange(count)
    for x, y in pairs:
        while True:
            low = np.minimum(root[x], root[y])
            if (root[x] == low).all() and (root[y] == low).all():
                break
            for side in (x, y):
                np.minimum.at(root, root[side], low)
            while (root != root[root]).any():
                root = root[root]
    return root


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(u, v)`` between fingerprints of ``distinct`` (column
    ``fingerprint``, no repeats) that connect all those within ``max_bits`` bits.

    Each trie returns one link from a fingerprint to the first one of its group
    in that trie, never all pairs of a group.
    """
    masks = block_masks(max_bits)
    tries = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(
        F.lit(_signed(mask))).alias("shared")) for i, mask in enumerate(masks)))
    members = distinct.select("fingerprint", F.explode(tries).alias("trie")).select(
        "fingerprint", "trie.*")
    large = (members.groupBy("mask", "shared").count().where(F.col("count") > PART_SIZE)
             .select("mask", "shared", F.ceil(F.col("count") / PART_SIZE).cast("int").alias("parts")))
    # A member of a large trie goes to every task that joins its part with another.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    tasks = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        others, lambda p: F.least(p, F.col("part")) * F.col("parts") + F.greatest(p, F.col("part"))))
    dealt = (members.join(large, ["mask", "shared"], "left").withColumn("part", part)
             .select("mask", "shared", F.explode(tasks).alias("task"), "fingerprint"))

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 4), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False)
                                        .astype(np.int64) for i in range(4)])
                rest = np.concatenate([rest, rows])
            if not len(rest):
                continue
            starts = np.flatnonzero(np.r_[True, (rest[1:, :3] != rest[:-1, :3]).any(axis=1)])
            # The last trie may go on in the next batch.
            end = len(rest) if batch is None else starts[-1]
            values = rest[:end, 3].view(np.uint64)
            bounds = np.r_[starts[starts < end], end]
            # Signed order puts set first bits first; tries need unsigned order.
            order = np.lexsort([values, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))])
            values = values[order]
            root = smallest_linked(end, trie_pairs(values, bounds, max_bits))
            linked = np.flatnonzero(root != np.arange(end))
            yield pa.record_batch({"u": values[linked].view(np.int64),
                                   "v": values[root[linked]].view(np.int64)})
            rest = rest[end:]

    return (dealt.repartition("mask", "shared", "task")
            .sortWithinPartitions("mask", "shared", "task")
            .mapInArrow(join_tries, "u long, v long").distinct())


def _with_end(batches):
    yield from batches
    yield None


def fingerprint_groups(rows: DataFrame, id_column: str, max_bits: int) -> DataFrame:
    """``fingerprint`` and ``component_id`` of each distinct fingerprint of ``rows``."""
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")),
                      "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return grouped.join(names, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long) and
    ``component_id``, the smallest id of the texts it is linked with, directly
    or through others.

    NULL and empty texts have fingerprint 0.  Rows without an id belong to
    their group too but cannot name it; a group of only such rows has no name.
    Repeated rows stay repeated, and other columns of ``docs`` are not read.
    """
    rows = stored(fingerprints(docs.select(F.col(id_column), F.col(column).alias("_text")),
                               "_text", shingle_words).drop("_text"), "fingerprints")
    groups = fingerprint_groups(rows, id_column, max_bits).select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(id_column, "fingerprint", "component_id")


def first_of_groups(docs: DataFrame, id_column: str = "doc_id", column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``, with all its columns:
    the one with the smallest id, or any if none has one."""
    names = docs.columns
    marked = stored(docs.select(F.struct(*names).alias("doc"), F.col(id_column).alias("id"),
                                F.col(column).alias("text"))
                    .transform(fingerprints, "text", shingle_words).drop("text"), "fingerprints")
    groups = fingerprint_groups(marked, "id", max_bits)
    # A row is known by id and fingerprint; only repeated ones need to be told apart.
    keys = marked.groupBy("id", "fingerprint").count().join(groups, "fingerprint")
    first = keys.groupBy("root").agg(F.min_by(
        F.struct("id", "fingerprint", "count"),
        F.struct(F.col("id").isNull(), "id", "fingerprint")).alias("first")).select("first.*")
    first = stored(first.select(F.col("id").alias("_id"), F.col("fingerprint").alias("_print"),
                                "count"), "first-of-groups")
    kept = marked.join(bounded_broadcast(first), marked["id"].eqNullSafe(first["_id"])
                       & (marked["fingerprint"] == first["_print"]))
    copies = Window.partitionBy("id", "fingerprint").orderBy(F.lit(0))
    repeated = (kept.where(F.col("count") > 1).withColumn("copy", F.row_number().over(copies))
                .where(F.col("copy") == 1))
    return kept.where(F.col("count") == 1).select("doc.*").union(repeated.select("doc.*"))
