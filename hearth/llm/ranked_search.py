"""Ranks documents for search items by the terms that they share.

Terms are partitioned by how many documents hold them, and each partition is a stage
that owns its terms' postings.  The items travel through the stages in bundles.  A
bundle carries the scores that it has collected so far, for those documents that have
any, and each stage adds what its terms contribute; nothing else is exchanged between
stages.  Rare terms come first, so few documents have a score until the last stage,
which selects the best documents on the spot.

Scores are whole numbers, so the order of additions does not matter.  Documents are
read in blocks, and a bundle meets every block in a task of its own: a term that all
documents hold is spread over all blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from hearth.llm.tables import stored, text_bytes, text_terms
from hearth.operators.metro import bounded_broadcast

# The largest share of all documents that the terms of each stage but the last are held by.
STAGE_SHARES = (1 / 4096, 1 / 64)
BUNDLE_ITEMS = 256
# Terms of items searched for at a time.
ITEM_TERMS = 1 << 20

POSTINGS = "block long, term int, docs array<int>, uses array<int>, ids array<long>"
POSTING_SCHEMA = pa.schema([("block", pa.int64()), ("term", pa.int32()),
                            ("docs", pa.list_(pa.int32())), ("uses", pa.list_(pa.int32())),
                            ("ids", pa.list_(pa.int64()))])
CARRIED = "block long, bundle int, cells binary, scores binary"
FOUND = "item int, doc_id long, score long"


class Items(NamedTuple):
    """Search items: their ids, the numbers of all their terms (from 1), and for each
    item how often it has each term."""
    ids: list
    terms: dict[bytes, int]
    uses: list[Counter]


def item_blocks(items: DataFrame, id_column: str, column: str) -> Iterator[Items]:
    """All items, a bounded number of terms at a time."""
    block, size = Items([], {}, []), 0
    rows = items.select(id_column, F.col(column).cast("string").cast("binary"))
    for item, text in rows.toLocalIterator():
        found = Counter(chain.from_iterable(text_terms(bytes(text or b""))))
        block.ids.append(item)
        block.uses.append(Counter({block.terms.setdefault(t, len(block.terms) + 1): n
                                   for t, n in found.items()}))
        size += len(found)
        if size >= ITEM_TERMS:
            yield block
            block, size = Items([], {}, []), 0
    yield block


def postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """For each block of ``docs`` (an id and a text) and each of ``terms`` the places
    of the documents that hold it and how often they do.  Term 0 stands for any term,
    listed or not, and comes with the ids of all documents."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in zip(count(first), batches):
            numbers, lengths = [], np.zeros(batch.num_rows, np.int64)
            for doc, text in enumerate(batch.column(1).cast(pa.large_binary())):
                for words in text_terms(text_bytes(text)):
                    known = np.fromiter(map(terms.get, words, repeat(0)), np.int64, len(words))
                    numbers.append(known[known > 0] * batch.num_rows + doc)
                    lengths[doc] += len(words)
            keys, uses = np.unique(np.concatenate([np.empty(0, np.int64), *numbers]),
                                   return_counts=True)
            filled = np.flatnonzero(lengths)
            keys, uses = np.r_[filled, keys], np.r_[lengths[filled], uses]
            term, doc = np.divmod(keys, max(1, batch.num_rows))
            found = np.unique(np.r_[0, term])
            starts = pa.array(np.r_[np.searchsorted(term, found), len(term)], pa.int32())
            ids = pa.array([batch.column(0).to_pylist(), *repeat(None, len(found) - 1)],
                           pa.list_(pa.int64()))
            yield pa.record_batch(
                [pa.array(np.full(len(found), block)), pa.array(found, pa.int32()),
                 pa.ListArray.from_arrays(starts, pa.array(doc, pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(uses, pa.int32())), ids],
                schema=POSTING_SCHEMA)

    return docs.mapInArrow(post, POSTINGS)


class Ranking(NamedTuple):
    """What the owners of terms know: the number of documents and of their terms, each
    term's weight, and by bundle and term the items that have it and how often."""
    docs: int
    terms: int
    weights: dict[int, int]
    holders: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]
    top: int

    def add(self, carried: pa.Table, visited: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The scores by item and document of a bundle once the terms of ``visited``
        have contributed, and the ids of the documents."""
        any_term = visited.filter(pc.equal(visited["term"], 0)).to_pylist()[0]
        ids = any_term["ids"]
        length = np.zeros(len(ids), np.int64)
        length[any_term["docs"]] = any_term["uses"]
        size = 100 - 75 + 75 * length * self.docs // self.terms
        scores = np.zeros((BUNDLE_ITEMS, len(ids)), np.int64)
        for cells, values in zip(carried["cells"].to_pylist(), carried["scores"].to_pylist()):
            scores.ravel()[np.frombuffer(cells, np.int32)] = np.frombuffer(values, np.int64)
        bundle = visited["bundle"][0].as_py()
        rows = visited.combine_chunks()
        docs, uses = (rows[c].combine_chunks() for c in ("docs", "uses"))
        starts = np.r_[0, np.cumsum(docs.value_lengths().to_numpy())]
        docs, uses = docs.flatten().to_numpy(), uses.flatten().to_numpy().astype(np.int64)
        for term, low, high in zip(rows["term"].to_pylist(), starts, starts[1:]):
            if term:
                at, used = docs[low:high], uses[low:high]
                gain = self.weights[term] * (1_000_000_000 * used // (1000 * used + 8 * size[at]))
                items, repeats = self.holders[bundle, term]
                scores[items[:, None], at] += repeats[:, None] * gain
        return scores, ids

    def carry(self, carried: pa.Table, visited: pa.Table) -> pa.Table:
        """A bundle's scores after a stage, for documents that have one."""
        scores, _ = self.add(carried, visited)
        cells = np.flatnonzero(scores)
        return pa.table({"block": visited["block"][:1], "bundle": visited["bundle"][:1],
                         "cells": pa.array([cells.astype(np.int32).tobytes()], pa.binary()),
                         "scores": pa.array([scores.ravel()[cells].tobytes()], pa.binary())})

    def select(self, carried: pa.Table, visited: pa.Table) -> pa.Table:
        """The best documents of each item of a bundle after the last stage."""
        scores, ids = self.add(carried, visited)
        known = np.array([i is not None for i in ids], bool)
        ids = np.array([i or 0 for i in ids], np.int64)
        found = []
        for item, own in enumerate(scores):
            docs = np.flatnonzero((own > 0) & known)
            if len(docs) > self.top:
                docs = docs[own[docs] >= np.partition(own[docs], -self.top)[-self.top]]
            docs = docs[np.lexsort([ids[docs], -own[docs]])][:self.top]
            found.append(np.stack([np.full(len(docs), item), ids[docs], own[docs]]))
        item, doc, score = np.hstack(found)
        item += visited["bundle"][0].as_py() * BUNDLE_ITEMS
        return pa.table({"item": pa.array(item, pa.int32()), "doc_id": doc, "score": score})


def rank_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """The best documents for each of ``items`` as ``item`` (its place), ``doc_id``,
    ``score`` and ``rank``."""
    spark = docs.sparkSession
    posted = stored(postings(docs, items.terms), "postings")
    # One row for each term of the items.
    held = {r.term: r for r in posted.groupBy("term").agg(
        F.sum(F.size("docs")).alias("docs"), F.sum(F.aggregate(
            "uses", F.lit(0).cast("long"), lambda n, x: n + x)).alias("uses")).collect()}
    total, terms = (held[0].docs, held[0].uses) if 0 in held else (0, 0)
    holders = {}
    for place, uses in enumerate(items.uses):
        for term, n in uses.items():
            if term in held:
                holders.setdefault((place // BUNDLE_ITEMS, term), []).append((place % BUNDLE_ITEMS, n))
    ranking = Ranking(total, max(1, terms), {
        t: math.floor(1000 * math.log((2 * total + 2) / (2 * r.docs + 1))) for t, r in held.items()},
        {key: tuple(np.array(found).T) for key, found in holders.items()}, top)

    def stage_of(term: int) -> int:
        return sum(held[term].docs > share * total for share in STAGE_SHARES)

    stages = range(len(STAGE_SHARES) + 1)
    bundles = range(math.ceil(len(items.ids) / BUNDLE_ITEMS))
    visits = [(t, stage_of(t), b) for b, t in holders] + [(0, s, b) for s in stages for b in bundles]
    visiting = posted.join(bounded_broadcast(spark.createDataFrame(
        visits, "term int, stage int, bundle int")), "term")
    carried = spark.createDataFrame([], CARRIED)
    for stage in stages:
        owned = visiting.where(F.col("stage") == stage).groupBy("block", "bundle")
        last = stage == stages[-1]
        carried = carried.groupBy("block", "bundle").cogroup(owned).applyInArrow(
            _step(ranking, last), FOUND if last else CARRIED)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return carried.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def _step(ranking: Ranking, last: bool):
    def step(carried: pa.Table, visited: pa.Table) -> pa.Table:
        return (ranking.select if last else ranking.carry)(carried, visited)

    return step


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id",
                   column: str = "text", item_id: str = "item_id", item_text: str = "text"
                   ) -> DataFrame:
    """The ``top`` best documents for each row of ``items``: its id, ``rank`` (from 1),
    the document's id (a whole number) and ``score``.

    Equal scores rank by id.  Documents that share no term with an item are not
    returned for it, nor are documents without an id, though their terms count.  NULL
    and empty texts have no terms.  Repeated rows rank one after the other.  Items are
    searched for in blocks, so there can be any number of them.
    """
    spark, found = docs.sparkSession, []
    texts = docs.select(F.col(id_column).cast("long"), F.col(column).cast("string"))
    kind = items.select(F.col(item_id).alias("id")).schema["id"].dataType
    for block in item_blocks(items, item_id, item_text):
        names = spark.createDataFrame(list(enumerate(block.ids)), StructType(
            [StructField("item", IntegerType()), StructField(item_id, kind)]))
        ranked = stored(rank_block(texts, block, top), "ranked-documents")
        found.append(ranked.join(bounded_broadcast(names), "item").select(
            item_id, "rank", F.col("doc_id").alias(id_column), "score"))
    return reduce(DataFrame.union, found)
