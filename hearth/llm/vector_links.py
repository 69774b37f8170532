"""Near-duplicate vectors by NN-descent.

Vectors of one group are linked when their cosine reaches a threshold.  A graph of
each vector's nearest neighbours is refined in rounds: the neighbours of a vector
are likely neighbours of each other, so every vector's neighbours meet in a pool
and are compared there.  Each round also compares vectors that are next to each
other in a few fresh random orders, which gives the first graph and lets vectors
meet that no common neighbour leads to.

Vectors whose whole list passes the threshold are saturated: they have more links
than the list holds.  A link between two such vectors can be missing from both
lists, so every component that has one is compared in full, in blocks, with itself
and with all others of its group.  Two blocks are left out only if their centres lie
too far apart for any link between them.

An audit compares a fixed number of vectors with all others and measures how many
of them have all their links; rounds go on until enough do and no more are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.llm.tables import stored
from hearth.operators.components import connected_components

NEIGHBOURS = 10
ORDERS = 4
# Vectors compared with each other at a time in a pool, and in a block.
POOL_SIZE = 128
BLOCK_SIZE = 1024
AUDITED = 1000
MIN_RECALL = 0.95
# Below this the search keeps a pair for the exact check, which single precision
# could otherwise miss.
SLACK = 1e-5
# Added to the angles that decide whether two blocks can be left out, for rounding.
ANGLE_SLACK = 1e-6


def comparable(group: str, vector: str) -> Column:
    """Whether a row has a group and a vector of finite numbers."""
    return F.col(group).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def unit_vectors(vectors: DataFrame, vector: str, group: str) -> DataFrame:
    """Distinct usable vectors with ``node`` (a hash of group and vector), their
    ``unit`` vector, how many rows share them (``members``) and the ``first_id``."""
    norm = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda total, x: total + x * x))
    classes = (vectors.select(F.col(group).alias("_group"), F.col(vector).cast("array<double>")
                              .alias("_v"), "_id").where(comparable("_group", "_v"))
               .groupBy("_group", "_v").agg(F.count("*").alias("members"), F.min("_id").alias("first_id"))
               .withColumn("_norm", norm).where("_norm > 0 and _norm < double('infinity')"))
    # Vectors of different lengths are never compared.
    return classes.select(
        F.xxhash64("_group", "_v").alias("node"),
        F.xxhash64("_group", F.size("_v")).alias("class"), "members", "first_id",
        F.transform("_v", lambda x: x / F.col("_norm")).alias("unit"))


def matrix(column: pa.Array) -> np.ndarray:
    """An array column whose rows are equally long, as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def compare_runs(rows: DataFrame, keep: int) -> DataFrame:
    """Compares rows (``pool``, ``place``, ``node``, ``unit``) with those of the
    same pool that stand near them in order of ``place``, and returns the ``keep``
    best partners of each as ``u, v, cosine``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pools, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            units, found = batch.column(2), []
            cuts = np.flatnonzero(np.r_[True, pools[1:] != pools[:-1], True])
            for low, high in zip(cuts, cuts[1:], strict=False):
                whole = matrix(units.slice(low, high - low)).astype(np.float32)
                for start in range(0, high - low, POOL_SIZE):
                    part, names = whole[start:start + POOL_SIZE], nodes[low + start:high][:POOL_SIZE]
                    if len(part) < 2:
                        continue
                    cosine = part @ part.T
                    np.fill_diagonal(cosine, -2)
                    many = min(keep, len(part) - 1)
                    best = np.argpartition(-cosine, many - 1, axis=1)[:, :many]
                    found.append((np.repeat(names, many), names[best].ravel(),
                                  np.take_along_axis(cosine, best, axis=1).ravel()))
            if found:
                u, v, cosine = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.record_batch({"u": u, "v": v, "cosine": cosine.astype(np.float64)})

    return (rows.repartitionByRange("pool", "place").sortWithinPartitions("pool", "place")
            .select("pool", "node", "unit").mapInArrow(compare, "u long, v long, cosine double"))


def random_orders(nodes: DataFrame, size: int, round_number: int) -> DataFrame:
    """Every vector once for each of a few random orders.  A place is made of the
    signs of projections on random directions, so near vectors stand close."""
    directions = np.random.default_rng(round_number).normal(size=(size, ORDERS * 62))

    @F.arrow_udf("array<bigint>")
    def places(units: pa.Array) -> pa.Array:
        if not len(units):
            return pa.array([], pa.list_(pa.int64()))
        out = []
        for unit in units:
            v = unit.values.to_numpy()
            bits = v @ directions[:len(v)] > 0 if len(v) <= size else np.zeros(ORDERS * 62, bool)
            out.append(bits.reshape(ORDERS, 62) @ (1 << np.arange(61, -1, -1)))
        return pa.array(np.stack(out).tolist(), pa.list_(pa.int64()))

    return nodes.select("node", "unit", "class", F.posexplode(places("unit")).alias("order", "place")
                        ).select(F.xxhash64("class", "order").alias("pool"), "place", "node", "unit")


def neighbour_pools(graph: DataFrame, nodes: DataFrame, round_number: int) -> DataFrame:
    """For every vector a pool of its neighbours and of those it is a neighbour of,
    itself included.  Large pools are compared in parts, other ones each round."""
    both = graph.select("u", "v").union(graph.select("v", "u")).union(
        graph.select("u", F.col("u").alias("v"))).distinct()
    return both.join(nodes, both["v"] == nodes["node"]).select(
        F.col("u").alias("pool"), F.xxhash64(F.lit(round_number), "node").alias("place"),
        "node", "unit")


def best_neighbours(pairs: DataFrame) -> DataFrame:
    order = Window.partitionBy("u").orderBy(F.desc("cosine"), "v")
    return (pairs.groupBy("u", "v").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS))


def audit(nodes: DataFrame, groups: DataFrame, threshold: float) -> float:
    """The share of ``AUDITED`` vectors with links that have all of them in
    ``groups``; the truth comes from comparing them with all vectors."""
    chosen = nodes.orderBy(F.xxhash64("node"), "node").limit(AUDITED).select(
        "node", "class", "unit").collect()
    by_class = {}
    for r in chosen:
        by_class.setdefault(r["class"], []).append(r)
    queries = {c: (np.array([r.node for r in rows]), np.array([r.unit for r in rows]))
               for c, rows in by_class.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, names = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            weight = batch.column(3).to_numpy()
            for name in np.unique(classes):
                if name in queries:
                    rows = np.flatnonzero(classes == name)
                    asked, units = queries[name]
                    near = units @ matrix(batch.column(2).take(pa.array(rows))).T >= threshold + SLACK
                    near[asked[:, None] == names[rows]] = False
                    yield pa.record_batch({"node": asked, "truth": near @ weight[rows]})

    truth = (nodes.select("class", "node", "unit", "members").mapInArrow(count, "node long, truth long")
             .groupBy("node").agg(F.sum("truth").alias("truth")).where("truth > 0"))
    row = truth.join(groups, "node", "left").agg(
        F.count("*"), F.count_if(F.col("linked") >= F.col("truth"))).first()
    return row[1] / row[0] if row[0] else 1.0


def near_blocks(rows: DataFrame, threshold: float) -> DataFrame:
    """Every two blocks (``a``, ``b``) of a class that can hold a link, each block
    with itself included, for vectors (``class``, ``block``, ``unit``).

    A link spans at most the threshold's angle, so blocks whose centres are further
    apart than that and both radii have none."""
    reach = float(np.arccos(np.clip(threshold, -1, 1))) + ANGLE_SLACK

    def ball(table: pa.Table) -> pa.Table:
        unit = matrix(table["unit"].combine_chunks())
        centre = unit.sum(axis=0)
        centre = centre / np.linalg.norm(centre) if np.linalg.norm(centre) > SLACK else unit[0]
        return pa.table({"class": table["class"][:1], "block": table["block"][:1],
                         "centre": pa.array([centre.tolist()], pa.list_(pa.float64())),
                         "radius": [float(np.arccos(np.clip(unit @ centre, -1, 1)).max())]})

    balls = stored(rows.select("class", "block", "unit").groupBy("class", "block").applyInArrow(
        ball, "class long, block long, centre array<double>, radius double"), "balls")
    sizes = balls.groupBy("class").agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("block"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    tasks = balls.join(sizes, "class").withColumn("part", part).select(
        "class", "part", "block", "centre", "radius", F.explode(F.transform(others, lambda other: F.struct(
            F.least(other, F.col("part")).alias("a"), F.greatest(other, F.col("part")).alias("b"))))
        .alias("task"))

    def pair(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        part, task = table["part"].to_numpy(), table["task"].combine_chunks().flatten()
        block, radius = table["block"].to_numpy(), table["radius"].to_numpy()
        centre = matrix(table["centre"].combine_chunks())
        one, other = (np.flatnonzero(part == side[0].as_py()) for side in task)
        angle = np.arccos(np.clip(centre[one] @ centre[other].T, -1, 1))
        close = angle <= radius[one][:, None] + radius[other] + reach
        if task[0][0] == task[1][0]:
            np.fill_diagonal(close, True)
            close = np.triu(close)
        a, b = np.nonzero(close)
        return pa.table({"a": block[one[a]], "b": block[other[b]]})

    return tasks.repartition("class", "task").groupBy("class", "task").applyInArrow(pair, "a long, b long")


def compare_components(members: DataFrame, threshold: float) -> DataFrame:
    """The ``linked`` rows of each ``node`` in one block after another, with the
    node's ``root`` and that of the block (``other``), for all members (``class``,
    ``root``, ``node``, ``unit``, ``members``) of some components.  Every two blocks
    are compared in a task of their own."""
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("parts"))
    rows = stored(members.join(sizes, "root").withColumn("block", F.xxhash64(
        "root", F.pmod(F.xxhash64("node"), F.col("parts")))).drop("parts"), "blocks")
    pairs = stored(near_blocks(rows, threshold), "block-pairs")
    tasks = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block")).join(
        rows.drop("class"), "block")

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, nodes = table["block"].to_numpy(), table["node"].to_numpy()
        roots, weight = table["root"].to_numpy(), table["members"].to_numpy()
        unit = matrix(table["unit"].combine_chunks())
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        one, other = np.flatnonzero(block == a), np.flatnonzero(block == b)
        near = unit[one] @ unit[other].T >= threshold
        if a == b:
            np.fill_diagonal(near, False)
            return pa.table({"node": nodes, "linked": near @ weight, "root": roots, "other": roots})
        both = np.r_[one, other]
        return pa.table({"node": nodes[both], "linked": np.r_[near @ weight[other], weight[one] @ near],
                         "root": roots[both], "other": np.r_[np.full(len(one), roots[other[0]]),
                                                             np.full(len(other), roots[one[0]])]})

    # Dealt by both: a block's tasks would otherwise stay together.
    return tasks.repartition("a", "b").groupBy("a", "b").applyInArrow(
        count, "node long, linked long, root long, other long").where("linked > 0")


def linked_groups(graph: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """``node``, the ``root`` of its component and how many rows of other vectors it
    is ``linked`` with, for every vector with a link."""
    unit = nodes.select("node", "unit", "members")
    cosine = F.aggregate(F.zip_with("unit", "_other", lambda a, b: a * b), F.lit(0.0),
                         lambda total, x: total + x)
    near = graph.where(F.col("cosine") >= threshold - SLACK)
    checked = (near.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
               .join(unit.select(F.col("node").alias("u"), F.col("unit").alias("_other"),
                                 F.col("members").alias("u_members")), "u")
               .join(unit.withColumnRenamed("node", "v"), "v").where(cosine >= threshold)
               .select("u", "v", "u_members", F.col("members").alias("v_members")))
    checked = stored(checked, "links")
    roots = connected_components(checked.select("u", "v"))
    listed = checked.select(F.col("u").alias("node"), F.col("v_members").alias("n")).union(
        checked.select("v", "u_members")).groupBy("node").agg(F.sum("n").alias("listed"))
    saturated = near.where(F.col("place") == NEIGHBOURS).select(F.col("u").alias("node"))
    wide = roots.join(saturated, "node", "left_semi").select("root").distinct()
    compared = stored(compare_components(roots.join(wide, "root", "left_semi").join(
        nodes.select("class", "node", "unit", "members"), "node"), threshold), "compared")
    joined = connected_components(compared.where("root <> other").select(
        F.col("root").alias("u"), F.col("other").alias("v")).distinct())
    counted = compared.groupBy("node").agg(F.sum("linked").alias("linked"))
    return stored(roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("first")),
                             "root", "left").join(listed, "node").join(counted, "node", "left").select(
        "node", F.coalesce("first", "root").alias("root"),
        F.coalesce("linked", "listed").alias("linked")), "groups")


def link_vectors(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id",
                 vector: str = "embedding", group: str = "label") -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other rows whose vector
    has a cosine of at least ``threshold`` with it) and ``component_id``, the
    smallest id that links lead to, its own included.

    Only rows of the same group are compared.  A NULL group, and a vector that is
    NULL, zero or holds NULL or non-finite numbers, links with nothing.  Equal
    vectors are searched once and count row by row, repeated rows too.  Other
    columns of ``vectors`` are not read.
    """
    rows = vectors.select(F.col(id_column).alias("_id"), F.col(vector), F.col(group))
    nodes = stored(unit_vectors(rows, vector, group), "vectors")
    size = nodes.agg(F.coalesce(F.max(F.size("unit")), F.lit(0))).first()[0]

    graph, groups, links, round_number = None, None, -1, 0
    while size:
        pairs = compare_runs(random_orders(nodes, size, round_number), NEIGHBOURS)
        if graph is not None:
            pairs = graph.select("u", "v", "cosine").union(pairs).union(compare_runs(
                neighbour_pools(graph, nodes, round_number), NEIGHBOURS // 2))
        graph = stored(best_neighbours(pairs), f"graph-{round_number}")
        now = graph.where(F.col("cosine") >= threshold).count()
        if now <= 1.01 * links:
            groups = linked_groups(graph, nodes, threshold)
            if audit(nodes, groups, threshold) >= MIN_RECALL:
                break
        links, round_number = now, round_number + 1

    if groups is None:
        return rows.select(F.col("_id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("_id").alias("component_id"))
    named = nodes.select("node", "members", "first_id").join(groups, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(first, "root").select("node", "component_id", (
        F.coalesce("linked", F.lit(0)) + F.col("members") - 1).alias("n_links"))
    node = F.xxhash64(F.col(group), F.col(vector).cast("array<double>"))
    # The hash of a vector with a NULL would be that of the vector without it.
    return rows.withColumn("node", F.when(comparable(group, vector), node)).join(
        named, "node", "left").select(
            F.col("_id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "_id").alias("component_id"))
