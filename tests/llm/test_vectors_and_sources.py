"""Vector links against brute force, and the source mix (rows made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest

from hearth.llm import source_mix, vector_links
from hearth.llm.source_mix import deal_blocks, draw_documents, mix_sources, source_targets
from hearth.llm.vector_links import link_vectors
from tests.test_components import brute_force


def test_links_of_clusters_pairs_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_SIZE", 16)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16).tolist(), i % 3) for i in range(300)]
    center = rng.normal(size=16)
    rows += [(400 + i, (center + 0.12 * rng.normal(size=16)).tolist(), 1) for i in range(60)]
    rows += [(500 + i, (np.array(rows[i][1]) * 2 + 0.05).tolist(), i % 3) for i in range(20)]
    rows += [(600, rows[5][1], 2), (600, rows[5][1], 2), (601, rows[5][1], 0), (602, rows[5][1], None)]
    rows += [(700, None, 1), (701, [0.0] * 16, 1), (702, [None] * 16, 1), (703, [float("nan")] * 16, 1),
             (704, [], 1), (705, [1.0, 2.0], 1), (706, [2.0, 4.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, link_vectors(vectors).collect()))

    def usable(v):
        return v and None not in v and np.isfinite(v).all() and np.linalg.norm(v) > 0

    links, edges = [0] * len(rows), []
    for i, (a, v, g) in enumerate(rows):
        for j, (b, w, h) in enumerate(rows):
            if i != j and g == h and g is not None and usable(v) and usable(w) and len(v) == len(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                    links[i] += 1
                    edges.append((a, b))
    roots = brute_force([e for e in edges if e[0] != e[1]])
    assert got == sorted((r[0], n, roots.get(r[0], r[0])) for r, n in zip(rows, links))


def test_tight_groups_that_link_across(spark, monkeypatch):
    """Every vector has more close partners in its own group than a list holds, and
    the links between groups are all further away."""
    monkeypatch.setattr(vector_links, "BLOCK_SIZE", 8)
    rng = np.random.default_rng(7)
    center = rng.normal(size=64)
    versions = [center + 0.2 * rng.normal(size=64) for _ in range(5)] + [rng.normal(size=64) for _ in range(3)]
    units = np.array([v + 0.01 * rng.normal(size=64) for v in versions for _ in range(12)])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.93
    assert near[:60, :60].all() and near[60:].sum() == 36 * 12
    got = link_vectors(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, got.collect())) == [
        (i, 59, 0) if i < 60 else (i, 11, i // 12 * 12) for i in range(96)]


def test_vector_with_a_null_is_not_the_one_without(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, None, 2.0], 0), (3, [1.0, 2.0], 0)],
                                 "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, link_vectors(rows).collect())) == [(1, 1, 1), (2, 0, 2), (3, 1, 1)]


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int")).collect() == []


def test_targets_stop_at_three_times_the_size():
    assert source_targets({"a": 100, None: 10, "b": 100}) == pytest.approx({"a": 60, "b": 120, None: 30})
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0}


def test_every_block_is_dealt_once():
    quotas, shards = (700, 0, 55, 3), 9
    source = np.repeat(np.arange(4), quotas)
    block = np.concatenate([np.arange(q) for q in quotas])
    shard = deal_blocks(quotas, shards, 1, source, block)
    sizes = np.bincount(shard, minlength=shards)
    assert sizes.sum() == 758 and sizes.max() - sizes.min() <= 4
    # The same blocks asked for in another order lie where they did.
    order = np.random.default_rng(1).permutation(len(block))
    assert (deal_blocks(quotas, shards, 1, source[order], block[order]) == shard[order]).all()


def test_blocks_of_a_very_large_mix():
    total = 10 ** 14
    quotas = tuple(-(-total * share // (4 * source_mix.block_words(total))) for share in (1, 3))
    source, block = np.array([0, 1, 1]), np.array([0, 5, quotas[1] - 1])
    assert (deal_blocks(quotas, 10_000_000, 1, source, block) < 10_000_000).all()


def test_mix_reaches_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_WORDS", 50)
    monkeypatch.setattr(source_mix, "SHARD_BLOCKS", 20)
    rng = np.random.default_rng(6)
    rows = [(i, ["big", "mid", "low", None][min(i % 9, 3) if i % 2 else 0], int(rng.integers(0, 40)), "x")
            for i in range(900)] + [(None, "mid", None, "x"), (3, "low", 7, "x"), (3, "low", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, shard string")
    mixed = mix_sources(docs)
    found = mixed.collect()
    assert len(found) == len(rows)
    for source in ("big", "mid", "low", None):
        own = [r for r in found if r.source == source]
        taken = sum((r["size"] or 0) * len(r.draws) for r in own)
        assert own[0].source_size == sum(r["size"] or 0 for r in own)
        assert abs(taken - own[0].target) <= 40 and max(len(r.draws) for r in own) <= 3
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert draw_documents(mixed).count() == sum(len(r.draws) for r in found)
    assert mix_sources(docs.limit(0)).collect() == []
